"""The nearest trade of each deal against all pairs; all deals and trades are made up."""

import datetime as dt
import random

from tradeflow.config import ReconcileParams
from tradeflow.plans.nearest import NearestTrades
from tradeflow.plans.reconcile import candidate_matches, nearest_match, unmatched_ledger_trades, unmatched_screener_deals

START = dt.datetime(2025, 5, 1)
MINUTE = dt.timedelta(minutes=1)
BAND = 3 * 60 * MINUTE
DEALS = "symbol string, deal_start timestamp_ntz, deal_exit timestamp_ntz, entry_prices array<string>, leg_count long"
TRADES = "id long, symbol string, open_msk timestamp_ntz, close_msk timestamp_ntz, avg_price_entry double, orders string"


def made_up(spark, deals, trades):
    return (
        spark.createDataFrame([(s, a, b, ["1"], 1) for s, a, b in deals], DEALS),
        spark.createDataFrame([(i, s, a, b, 1.0, "[]") for i, s, a, b in trades], TRADES),
    )


def expected(deals, trades):
    """(match rows, ids of unpaired trades, keys of unpaired deals) from every pair."""
    rows, near_ids, lonely_deals = [], set(), set()
    for symbol, start, end in deals:
        near = [t for t in trades if symbol is not None and t[1] == symbol and start - BAND <= t[2] <= end + BAND]
        near_ids |= {t[0] for t in near}
        if near:
            i, _, opened, closed = min(near, key=lambda t: (abs(t[2] - start), t[2], t[3], t[0]))
            rows.append((symbol, min(start, opened), start, end, i, opened, closed, abs(opened - start).total_seconds()))
        else:
            lonely_deals.add((symbol, end))
            rows.append((symbol, start, start, end, None, None, None, None))
    lonely = [t for t in trades if t[0] not in near_ids]
    for symbol in {t[1] for t in lonely}:
        i, _, opened, closed = min((t for t in lonely if t[1] == symbol), key=lambda t: (t[2], t[3], t[0]))
        rows.append((symbol, opened, None, None, i, opened, closed, None))
    return rows, {t[0] for t in lonely}, lonely_deals


def test_equals_all_pairs_on_a_busy_symbol(spark):
    rng = random.Random(3)
    symbol = lambda: rng.choice(["AA"] * 6 + ["BB", "CC", None])
    deals = {}
    for _ in range(500):  # some deals end long before they start
        end = START + rng.randint(0, 20_000) * MINUTE
        name = symbol()
        deals[name, end] = (name, end - rng.choice([0, 5, 60, 3_000, -100, -200, -400]) * MINUTE, end)
    trades = []
    for i in range(600):
        opened = START + rng.choice([rng.randint(0, 20_000), rng.randint(0, 40) * 500]) * MINUTE
        trades.append((2**60 + rng.randint(0, 2) * 1_000 + i, symbol(), opened, opened + rng.randint(0, 3) * MINUTE))
    trades.append((7, "DD", START, START))
    deals = list(deals.values())
    left, right = made_up(spark, deals, trades)
    rows, lonely_trades, lonely_deals = expected(deals, trades)
    found = [tuple(r) for r in nearest_match(left, right, ReconcileParams()).collect()]
    assert sorted(found, key=repr) == sorted(rows, key=repr)
    assert {r.id for r in unmatched_ledger_trades(right, left).collect()} == lonely_trades
    assert {(r.symbol, r.deal_exit) for r in unmatched_screener_deals(left, right).collect()} == lonely_deals
    assert {r.id for r in candidate_matches(left, right).collect() if r.deal_exit is None} == lonely_trades


def test_one_side_empty(spark):
    deals, trades = [("AA", START, START + MINUTE)], [(1, "AA", START, START)]
    for d, t in ((deals, []), ([], trades), ([], [])):
        assert sorted(map(tuple, nearest_match(*made_up(spark, d, t)).collect()), key=repr) == sorted(expected(d, t)[0], key=repr)


def test_a_short_deal_is_one_row_of_the_time_line(spark):
    deals = [("AA", START + 600 * i * MINUTE, START + (600 * i + 5) * MINUTE) for i in range(1, 4)]
    assert NearestTrades(*made_up(spark, deals, []), ReconcileParams()).line.count() == len(deals)
