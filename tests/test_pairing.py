"""One-to-one pairing against all pairs sorted by closeness; all deals and trades are made up."""

import datetime as dt
import random

import pytest

from tests.test_risk import ledger
from tradeflow.config import ReconcileParams
from tradeflow.plans.pairing import Stretch, one_to_one_reconciliation, profit_gap_by_day
from tradeflow.plans.reconcile import ReconcileParts
from tradeflow.sources.schemas import LEGS_SCHEMA

START = dt.datetime(2025, 5, 1)
HOUR = dt.timedelta(hours=1)


def _closest_first(deals, trades, reach):
    """Pairs of (time, tie-break) items no farther apart than ``reach``, each used once."""
    every = sorted((abs(d[0] - t[0]), t, d[1], i, j) for i, d in enumerate(deals) for j, t in enumerate(trades) if abs(d[0] - t[0]) <= reach)
    deals_used, trades_used, kept = set(), set(), set()
    for *_, i, j in every:
        if i not in deals_used and j not in trades_used:
            deals_used.add(i)
            trades_used.add(j)
            kept.add((i, j))
    return kept


def test_stretches_keep_only_certain_pairs():
    rng = random.Random(2)
    for _ in range(500):
        rows = sorted((rng.randint(0, rng.choice([9, 90, 300])), rng.random() < 0.5, rank) for rank in range(rng.randint(1, 40)))
        deals, trades = ([i for i, r in enumerate(rows) if r[1] == kind] for kind in (False, True))
        expected = {(deals[i], trades[j]) for i, j in _closest_first([rows[i][::2] for i in deals], [rows[i][::2] for i in trades], 20)}
        cut = rng.randint(0, len(rows))
        found, left = set(), []
        for part, ends in ((range(cut), (False, True)), (range(cut, len(rows)), (True, False))):
            if part:
                pairs, later = Stretch(*map(list, zip(*(rows[i] for i in part), strict=True))).pair(20, *ends)
                found |= {(part[i], part[j]) for i, j in pairs}
                left += [part[i] for i in later]
        assert found <= expected
        if left:
            pairs, _ = Stretch(*map(list, zip(*(rows[i] for i in left), strict=True))).pair(20, False, False)
            found |= {(left[i], left[j]) for i, j in pairs}
        assert found == expected


@pytest.fixture(scope="module")
def report(spark):
    """A busy symbol, long deals, repeated trades and equal times; returns the report's rows and its inputs."""
    rng = random.Random(5)
    trades, legs = [], []
    for i in range(400):
        opened = START + dt.timedelta(minutes=rng.randint(0, 6_000))
        trades.append(
            dict(id=i, symbol=rng.choice(["AA"] * 5 + ["BB", None]), model_name="m-1233", category_name="x", open_time=opened,
                 close_time=opened + HOUR, avg_price_exit=float(i), realized_pnl=rng.choice([None, 1.0, -2.0]))
        )
    trades += [t | {"id": 1000 + t["id"]} for t in trades[:10]]
    for i in range(250):
        entered = START + 3 * HOUR + dt.timedelta(minutes=rng.randint(0, 6_000))
        closed = entered + rng.choice([0, 1, 1, 2, 30]) * HOUR
        leg = dict(symbol=rng.choice(["AA"] * 5 + ["BB", "CC"]), entry_time=entered, close_time=closed, close_price=2.0 + i, pnl=rng.choice([None, 0.5]))
        legs += [leg, leg | {"close_price": 1.0}]
    table = spark.createDataFrame([tuple(r.get(n) for n in LEGS_SCHEMA.fieldNames()) for r in legs], LEGS_SCHEMA)
    found = one_to_one_reconciliation(ledger(spark, trades), table, ReconcileParams())
    return found, found.collect(), trades, legs


def test_each_deal_and_trade_once(report):
    _, rows, trades, legs = report
    deals = {}
    for leg in legs:
        key = leg["symbol"], leg["close_time"]
        start, price, profit = deals.get(key, (leg["entry_time"], 0.0, None))
        profit = profit if leg["pnl"] is None else (profit or 0) + leg["pnl"]
        deals[key] = min(start, leg["entry_time"]), max(price, leg["close_price"]), profit
    pairs = []
    for t in trades:
        opened = t["open_time"] + 3 * HOUR
        for (symbol, end), (start, *_) in deals.items():
            if symbol == t["symbol"] and start - 3 * HOUR <= opened <= end + 3 * HOUR:
                pairs.append((abs(opened - start), opened, t["id"], end, symbol))
    used, expected = set(), {}
    for _, _, trade, end, symbol in sorted(pairs):
        if trade not in expected and (symbol, end) not in used:
            used.add((symbol, end))
            expected[trade] = symbol, end
    assert {r.id: (r.symbol, r.deal_exit) for r in rows if r.id is not None and r.deal_exit} == expected
    assert sorted(r.id for r in rows if r.id is not None) == sorted(t["id"] for t in trades)
    assert len(rows) == len(trades) + len(deals) - len(expected)
    by_id = {t["id"]: t for t in trades}
    for r in rows:
        if r.deal_exit:
            assert (r.deal_start, r.deal_close_price, r.deal_pnl) == deals[r.symbol, r.deal_exit]
        if r.id is not None:
            assert (r.trade_exit_price, r.trade_realized_pnl) == (by_id[r.id]["avg_price_exit"], by_id[r.id]["realized_pnl"])
        if r.id is not None and r.deal_exit:
            assert r.start_gap_sec == (r.open_msk - r.deal_start).total_seconds()
            assert r.exit_gap_sec == (r.close_msk - r.deal_exit).total_seconds()


def test_profit_gap_by_day(report):
    found, rows, *_ = report
    days, so_far = profit_gap_by_day(found).orderBy("gap_date").collect(), 0.0
    assert sum(d.pairs + d.missed_deals + d.extra_trades for d in days) == len(rows)
    for d in days:
        mine = [r for r in rows if (r.deal_exit or r.close_msk).date() == d.gap_date]
        screener = sum(r.deal_pnl or 0 for r in mine)
        account = sum(r.trade_realized_pnl or 0 for r in mine)
        so_far += account - screener
        assert (d.screener_pnl, d.account_pnl, d.gap, d.cum_gap) == (screener, account, account - screener, so_far)
        assert d.gap == d.pair_gap + d.missed_gap + d.extra_gap
        assert d.extra_gap == sum(r.trade_realized_pnl or 0 for r in mine if not r.deal_exit)


def test_trade_without_a_symbol_has_no_metrics(spark):
    trade = dict(id=1, model_name="m-1233", open_time=START, close_time=START + HOUR, qty=1.0, avg_price_exit=2.0)
    leg = ("AA", START + 3 * HOUR, START + 4 * HOUR, "1", 1.0, 1, 0.5, 0.0, "x")
    legs = spark.createDataFrame([leg], LEGS_SCHEMA)
    parts = ReconcileParts(ledger(spark, [trade, trade | {"id": 2, "symbol": "AA"}]), legs)
    assert [r.symbol for r in parts.ledger_side.collect()] == ["AA"]
    assert {r.symbol: r.tmm_vol_usd for r in parts.report().collect()} == {"AA": 2.0, None: None}


def test_one_side_empty(spark):
    trade = dict(id=1, symbol="AA", model_name="m-1233", open_time=START, close_time=START + HOUR)
    none = spark.createDataFrame([], LEGS_SCHEMA)
    assert one_to_one_reconciliation(ledger(spark, [trade]), none).collect() == []
    assert profit_gap_by_day(one_to_one_reconciliation(ledger(spark, []), none)).collect() == []
