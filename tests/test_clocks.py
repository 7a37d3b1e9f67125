"""The clock offset against all gaps between trades and deals; all rows are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict
from statistics import median

from tests.support import assert_same_rows
from tests.test_risk import ledger
from tradeflow.plans.clocks import clock_offset_estimate
from tradeflow.sources.schemas import LEGS_SCHEMA

START = dt.datetime(2025, 4, 28)  # a Monday
DAY = dt.timedelta(days=1)


def _all_gaps(trades, legs):
    deals = {}
    for leg in legs:
        if leg["close_time"]:
            key = leg["symbol"], leg["close_time"]
            deals[key] = min(deals.get(key, leg["entry_time"]), leg["entry_time"])
    gaps, totals = defaultdict(list), Counter()
    for t in trades:
        if t["symbol"] and t["open_time"] and "1233" in t["model_name"]:
            week = t["open_time"].date() - dt.timedelta(days=t["open_time"].weekday())
            totals[week] += 1
            gaps[week] += [(start - t["open_time"]) / dt.timedelta(seconds=1) for (s, _), start in deals.items() if s == t["symbol"] and abs(start - t["open_time"]) <= DAY]
    for week, found in gaps.items():
        minutes = Counter(int((g + 30) // 60) for g in found)
        if minutes:
            best = max(minutes, key=lambda m: (minutes[m], -abs(m), m))
            yield week, best, minutes[best], float(median(g for g in found if (g + 30) // 60 == best)), totals[week]


def test_equals_all_gaps(spark):
    rng = random.Random(3)
    trades, legs = [], []
    for i in range(500):
        opened = START + dt.timedelta(seconds=rng.randint(0, 25 * 86_400), milliseconds=rng.choice([0, 250, 999]))
        symbol = rng.choice(["AA"] * 4 + ["BB", None])
        trades.append(dict(id=i, symbol=symbol, model_name=rng.choice(["m-1233"] * 3 + ["other"]), open_time=opened if i % 50 else None))
        if symbol and rng.random() < 0.6:
            # the screener's clock is an hour ahead, then two, then behind
            ahead = (3600, 7200, -1800, 90)[(opened - START).days // 7]
            entered = (opened + dt.timedelta(seconds=ahead + rng.choice([-30, 0, 5, 29, 30]))).replace(microsecond=0)
            legs += [dict(symbol=symbol, entry_time=entered, close_time=rng.choice([None, entered + DAY]))] * rng.choice([1, 2])
    # a week with few gaps, all equally frequent; one exactly a day, one just beyond
    lone = START + 70 * DAY
    trades += [dict(id=900, symbol="CC", model_name="m-1233", open_time=lone), dict(id=901, symbol="CC", model_name="m-1233", open_time=lone + 14 * DAY)]
    legs += [dict(symbol="CC", entry_time=lone + dt.timedelta(seconds=s), close_time=lone + 9 * DAY + dt.timedelta(seconds=s)) for s in (-600, 600, 86_400, 30, 90, -90)]
    legs += [dict(symbol="CC", entry_time=lone + 15 * DAY + dt.timedelta(seconds=1), close_time=lone + 20 * DAY)]
    table = spark.createDataFrame([tuple(r.get(n) for n in LEGS_SCHEMA.fieldNames()) for r in legs], LEGS_SCHEMA)
    found = clock_offset_estimate(ledger(spark, trades), table)
    expected = list(_all_gaps(trades, legs))
    assert [e[1] for e in sorted(expected)][:3] == [60, 120, -30] and len(expected) == 5
    assert_same_rows(found.columns, [tuple(r) for r in found.collect()], found.columns, expected)


def test_no_rows(spark):
    none = spark.createDataFrame([], LEGS_SCHEMA)
    assert clock_offset_estimate(ledger(spark, []), none).collect() == []
