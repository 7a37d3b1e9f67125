"""Drawdowns and exposure against a plain walk through each model's trades; all trades are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from tests.support import assert_same_rows
from tradeflow.operators.ordered import asc, running_totals
from tradeflow.plans.risk import best_stop_by_model, drawdown_periods, peak_exposure_by_day
from tradeflow.sources.schemas import LEDGER_SCHEMA

START = dt.datetime(2025, 5, 1)


def ledger(spark, rows):
    names = LEDGER_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LEDGER_SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def trades():
    """One model holds most trades; others never lose, never recover, or have no name, profit or times."""
    rng = random.Random(6)
    rows = []
    for i in range(600):
        opened = START + dt.timedelta(minutes=rng.randint(0, 20_000))
        model = rng.choice(["busy"] * 6 + ["calm", None])
        profit = abs(rng.gauss(0, 1)) if model == "calm" else rng.choice([None, 0.0, 0.5, -0.5, rng.gauss(0.6, 1)])
        closed = opened + dt.timedelta(minutes=rng.choice([0, 1, 60, 60, 4000, -5]))
        rows.append(
            dict(id=i, model_name=model, category_name="ok", open_time=opened, close_time=closed, net_profit=profit,
                 qty=rng.choice([None, 1.0, 2.5]), avg_price_entry=3.0)
        )
    day = dt.timedelta(days=1)
    rows += [
        dict(id=900, model_name="loser", category_name="ok", open_time=START, close_time=START + 3 * day, net_profit=-1.0),
        dict(id=901, model_name="midnight", category_name=None, open_time=START, close_time=START + day, qty=1.0, avg_price_entry=2.0),
        dict(id=902, model_name="midnight", category_name="x", open_time=START + day, close_time=START + 2 * day, qty=1.0, avg_price_entry=5.0),
        dict(id=903, model_name="never", category_name="ok", open_time=None, close_time=START),
    ]
    return rows


def test_drawdown_periods(spark, trades):
    curves = defaultdict(list)
    for r in sorted((r for r in trades if r["category_name"]), key=lambda r: (r["close_time"], r["id"])):
        curves[r["model_name"]].append(r)
    expected = []
    for model, rows in curves.items():
        total, peak, period = 0.0, 0.0, None
        for r in rows:
            total += 10 * (r.get("net_profit") or 0)
            now, time = round(total, 6), r["close_time"]
            if now >= peak:
                if period:
                    expected.append((*period, time))
                peak, period = now, None
                continue
            period = period or [model, r["id"], time, 0, peak, 0.0, time]
            period[3] += 1
            if round(peak - now, 6) > period[5]:
                period[5:] = round(peak - now, 6), time
        if period:
            expected.append((*period, None))
    found = drawdown_periods(ledger(spark, trades))
    assert len(expected) > 10 and any(e[-1] is None for e in expected)
    assert_same_rows(found.columns, [tuple(r) for r in found.collect()], found.columns, expected)


def test_peak_exposure_by_day(spark, trades):
    changes = defaultdict(lambda: defaultdict(lambda: [0, 0.0]))
    for r in trades:
        if r["open_time"] and r["close_time"] > r["open_time"]:
            held = (r.get("qty") or 0) * (r.get("avg_price_entry") or 0)
            for time, sign in ((r["open_time"], 1), (r["close_time"], -1)):
                change = changes[r["model_name"]][time]
                change[0] += sign
                change[1] += sign * held
    expected = {}
    for model, times in changes.items():
        for day in range((max(times) - START).days + 1):
            times[START + dt.timedelta(days=day)]
        count, held = 0, 0.0
        for time in sorted(times):
            count, held = count + times[time][0], held + times[time][1]
            if count:
                best = expected.get((model, time.date()), (0, None, 0.0))
                at = (count, time) if count > best[0] else best[:2]
                expected[model, time.date()] = (*at, max(best[2], round(held, 6)))
    found = peak_exposure_by_day(ledger(spark, trades))
    assert_same_rows(found.columns, [tuple(r) for r in found.collect()], found.columns, [k + v for k, v in expected.items()])
    midnight = [tuple(r)[2:] for r in found.filter("model_name = 'midnight'").orderBy("exposure_date").collect()]
    assert midnight == [(1, START, 2.0), (1, START + dt.timedelta(days=1), 5.0)]


def test_best_stop_by_model(spark, trades):
    rng = random.Random(9)
    figures = lambda: dict(maximum_drawdown=rng.choice([None, -1.0, 0.0, 0.5, rng.random() * 9]), realized_pnl=rng.choice([None, 0.2, -0.4, -3.0]))
    rows = [r | figures() for r in trades]
    expected = []
    for model in {r["model_name"] for r in rows}:
        mine = [r for r in rows if r["model_name"] == model and r["category_name"] and r.get("net_profit") is not None]
        can_stop = [r for r in mine if None not in (r["maximum_drawdown"], r["realized_pnl"], r.get("qty"))]
        earned = sum(r["net_profit"] for r in mine)
        found = [(round(earned, 6), -1.0, 0)]
        for level in {r["maximum_drawdown"] for r in can_stop if r["maximum_drawdown"] >= 0}:
            stopped = [r for r in can_stop if r["maximum_drawdown"] > level]
            total = earned - sum(r["realized_pnl"] + level / 100 * r["qty"] * r["avg_price_entry"] for r in stopped)
            found.append((round(total, 6), level, len(stopped)))
        profit, level, stopped = max(found)
        if mine:
            expected.append((model, len(mine), earned, profit, stopped, level if stopped else None))
    found = best_stop_by_model(ledger(spark, rows))
    assert any(e[-1] for e in expected)
    assert_same_rows(found.columns, [tuple(r) for r in found.collect()], found.columns, expected)


def test_no_trades(spark):
    none = ledger(spark, [])
    assert all(job(none).collect() == [] for job in (drawdown_periods, peak_exposure_by_day, best_stop_by_model))


def test_running_peak_across_ranges(spark):
    rng = random.Random(8)
    rows = [(g, i, rng.choice([None, float(rng.randint(-9, 9 + i // 40))])) for g in ("a", None) for i in range(300)]
    table = spark.createDataFrame(rows, "g string, i int, v double")
    found = running_totals(table, [asc("i")], partition_by=["g"], peaks={"peak": "v"}, ordinal="n", buckets=7)
    for group in ("a", None):
        best = None
        for r in sorted((r for r in found.collect() if r.g == group), key=lambda r: r.i):
            if r.v is not None and (best is None or r.v >= best[0]):
                best = (r.v, r.n)
            assert (r.peak and tuple(r.peak)) == best
