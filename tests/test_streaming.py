"""Streaming jobs on small hand-made ledger and leg files: late rows, restarts and replayed batches.

All rows here are made up for the tests.
"""

import datetime as dt
import os
import tempfile

import pytest

from tests.support import assert_same_rows
from tradeflow.plans import ledger_reports as lr
from tradeflow.sources.schemas import LEDGER_SCHEMA, LEGS_SCHEMA
from tradeflow.streaming import aggregates, curves, versioned


def _ledger_row(i, model, close, profit, category="TP", symbol="BTCUSDT"):
    row = dict.fromkeys(LEDGER_SCHEMA.fieldNames())
    row.update(
        id=i,
        symbol=symbol,
        model_name=model,
        category_name=category,
        open_time=None if close is None else close - dt.timedelta(hours=1),
        close_time=close,
        qty=2.0,
        avg_price_exit=10.0,
        net_profit=profit,
        realized_pnl=profit,
        commission=0.1,
        funding=0.01,
    )
    return tuple(row[c] for c in LEDGER_SCHEMA.fieldNames())


def _leg_row(symbol, entry, close, pnl):
    return (symbol, entry, close, "1.5", 1.0, 1, pnl, 0.0, "link")


T0 = dt.datetime(2025, 5, 1, 12, 0)

# Arrival order: the third file brings trades that closed days before the
# second file's, one of them inside model A's existing curve.
LEDGER_FILES = [
    [_ledger_row(1, "A", T0, 1.0), _ledger_row(2, "A", T0 + dt.timedelta(days=1), 2.0), _ledger_row(3, "B", T0, None)],
    [_ledger_row(4, "A", T0 + dt.timedelta(days=5), -1.0), _ledger_row(5, None, T0 + dt.timedelta(days=5), 4.0)],
    [
        _ledger_row(6, "A", T0 + dt.timedelta(hours=2), 3.0),
        _ledger_row(7, "B", T0 - dt.timedelta(days=2), 5.0),
        _ledger_row(8, "A", None, 9.0),
        _ledger_row(9, "A", T0 + dt.timedelta(days=1), 0.5, category="БАГ"),
        _ledger_row(10, "A", T0, 7.0),
    ],
    [_ledger_row(11, "B", T0 + dt.timedelta(days=9), 1.5), _ledger_row(12, "A", T0, 1.0)],
]

LEG_FILES = [
    [_leg_row("X", T0, T0 + dt.timedelta(hours=1), 1.0), _leg_row("X", T0, None, 5.0)],
    [_leg_row("X", T0 - dt.timedelta(hours=2), T0 + dt.timedelta(hours=1), None)],
    [
        _leg_row("X", T0, T0 + dt.timedelta(hours=1), 1.0),
        _leg_row("Y", T0, T0 + dt.timedelta(days=1), None),
        _leg_row("Y", T0 + dt.timedelta(hours=3), T0 + dt.timedelta(days=1), 2.0),
    ],
]


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")


def _land(spark, rows, schema, folder, index):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{index}"))
    # Move the single data file up into the landing folder, as an uploader would.
    part = os.path.join(folder, f"part{index}")
    data = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
    target = os.path.join(folder, f"file{index}.parquet")
    os.rename(os.path.join(part, data), target)
    os.utime(target, (1_700_000_000 + index, 1_700_000_000 + index))


def _run(query):
    query.awaitTermination()
    query.stop()


def _all_rows(spark, files, schema):
    return spark.createDataFrame([r for f in files for r in f], schema)


def _rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def test_daily_pnl_counts_late_rows_once_across_a_restart(spark, work):
    landing, table, ck = (os.path.join(work, n) for n in ("landing", "table", "ck"))
    os.makedirs(landing)
    for i, rows in enumerate(LEDGER_FILES[:2]):
        _land(spark, rows, LEDGER_SCHEMA, landing, i)
    _run(aggregates.start_model_daily_pnl(spark, landing, table, ck, max_files_per_trigger=1))
    for i, rows in enumerate(LEDGER_FILES[2:], start=2):
        _land(spark, rows, LEDGER_SCHEMA, landing, i)
    _run(aggregates.start_model_daily_pnl(spark, landing, table, ck, max_files_per_trigger=1))
    # A third start with nothing new must not change anything.
    _run(aggregates.start_model_daily_pnl(spark, landing, table, ck, max_files_per_trigger=1))

    got = aggregates.model_daily_pnl_table(spark, table)
    want = lr.model_daily_pnl(_all_rows(spark, LEDGER_FILES, LEDGER_SCHEMA))
    assert_same_rows(*_rows(got), *_rows(want.select(*got.columns)))
    day0 = [r for r in got.collect() if r.model_name == "A" and r.close_date == T0.date()][0]
    assert day0.trades == 4 and day0.net_profit == pytest.approx(12.0)


def test_daily_pnl_with_watermark_groups_by_calendar_day(spark):
    rows = _all_rows(spark, LEDGER_FILES, LEDGER_SCHEMA)
    got = aggregates.daily_pnl_updates(rows, late_by="10 days")
    want = lr.model_daily_pnl(rows)
    assert_same_rows(*_rows(got), *_rows(want.select(*got.columns)))


def test_deal_assembly_across_restart(spark, work):
    landing, table, ck = (os.path.join(work, n) for n in ("landing", "table", "ck"))
    os.makedirs(landing)
    _land(spark, LEG_FILES[0], LEGS_SCHEMA, landing, 0)
    _run(aggregates.start_deal_assembly(spark, landing, table, ck))
    _land(spark, LEG_FILES[1], LEGS_SCHEMA, landing, 1)
    _land(spark, LEG_FILES[2], LEGS_SCHEMA, landing, 2)
    _run(aggregates.start_deal_assembly(spark, landing, table, ck, max_files_per_trigger=1))

    got = {(r.symbol, r.deal_exit): (r.deal_start, r.leg_count, r.pnl) for r in aggregates.deal_table(spark, table).collect()}
    assert got == {
        ("X", T0 + dt.timedelta(hours=1)): (T0 - dt.timedelta(hours=2), 3, 2.0),
        ("Y", T0 + dt.timedelta(days=1)): (T0, 2, 2.0),
    }


def test_equity_curve_revises_later_points(spark, work):
    landing, path, ck = (os.path.join(work, n) for n in ("landing", "curves", "ck"))
    os.makedirs(landing)
    for i, rows in enumerate(LEDGER_FILES[:2]):
        _land(spark, rows, LEDGER_SCHEMA, landing, i)
    _run(curves.start_equity_curve(spark, landing, path, ck, max_files_per_trigger=1))
    before = {r.id: r.cum_pnl for r in curves.equity_curve_table(spark, path).collect()}
    assert before[2] == pytest.approx(30.0)
    for i, rows in enumerate(LEDGER_FILES[2:], start=2):
        _land(spark, rows, LEDGER_SCHEMA, landing, i)
    _run(curves.start_equity_curve(spark, landing, path, ck, max_files_per_trigger=1))

    got = curves.equity_curve_table(spark, path)
    want = lr.equity_curve_by_model(_all_rows(spark, LEDGER_FILES, LEDGER_SCHEMA))
    assert_same_rows(*_rows(got), *_rows(want.select(*got.columns)))
    after = {r.id: (r.t, r.cum_pnl) for r in got.collect()}
    # Model A in (close_time, id) order: 1, 10, 12, 6, 2, 4 (trade 9 is excluded, 8 has no close).
    assert after[2] == (5, pytest.approx(140.0))
    assert after[4] == (6, pytest.approx(130.0))
    # Model B: 7 then 3 (no profit) then 11.
    assert after[3] == (2, pytest.approx(50.0))


def test_replayed_curve_batch_changes_nothing(spark, work):
    table = curves.EquityCurveTable(spark, os.path.join(work, "curves"))
    table.create()
    first = spark.createDataFrame(LEDGER_FILES[0], LEDGER_SCHEMA)
    late = spark.createDataFrame(LEDGER_FILES[2], LEDGER_SCHEMA)
    table.apply(first, 0)
    table.apply(late, 1)
    once = sorted(tuple(r) for r in table.current().collect())
    # The same batch id run again, as after a failure before its commit.
    table.apply(late, 1)
    assert sorted(tuple(r) for r in table.current().collect()) == once


def test_versioned_table_keeps_newest_row_per_key(spark, work):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    path = os.path.join(work, "t")
    versioned.create(spark, path, schema)
    assert versioned.latest(spark, path, schema, ["k"]).count() == 0
    versioned.write_version(spark.createDataFrame([("a", 1), (None, 2)], schema), path, 0)
    versioned.write_version(spark.createDataFrame([("a", 3)], schema), path, 1)
    versioned.write_version(spark.createDataFrame([("a", 4), (None, 5)], schema), path, 1)
    got = sorted(versioned.latest(spark, path, schema, ["k"]).collect(), key=lambda r: str(r.k))
    assert [tuple(r) for r in got] == [(None, 5), ("a", 4)]


def _tagged(spark, rows, schema, source):
    from pyspark.sql import functions as F

    from tradeflow.streaming.reconciliation import SOURCE

    return spark.createDataFrame(rows, schema).withColumn(SOURCE, F.lit(source))


def test_reconciliation_rebuilds_symbols_a_widened_bound_takes_in(spark, work):
    from tradeflow.plans.reconcile import reconciliation_report
    from tradeflow.streaming.reconciliation import ReconciliationTable

    later = T0 + dt.timedelta(days=10)
    # Batch 0: a trade of the model on X, legs of X near it and legs of Y ten
    # days later, outside the model's time bounds so far.
    trades0 = [_ledger_row(1, "acct-1233-a", T0, 1.0, symbol="X")]
    legs0 = [
        _leg_row("X", T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=3), 1.0),
        _leg_row("Y", later, later + dt.timedelta(hours=1), 2.0),
    ]
    # Batch 1: a trade on Z ten days later widens the bounds, so Y's legs now
    # form a deal although batch 1 brings nothing for Y.
    trades1 = [_ledger_row(2, "acct-1233-a", later + dt.timedelta(hours=2), 3.0, symbol="Z")]

    table = ReconciliationTable(spark, os.path.join(work, "rec"))
    table.create()

    def batch(trades, legs):
        # The stream's rows carry the columns of both tables.
        return _tagged(spark, trades, LEDGER_SCHEMA, "ledger").unionByName(
            _tagged(spark, legs, LEGS_SCHEMA, "legs"), allowMissingColumns=True
        )

    table.apply(batch(trades0, legs0), 0)
    assert {r.symbol for r in table.current().collect()} == {"X"}
    table.apply(batch(trades1, []), 1)

    got = table.current()
    ledger = spark.createDataFrame(trades0 + trades1, LEDGER_SCHEMA)
    legs = spark.createDataFrame(legs0, LEGS_SCHEMA)
    want = reconciliation_report(ledger, legs)
    assert_same_rows(*_rows(got), *_rows(want))
    assert "Y" in {r.symbol for r in got.collect()}
