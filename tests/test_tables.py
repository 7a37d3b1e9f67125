"""Reading, checking and writing the trading tables; all rows are made up."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tests.test_risk import ledger
from tradeflow import jobs
from tradeflow.plans.fills import match_lots, order_fill_profit
from tradeflow.plans.quality import explode_orders
from tradeflow.sources import tables as src
from tradeflow.sources.schemas import LEGS_SCHEMA

CLOSED = dt.datetime(2025, 5, 1, 12)
ORDERS = [
    None,
    "[]",
    '[{"side":"BUY","price":"10","qty":2,"ts":1},{"side":"buy","price":12,"qty":1,"ts":2},{"side":"SELL","price":13,"qty":"2.5","ts":3}]',
    '[{"side":"SELL","price":5,"qty":1,"ts":2},{"side":"BUY","price":"n/a","qty":1,"ts":1}]',
    '[{"side":"SELL","price":5,"qty":1,"ts":9,"price":7},{"side":"BUY","price":4,"qty":3,"ts":10}]',
]


@pytest.fixture
def folder(spark):
    """A ledger with repeated trades in several files, and some legs."""
    root = f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"
    rows = [dict(id=i, symbol="AA", close_time=CLOSED if i % 3 else None, orders=o, realized_pnl=1.0) for i, o in enumerate(ORDERS)]
    ledger(spark, rows + [rows[1] | {"id": 9}, rows[3] | {"id": 8}]).write.parquet(f"{root}/ledger_trades.parquet")
    legs = spark.createDataFrame([("AA", CLOSED, None, "1", 1.0, 1, None, None, "x y")] * 2, LEGS_SCHEMA)
    legs.write.parquet(f"{root}/screener_legs.parquet")
    return root


@pytest.mark.parametrize("table, column", [("ledger_trades", "net_profit"), ("screener_legs", "pnl")])
@pytest.mark.parametrize("whole_first", [True, False])
def test_file_without_a_column_stops_the_job(spark, folder, table, column, whole_first):
    whole = spark.read.parquet(f"{folder}/{table}.parquet").coalesce(1)
    both = f"{folder}/two files/{table}.parquet"
    for rows in (whole, whole.drop(column)) if whole_first else (whole.drop(column), whole):
        rows.write.mode("append").parquet(both)
    read = {"ledger_trades": src.read_ledger, "screener_legs": src.read_legs}[table]
    with pytest.raises(src.SchemaMismatch, match=f"missing column {column}"):
        read(spark, both)
    assert read(spark, f"{folder}/{table}.parquet").count() == whole.count()


def test_jobs_write_their_tables(spark, folder):
    stored = spark.read.parquet(f"{folder}/ledger_trades.parquet")
    loaded = jobs.load_ledger_trades(spark, folder)
    expected = stored.withColumn("close_date", F.to_date("close_time"))
    assert_same_rows(loaded.columns, loaded.collect(), expected.columns, expected.collect())
    assert "close_date=2025-05-01" in "".join(loaded.inputFiles())
    legs = spark.read.parquet(f"{folder}/screener_legs.parquet")
    assert jobs.load_screener_legs(spark, folder).collect() == legs.collect()
    distinct = jobs.dedup_ledger_trades(spark, folder)
    assert "ledger_distinct" in distinct.inputFiles()[0]
    assert_same_rows(distinct.columns, distinct.collect(), stored.columns, stored.filter("id < 5").collect())
    found = jobs.orders_quarantine(spark, folder)
    assert "ledger_quarantine" in found.inputFiles()[0]
    assert {(r.id, r.reason) for r in found.collect()} == {(0, "missing"), (1, "empty"), (9, "empty"), (3, "bad_price"), (8, "bad_price")}


def test_last_value_of_a_repeated_key_counts(spark, folder):
    rows = explode_orders(src.read_ledger(spark, f"{folder}/ledger_trades.parquet")).filter("id = 4").orderBy("position").collect()
    assert [r.price for r in rows] == [7.0, 4.0]


def test_order_fill_profit(spark, folder):
    found = order_fill_profit(src.read_ledger(spark, f"{folder}/ledger_trades.parquet"))
    assert {r.id: tuple(r)[1:] for r in found.collect()} == {
        2: (0, 6.5, 2.5, 0.5, 1.0, 5.5),
        3: (1, None, None, None, 1.0, None),
        4: (0, 3.0, 1.0, 2.0, 1.0, 2.0),
        8: (1, None, None, None, 1.0, None),
    }
    with pytest.raises(Exception, match="not a JSON array"):
        order_fill_profit(ledger(spark, [dict(id=1, orders='{"side":"BUY"}')])).collect()


def test_lots_turn_from_long_to_short():
    assert match_lots([(True, 10, 1), (False, 12, 3), (True, 11, 1)]) == (3, 2, -1)
    assert match_lots([]) == (0, 0, 0)
