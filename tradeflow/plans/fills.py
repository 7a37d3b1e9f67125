"""Each trade's gross profit recomputed from its recorded orders, first in first out."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.prices import order_elements, order_number, order_text


def match_lots(orders: Iterable[tuple[bool, float, float]]) -> tuple[float, float, float]:
    """Profit, closed quantity and quantity left open (negative if sold) of orders (bought, price, quantity).

    An order first closes open quantity of the other side, oldest first; the
    rest opens quantity on its own side.
    """
    lots: deque[list[float]] = deque()
    long, profit, closed = True, 0.0, 0.0
    for bought, price, quantity in orders:
        while quantity > 0 and lots and long != bought:
            lot = lots[0]
            part = min(lot[1], quantity)
            profit += part * (price - lot[0]) * (1 if long else -1)
            closed += part
            quantity -= part
            lot[1] -= part
            if lot[1] <= 0:
                lots.popleft()
        if quantity > 0:
            long = bought
            lots.append([price, quantity])
    left = sum(quantity for _, quantity in lots)
    return profit, closed, left if long else -left


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("bad_orders", "bought", "price", "qty"))
        found = [(None,) * 3 if bad else match_lots(zip(*orders, strict=True)) for bad, *orders in zip(*columns, strict=True)]
        sums = [pa.array(c, pa.float64()) for c in (zip(*found, strict=True) if found else [[]] * 3)]
        kept = [batch.column(c) for c in ("id", "bad_orders", "realized_pnl")]
        yield pa.record_batch([*kept, *sums], ["id", "bad_orders", "realized_pnl", "profit", "closed", "left"])


def order_fill_profit(ledger: DataFrame) -> DataFrame:
    """Per trade with orders: profit, closed and open quantity by its orders, and the difference from the ledger.

    Orders count in the order of their times, then as listed. With any order
    that lacks a readable price, quantity, time or side, a trade only gets the
    number of such orders. Text that is not a JSON array stops the job.
    """
    read = lambda o, i: F.struct(
        F.try_variant_get(o, "$.ts", "long").alias("ts"),
        i.alias("place"),
        F.lower(order_text(o, "side")).alias("side"),
        order_number(o, "price").alias("price"),
        order_number(o, "qty").alias("qty"),
    )
    orders = ledger.select("id", "realized_pnl", F.array_sort(F.transform(order_elements("orders"), read)).alias("_orders"))
    readable = lambda o: o["ts"].isNotNull() & o["price"].isNotNull() & o["qty"].isNotNull() & F.coalesce(o["side"].isin("buy", "sell"), F.lit(False))
    listed = orders.filter(F.size("_orders") > 0).select(
        "id",
        "realized_pnl",
        F.size(F.filter("_orders", lambda o: ~readable(o))).cast("long").alias("bad_orders"),
        F.transform("_orders", lambda o: o["side"] == "buy").alias("bought"),
        F.col("_orders.price").alias("price"),
        F.col("_orders.qty").alias("qty"),
    )
    filled = listed.mapInArrow(_fill, "id long, bad_orders long, realized_pnl double, profit double, closed double, left double")
    return filled.select(
        "id",
        "bad_orders",
        F.round("profit", 6).alias("fill_profit"),
        F.round("closed", 6).alias("closed_qty"),
        F.round("left", 6).alias("left_qty"),
        "realized_pnl",
        F.round(F.col("profit") - F.col("realized_pnl"), 6).alias("difference"),
    )
