"""The trade nearest to each deal, and the trades near no deal, without listing all pairs.

Only two trades can be nearest to a deal's start: the last one opened by then
and the first one after it. In time order both are running values, so a deal
meets two trades, however busy its symbol is. A trade is near some deal exactly
if the latest end among the tolerance bands begun by its opening is not yet past;
it is looked up where deals start whose bands begin with the trade.
Time is cut into cells of two days, and a deal takes part in every cell of its band,
so a symbol with a large share of the rows is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.config import ReconcileParams
from tradeflow.functions.timecols import from_epoch_micros, micros, micros_since_epoch, shift, time_bin

_TRADE, _BAND, _DEAL, _LOOK = 0, 1, 2, 3  # order of events at the same time
_CELL = dt.timedelta(days=2)


def _row(kind: int, time: Column, **values: Column) -> Column:
    longs = ("until", "deal_start", "deal_exit", "open", "close", "id")
    return F.struct(F.lit(kind).alias("kind"), time.alias("time"), *(values.get(c, F.lit(None)).cast("long").alias(c) for c in longs))


class NearestTrades:
    """Deals and trades on one time line per symbol, key of ``by`` and cell; times are microseconds."""

    def __init__(self, deals: DataFrame, trades: DataFrame, p: ReconcileParams, by: Sequence[str] = ()):
        self.key = [*by, "symbol"]
        tolerance = micros(p.tolerance)
        opened = micros_since_epoch("open_msk")
        trade = {"open": opened, "close": micros_since_epoch("close_msk"), "id": F.col("id")}
        start, end = micros_since_epoch("deal_start"), micros_since_epoch("deal_exit")
        until, deal = end + tolerance, {"deal_start": start, "deal_exit": end}
        # A deal may end long before it starts; then its band ends before its start, too.
        placed = F.when(until >= start, F.array(_row(_DEAL, start, until=until, **deal))).otherwise(
            F.array(_row(_DEAL, until, **deal), _row(_BAND, start, until=until))
        )
        first, last = time_bin(shift("deal_start", -p.tolerance), _CELL), time_bin(shift("deal_exit", p.tolerance), _CELL)
        in_cells = deals.select(*self.key, F.explode(F.sequence(first, F.greatest(first, last))).alias("_cell"), placed.alias("_placed"))
        looked_up = F.array(_row(_TRADE, opened, **trade), _row(_LOOK, opened + tolerance, **trade))
        events = trades.select(*self.key, time_bin("open_msk", _CELL).alias("_cell"), F.explode(looked_up).alias("_e")).unionByName(
            in_cells.select(*self.key, "_cell", F.explode("_placed").alias("_e"))
        )
        # Of trades opened at the same time the first to close, then the lowest id, comes last and wins.
        line = Window.partitionBy(*self.key, "_cell")
        forward = line.orderBy("time", "kind", F.desc("close"), F.desc("id")).rowsBetween(Window.unboundedPreceding, 0)
        backward = line.orderBy(F.desc("time"), "kind", F.desc("close"), F.desc("id")).rowsBetween(Window.unboundedPreceding, 0)
        trade = F.when(F.col("kind") == _TRADE, F.struct("open", "close", "id"))
        known = F.col("symbol").isNotNull()

        def candidate(side: str) -> Column:
            at = F.col(f"{side}.open")
            near = known & at.between(F.col("deal_start") - tolerance, F.col("deal_exit") + tolerance)
            return F.when(near, F.struct(F.abs(at - F.col("deal_start")).alias("diff"), at, f"{side}.close", f"{side}.id"))

        self.line = (
            events.select(*self.key, "_cell", "_e.*")
            .withColumns({"before": F.last(trade, ignorenulls=True).over(forward), "reach": F.max("until").over(forward)})
            .withColumn("after", F.last(trade, ignorenulls=True).over(backward))
            .withColumn("near", known & F.coalesce(F.col("reach") >= F.col("open"), F.lit(False)))
            .withColumn("nearest", F.least(candidate("before"), candidate("after")))
        )

    def _best(self, rows: DataFrame, trade: Column) -> DataFrame:
        return rows.groupBy(*self.key, "deal_start", "deal_exit").agg(F.min(trade).alias("best"))

    def matches(self) -> DataFrame:
        """Every deal with its nearest trade, and per symbol the earliest trade near no deal."""
        is_deal = F.col("kind") == _DEAL
        lonely = F.struct(F.lit(None).cast("long").alias("diff"), "open", "close", "id")
        rows = self.line.filter(is_deal | ((F.col("kind") == _LOOK) & ~F.col("near")))
        return self._best(rows, F.when(is_deal, F.col("nearest")).otherwise(lonely)).select(
            *self.key,
            from_epoch_micros(F.least("deal_start", "best.open")).alias("min_time"),
            from_epoch_micros("deal_start").alias("deal_start"),
            from_epoch_micros("deal_exit").alias("deal_exit"),
            F.col("best.id").alias("id"),
            from_epoch_micros("best.open").alias("open_msk"),
            from_epoch_micros("best.close").alias("close_msk"),
            (F.col("best.diff").cast("double") / 1_000_000.0).alias("time_diff"),
        )

    def deals_with_a_trade(self) -> DataFrame:
        """Keys and ``deal_exit`` of deals that have a trade near them."""
        found = self._best(self.line.filter(F.col("nearest").isNotNull()), F.col("nearest"))
        return found.select(*self.key, from_epoch_micros("deal_exit").alias("deal_exit"))

    def opens_near_a_deal(self) -> DataFrame:
        """Keys and ``open_msk`` of the trades that lie near a deal."""
        return self.line.filter((F.col("kind") == _LOOK) & F.col("near")).select(*self.key, from_epoch_micros("open").alias("open_msk"))
