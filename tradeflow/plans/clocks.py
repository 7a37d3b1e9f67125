"""How far the screener's clock runs ahead of the ledger's, measured from the data week by week.

If the screener follows a model, its deals start a fixed time after the model's
trades open, and that time is the most frequent gap between them. Comparing each
trade with a day of deals would be quadratic in a busy symbol, so the gap is
found from coarse to fine:

1. Trades and deals are counted per minute. Correlating both series of a symbol
   and week gives, for every offset at once, how many pairs it can have at most.
   A series has one value a minute, however many rows there are.
2. Only for offsets that may still win are the true pairs counted, by a join on
   the minute they predict.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.config import ReconcileParams
from tradeflow.functions.timecols import micros_since_epoch
from tradeflow.operators.ordered import materialize
from tradeflow.operators.percentiles import exact_percentiles
from tradeflow.plans.reconcile import model_trades

_MINUTE = 60_000_000
_FARTHEST = 24 * 60
_WEEK = 7 * 24 * 60
_MONDAY = 4 * 24 * 60  # 1970-01-05, in minutes since 1970-01-01


def _most_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """For one symbol and week, how many pairs lie each number of minutes apart."""
    if rows["is_deal"].nunique() < 2:
        return pd.DataFrame({"week": [], "minutes": [], "most": []})
    start = int(rows["week"].iloc[0]) * _WEEK + _MONDAY - _FARTHEST - 1
    size = 1 << (_WEEK + 2 * _FARTHEST + 4).bit_length()
    series = np.zeros((2, size))
    np.add.at(series, (rows["is_deal"].to_numpy(dtype=int), rows["minute"].to_numpy() - start), rows["n"].to_numpy())
    trades, deals = np.fft.rfft(series, axis=1)
    found = np.rint(np.fft.irfft(deals * trades.conj(), size)).astype(np.int64)
    offsets = np.arange(-_FARTHEST, _FARTHEST + 2)
    most = found[offsets]
    return pd.DataFrame({"week": rows["week"].iloc[0], "minutes": offsets[most > 0], "most": most[most > 0]})


def _week_of(minute: Column) -> Column:
    return F.floor((minute - _MONDAY) / _WEEK)


def _pairs(trades: DataFrame, deals: DataFrame, offsets: list[tuple[int, int, int]]) -> DataFrame:
    """(week, minutes, pairs, id, gap) for every pair whose rounded gap is one of the week's ``offsets``.

    An offset is (week, minutes, pairs); its last figure is passed on.
    """
    table = trades.sparkSession.createDataFrame(offsets, "week long, minutes long, pairs long")
    aimed = trades.join(F.broadcast(table), "week").withColumn("late", F.explode(F.array(F.lit(0), F.lit(1))))
    aimed = aimed.withColumn("minute", F.col("minute") + F.col("minutes") + F.col("late"))
    gap = F.col("started") - F.col("opened")
    met = aimed.join(deals, ["symbol", "minute"]).filter(F.floor(gap / _MINUTE) == F.col("minutes"))
    met = met.select("week", "minutes", "pairs", "id", (gap - _MINUTE // 2).alias("gap"))
    return met.filter(F.abs("gap") <= _FARTHEST * _MINUTE)


def _best_offsets(trades: DataFrame, deals: DataFrame, bounds: pd.DataFrame) -> dict[int, tuple[int, int, int]]:
    """Per week (pairs, minus the distance from 0, minutes) of the offset for which that is largest.

    ``bounds`` says how many pairs (most) an offset (minutes) of a week can
    have. The likeliest are counted first, until no other can win.
    """
    rank = lambda pairs, minutes: (pairs, -abs(minutes), minutes)
    columns = (bounds[c].tolist() for c in ("week", "most", "minutes"))
    left: dict[int, list[tuple[int, int, int]]] = {}
    for week, most, minutes in zip(*columns, strict=True):
        left.setdefault(week, []).append(rank(most, minutes))
    left = {week: sorted(rows, reverse=True) for week, rows in left.items()}
    best: dict[int, tuple[int, int, int]] = {}
    some = 4
    while left:
        wanted = [(week, minutes, 0) for week, rows in left.items() for *_, minutes in rows[:some]]
        for row in _pairs(trades, deals, wanted).groupBy("week", "minutes").agg(F.count("*").alias("n")).collect():
            best[row.week] = max(best.get(row.week, (0, 0, 0)), rank(row.n, row.minutes))
        left = {week: [r for r in rows[some:] if r > best.get(week, (0, 0, 0))] for week, rows in left.items()}
        left = {week: rows for week, rows in left.items() if rows}
        some *= 4
    return best


def clock_offset_estimate(ledger: DataFrame, legs: DataFrame, p: ReconcileParams = ReconcileParams()) -> DataFrame:
    """Per week with any gap of at most 24 hours: the most frequent gap in whole minutes and its exact median.

    A gap reaches from a trade's open to the start of a deal of the same
    symbol; halves of a minute round up, and of equally frequent gaps the one
    nearest to 0 counts, then the positive one. ``pairs`` is how often it
    occurs, ``trades`` the number of the week's trades, paired or not. Weeks
    begin on the Monday of the trade's open.
    """
    opened = micros_since_epoch("open_time")
    trades = model_trades(ledger, p).filter(F.col("symbol").isNotNull() & F.col("open_time").isNotNull())
    trades = trades.select("id", "symbol", opened.alias("opened"), F.floor(opened / _MINUTE).alias("minute"))
    trades = materialize(trades.withColumn("week", _week_of(F.col("minute"))))
    # half a minute is added to the deals, so that whole minutes between both are the rounded gap
    started = micros_since_epoch("deal_start") + _MINUTE // 2
    deals = legs.filter(F.col("close_time").isNotNull()).groupBy("symbol", "close_time").agg(F.min("entry_time").alias("deal_start"))
    deals = materialize(deals.select("symbol", started.alias("started"), F.floor(started / _MINUTE).alias("minute")))

    weeks = F.array_distinct(F.array(*(_week_of(F.col("minute") + d) for d in (-_FARTHEST - 1, 0, _FARTHEST + 1))))
    counts = deals.groupBy("symbol", "minute").agg(F.count("*").alias("n")).withColumn("week", F.explode(weeks))
    minutes = trades.groupBy("symbol", "week", "minute").agg(F.count("*").alias("n")).withColumn("is_deal", F.lit(False))
    minutes = minutes.unionByName(counts.withColumn("is_deal", F.lit(True)))
    # few bytes but much arithmetic: a fixed number of partitions keeps Spark from merging them into one task
    tasks = int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    apart = minutes.repartition(tasks, "symbol", "week").groupBy("symbol", "week").applyInPandas(_most_pairs, "week long, minutes int, most long")
    # pairs that are n whole minutes apart by the clock's minutes have a gap of n or n - 1
    bounds = apart.select("week", F.explode(F.array("minutes", F.col("minutes") - 1)).alias("minutes"), "most")
    bounds = bounds.filter(F.abs("minutes") <= _FARTHEST).groupBy("week", "minutes").agg(F.sum("most").alias("most"))
    best = _best_offsets(trades, deals, bounds.toPandas())  # at most 2,881 rows a week

    chosen = _pairs(trades, deals, [(week, offset, pairs) for week, (pairs, _, offset) in best.items()])
    median = exact_percentiles(chosen, "gap", [0.5], ["offset_sec"], group_by=["week", "minutes", "pairs"], tiebreak="id")
    total = trades.groupBy("week").agg(F.count("*").alias("trades"))
    monday = F.date_add(F.lit(dt.date(1970, 1, 5)), (F.col("week") * 7).cast("int"))
    return median.join(total, "week").select(
        monday.alias("week_start"), F.col("minutes").cast("int").alias("offset_minutes"), "pairs", (F.col("offset_sec") / 1e6).alias("offset_sec"), "trades"
    )
