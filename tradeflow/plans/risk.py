"""How much each model risked: losing stretches of its profit curve, and what it held open at once.

Both go through a model's whole history in time order with the range-bucketed
running values of :mod:`tradeflow.operators.ordered`, so a model holding a
large share of the trades is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.config import ForecastParams
from tradeflow.operators.ordered import asc, desc, running_totals
from tradeflow.plans.ledger_reports import equity_curve_by_model, selected_for_curves

DEFAULT = ForecastParams()


def drawdown_periods(ledger: DataFrame, p: ForecastParams = DEFAULT) -> DataFrame:
    """Every unbroken run of a model's trades that left its cumulative profit below its earlier peak.

    The curve is that of :func:`equity_curve_by_model`, rounded to 6 decimals,
    with NULL as 0; the start counts as a peak of 0. A trade that reaches the
    peak again ends the period and dates its recovery, which is NULL while
    the model has not recovered. ``depth`` is measured from the peak to the
    lowest point, ``trough_time`` the first close there.
    """
    curve = equity_curve_by_model(ledger, p)
    curve = curve.withColumn("cum_pnl", F.round(F.coalesce("cum_pnl", F.lit(0.0)), 6))
    curve = running_totals(curve, [asc("t")], partition_by=["model_name"], peaks={"peak": "cum_pnl"}, ordinal=None)
    started = F.col("peak.value") >= 0
    curve = curve.select(
        "model_name",
        "id",
        "close_time",
        "t",
        "cum_pnl",
        F.when(started, F.col("peak.value")).otherwise(0.0).alias("_top"),
        F.when(started, F.col("peak.at")).otherwise(0).alias("_since"),
    )
    # All trades of a period have the same latest trade at the peak before them.
    runs = curve.filter(F.col("cum_pnl") < F.col("_top")).groupBy("model_name", "_since").agg(
        F.min(F.struct("t", "id", "close_time")).alias("_first"),
        F.count("*").alias("trades"),
        F.max("_top").alias("peak_pnl"),
        F.min(F.struct("cum_pnl", "t", "close_time")).alias("_low"),
    )
    after = curve.select(F.col("model_name").alias("_name"), F.col("t").alias("_t"), F.col("close_time").alias("recovery_time"))
    following = F.col("model_name").eqNullSafe(F.col("_name")) & (F.col("_since") + F.col("trades") + 1 == F.col("_t"))
    return runs.join(after, following, "left").select(
        "model_name",
        F.col("_first.id").alias("first_id"),
        F.col("_first.close_time").alias("start_time"),
        "trades",
        "peak_pnl",
        F.round(F.col("peak_pnl") - F.col("_low.cum_pnl"), 6).alias("depth"),
        F.col("_low.close_time").alias("trough_time"),
        "recovery_time",
    )


def peak_exposure_by_day(ledger: DataFrame) -> DataFrame:
    """Per model name and date: the most trades and the largest notional open at one moment.

    A trade is open from its open time up to, not including, its close time;
    trades without both times, or closed no later than opened, never are.
    Opens and closes become changes that are summed per moment, so trades that
    follow each other without a gap don't overlap, and their running total is
    what is open after that moment. Midnights enter as moments without a
    change: they carry what is held overnight into the next date.
    """
    held = ledger.filter(F.col("close_time") > F.col("open_time")).select(
        "model_name", "open_time", "close_time", F.coalesce(F.col("qty") * F.col("avg_price_entry"), F.lit(0.0)).alias("_notional")
    )
    change = lambda time, sign: F.struct(
        F.col(time).alias("time"), F.lit(sign).cast("long").alias("trades"), (F.col("_notional") * sign).alias("notional")
    )
    changes = held.select("model_name", F.inline(F.array(change("open_time", 1), change("close_time", -1))))
    days = held.groupBy("model_name").agg(F.to_date(F.min("open_time")).alias("_from"), F.to_date(F.max("close_time")).alias("_to"))
    midnights = days.select(
        "model_name",
        F.explode(F.sequence("_from", "_to").cast("array<timestamp_ntz>")).alias("time"),
        F.lit(0).cast("long").alias("trades"),
        F.lit(0.0).alias("notional"),
    )
    moments = changes.unionByName(midnights).groupBy("model_name", "time").agg(
        F.sum("trades").alias("trades"), F.sum("notional").alias("notional")
    )
    open_now = running_totals(
        moments, [asc("time")], partition_by=["model_name"], sums={"_open": "trades", "_held": "notional"}, ordinal=None
    )
    most = F.min(F.struct((-F.col("_open")).alias("less"), "time"))
    by_day = open_now.groupBy("model_name", F.to_date("time").alias("exposure_date")).agg(
        most.alias("_most"), F.round(F.max(F.when(F.col("_open") > 0, F.col("_held"))), 6).alias("peak_notional")
    )
    return by_day.filter(F.col("_most.less") < 0).select(
        "model_name",
        "exposure_date",
        (-F.col("_most.less")).alias("peak_trades"),
        F.col("_most.time").alias("peak_trades_at"),
        "peak_notional",
    )


def best_stop_by_model(ledger: DataFrame, p: ForecastParams = DEFAULT) -> DataFrame:
    """Per model name, the stop-loss level that would have earned the most on its past trades.

    A stop at ``s`` percent ends each trade whose drawdown went deeper, at a
    loss of ``s`` percent of its entry notional; its costs stay as they were.
    Levels are the drawdowns that trades reached. What a level stops are the
    trades of all deeper levels, so one running total from the deepest up
    values every level. ``stop_percent`` is NULL where stopping no trade is
    best, and trades that lack a figure are never stopped.
    """
    trades = selected_for_curves(ledger, p).filter(F.col("net_profit").isNotNull()).select(
        "model_name", "net_profit", "realized_pnl", F.col("maximum_drawdown").alias("_level"), (F.col("qty") * F.col("avg_price_entry")).alias("_notional")
    )
    actual = trades.groupBy("model_name").agg(F.count("*").alias("trades"), F.sum("net_profit").alias("_earned"))
    can_stop = F.col("realized_pnl").isNotNull() & F.col("_notional").isNotNull() & (F.col("_level") >= 0)
    sums = {"_n": F.count("*"), "_gross": F.sum("realized_pnl"), "_held": F.sum("_notional")}
    levels = trades.filter(can_stop).groupBy("model_name", "_level").agg(*(v.alias(k) for k, v in sums.items()))
    levels = running_totals(levels, [desc("_level")], partition_by=["model_name"], sums={f"{k}_down": k for k in sums}, ordinal=None)
    deeper = {k: F.col(f"{k}_down") - F.col(k) for k in sums}
    change = -deeper["_gross"] - F.col("_level") / 100 * deeper["_held"]
    levels = levels.select(F.col("model_name").alias("_name"), "_level", change.alias("_change"), deeper["_n"].alias("_stopped"))
    valued = actual.join(levels, F.col("model_name").eqNullSafe(F.col("_name")), "left")
    total = F.round(F.col("_earned") + F.coalesce("_change", F.lit(0.0)), 6)
    best = valued.groupBy("model_name").agg(
        F.first("trades").alias("trades"),
        F.first("_earned").alias("_earned"),
        F.max(F.struct(total.alias("profit"), "_level", "_stopped")).alias("_best"),
    )
    stopped = F.coalesce("_best._stopped", F.lit(0))
    return best.select(
        "model_name",
        "trades",
        F.round("_earned", 6).alias("actual_profit"),
        F.col("_best.profit").alias("best_profit"),
        stopped.alias("stopped_trades"),
        F.when(stopped > 0, F.col("_best._level")).alias("stop_percent"),
    )
