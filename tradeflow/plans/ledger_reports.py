"""Ledger summaries for every model at once: daily profit, per-symbol and per-category views,
distribution statistics, curves and trends, latest trades and trade sequences.

Model names are grouped as exact text, so spelling variants of one model
(upper case, a leading space) are separate rows. Aggregations are partial
per task before the shuffle, so a model or symbol holding a large share of
the rows costs no more than any other; ordered views use the range-bucketed
running totals of :mod:`tradeflow.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.config import ForecastParams
from tradeflow.functions.timecols import days_between_dates
from tradeflow.operators.ordered import asc, running_totals
from tradeflow.operators.percentiles import exact_percentiles

DEFAULT = ForecastParams()


def _notional() -> F.Column:
    return F.col("qty") * F.col("avg_price_exit")


def daily_pnl_aggregates() -> list:
    """The measures of :func:`model_daily_pnl`, shared with its streaming version."""
    return [
        F.count("*").alias("trades"),
        F.sum("net_profit").alias("net_profit"),
        F.sum("realized_pnl").alias("realized_pnl"),
        F.sum("commission").alias("commission"),
        F.sum("funding").alias("funding"),
        F.sum(_notional()).alias("volume_usd"),
    ]


def model_daily_pnl(ledger: DataFrame) -> DataFrame:
    """Per (model_name, close_date): trades, summed profit, costs and exit notional."""
    return (
        ledger.filter(F.col("close_time").isNotNull())
        .groupBy("model_name", F.to_date("close_time").alias("close_date"))
        .agg(*daily_pnl_aggregates())
    )


def symbol_model_summary(ledger: DataFrame) -> DataFrame:
    """Per (model_name, symbol): trades, profit, notional, best move, longest hold, first and last close."""
    return ledger.groupBy("model_name", "symbol").agg(
        F.count("*").alias("trades"),
        F.sum("net_profit").alias("net_profit"),
        F.sum(_notional()).alias("volume_usd"),
        F.max("unit_percent").alias("max_unit_percent"),
        F.expr("max(duration) div 1000").cast("long").alias("max_duration_sec"),
        F.min("close_time").alias("first_close"),
        F.max("close_time").alias("last_close"),
    )


def category_breakdown(ledger: DataFrame) -> DataFrame:
    """Per (model_name, category_name), NULL category included: trades, total and mean profit."""
    return ledger.groupBy("model_name", "category_name").agg(
        F.count("*").alias("trades"),
        F.sum("net_profit").alias("net_profit"),
        F.avg("net_profit").alias("mean_profit"),
    )


def profit_stats_by_model(ledger: DataFrame) -> DataFrame:
    """Per model name: rows, sample deviation and exact median, p05 and p95 of profit."""
    base = ledger.groupBy("model_name").agg(
        F.count("*").alias("n"), F.stddev_samp("net_profit").alias("stddev")
    )
    pct = exact_percentiles(
        ledger, "net_profit", [0.5, 0.05, 0.95], ["median", "p05", "p95"], group_by=["model_name"], tiebreak="id"
    )
    joined = base.join(pct, base["model_name"].eqNullSafe(pct["model_name"]), "left")
    return joined.select(base["model_name"], "n", "stddev", "median", "p05", "p95")


def selected_for_curves(ledger: DataFrame, p: ForecastParams = DEFAULT) -> DataFrame:
    """Rows closed after ``since`` with a category that is not excluded, every model."""
    return ledger.filter(
        (F.col("close_time") > F.lit(p.since).cast("timestamp_ntz"))
        & F.col("category_name").isNotNull()
        & ~F.col("category_name").isin(*p.excluded)
    )


def equity_curve_by_model(ledger: DataFrame, p: ForecastParams = DEFAULT) -> DataFrame:
    """Per model name, in (close_time, id) order: ordinal ``t`` and scaled running profit."""
    rows = selected_for_curves(ledger, p).select(
        "model_name", "id", "close_time", (F.col("net_profit") * F.lit(p.scale)).alias("_scaled")
    )
    curve = running_totals(
        rows, [asc("close_time"), asc("id")], partition_by=["model_name"], sums={"cum_pnl": "_scaled"}, ordinal="t"
    )
    return curve.select("model_name", "id", "close_time", "t", "cum_pnl")


def trend_by_model(ledger: DataFrame, p: ForecastParams = DEFAULT) -> DataFrame:
    """Per model name: trade rate, chord slope ``k`` and least-squares slope ``b``.

    The curve leaves out marker rows; its running profit counts NULL as 0.
    ``k`` and ``b`` are NULL below two points.
    """
    selected = selected_for_curves(ledger, p)
    rate = selected.groupBy("model_name").agg(
        F.try_divide(
            F.count("*").cast("double"),
            days_between_dates(F.min("close_time"), F.max("close_time")).cast("double"),
        ).alias("rate")
    )
    kept = selected.filter(F.col("category_name") != F.lit(p.marker)).select(
        "model_name", "id", "close_time", (F.col("net_profit") * F.lit(p.scale)).alias("_scaled")
    )
    curve = running_totals(
        kept, [asc("close_time"), asc("id")], partition_by=["model_name"], sums={"_y": "_scaled"}, ordinal="t"
    ).withColumn("y", F.coalesce(F.col("_y"), F.lit(0.0)))
    fit = curve.groupBy("model_name").agg(
        F.count("*").alias("_n"),
        F.min_by("y", "t").alias("_y1"),
        F.max_by("y", "t").alias("_yn"),
        F.regr_slope("y", F.col("t").cast("double")).alias("_b"),
    )
    trend = fit.select(
        "model_name",
        F.when(F.col("_n") >= 2, (F.col("_yn") - F.col("_y1")) / (F.col("_n") - 1)).alias("k"),
        F.when(F.col("_n") >= 2, F.col("_b")).alias("b"),
    )
    joined = rate.join(trend, rate["model_name"].eqNullSafe(trend["model_name"]), "left")
    return joined.select(rate["model_name"], "rate", "k", "b")


def latest_trades_by_model(ledger: DataFrame, n: int = 300) -> DataFrame:
    """The ``n`` latest-closed trades of every model name, ``rank`` 1 for the latest.

    Spark plans the rank filter as a group limit applied inside each task
    before the shuffle, so at most ``n`` rows per model per task move.
    """
    w = Window.partitionBy("model_name").orderBy(F.col("close_time").desc(), F.col("id").desc())
    ranked = ledger.filter(F.col("close_time").isNotNull()).withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.filter(F.col("rank") <= n).select("model_name", "rank", "id", "symbol", "close_time", "net_profit")


def latest_trade_per_symbol(ledger: DataFrame) -> DataFrame:
    """Per (model_name, symbol): the trade with the latest close time, ties to the highest id."""
    best = F.max(F.struct("close_time", "id", "avg_price_exit", "net_profit")).alias("_b")
    agg = ledger.filter(F.col("close_time").isNotNull()).groupBy("model_name", "symbol").agg(best)
    return agg.select(
        "model_name",
        "symbol",
        F.col("_b.id").alias("id"),
        F.col("_b.close_time").alias("close_time"),
        F.col("_b.avg_price_exit").alias("avg_price_exit"),
        F.col("_b.net_profit").alias("net_profit"),
    )


def trade_sequence_in_symbol(ledger: DataFrame) -> DataFrame:
    """Order of each trade within its (model_name, symbol) by open time (NULL last), then id.

    ``prev_close`` is the previous trade's close; ``overlaps`` tells whether
    the trade opened before that close (NULL when either time is NULL).
    """
    rows = ledger.select("id", "model_name", "symbol", "open_time", "close_time")
    seq = running_totals(
        rows,
        [asc("open_time"), asc("id")],
        partition_by=["model_name", "symbol"],
        lags={"prev_close": "close_time"},
        ordinal="seq",
    )
    return seq.select(
        "id",
        "model_name",
        "symbol",
        "seq",
        "open_time",
        "prev_close",
        (F.col("open_time") < F.col("prev_close")).alias("overlaps"),
    )


def ledger_trade_ordinal(ledger: DataFrame) -> DataFrame:
    """Position of every trade in one global (close_time NULL last, id) order, with running profit."""
    rows = ledger.select("id", "close_time", "net_profit")
    out = running_totals(
        rows, [asc("close_time"), asc("id")], sums={"running_profit": "net_profit"}, ordinal="ordinal"
    )
    return out.select("id", "close_time", "ordinal", "running_profit")


def approx_profit_percentiles_by_model(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per model name: exact count of profits and approximate p05, p50, p95.

    ``percentile_approx`` keeps a bounded sketch per group; with the default
    accuracy the rank error is at most n / 10,000, well inside 1% of n.
    """
    pct = F.percentile_approx("net_profit", [0.05, 0.5, 0.95], accuracy)
    agg = ledger.groupBy("model_name").agg(F.count("net_profit").alias("n"), pct.alias("_p"))
    return agg.select("model_name", "n", *[F.col("_p")[i].alias(c) for i, c in enumerate(["p05", "p50", "p95"])])


def approx_symbols_by_model(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per model name: exact trade count and a HyperLogLog++ estimate of distinct symbols."""
    return ledger.groupBy("model_name").agg(
        F.count("*").alias("trades"), F.approx_count_distinct("symbol", rsd).alias("symbols")
    )
