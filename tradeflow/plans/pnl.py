"""Profit-and-loss analysis of one model: curves, statistics and trend lines.

All functions take the typed ledger (see :func:`tradeflow.sources.read_ledger`)
and :class:`~tradeflow.config.ForecastParams`, and return lazy DataFrames.
The one-row statistics are attached with broadcast cross joins of exactly one
row, never collected to the driver.

The curve is built once (:func:`trade_curve`) and carries both the equity
curve over every selected trade and the indexed curve that leaves out the
stored forecast-marker rows, in a single distributed pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.config import ForecastParams
from tradeflow.functions.timecols import days_between_dates
from tradeflow.operators.ordered import asc, running_totals
from tradeflow.operators.percentiles import exact_percentiles

DEFAULT = ForecastParams()


def select_trades(ledger: DataFrame, p: ForecastParams = DEFAULT) -> DataFrame:
    """The model's trades closed after ``since``, without excluded or uncategorised trades.

    The model test is a case-sensitive substring (``1232`` also matches
    ``12320``); categories are compared as exact text, so ``баг`` and
    ``ЗАКРЫТА РУКАМИ `` (trailing space) stay. A NULL category or close time
    drops the trade. Repeated trades stay under their own ids.
    """
    return ledger.filter(
        F.col("model_name").contains(p.model)
        & (F.col("close_time") > F.lit(p.since).cast("timestamp_ntz"))
        & F.col("category_name").isNotNull()
        & ~F.col("category_name").isin(*p.excluded)
    )


def trade_curve(trades: DataFrame, p: ForecastParams = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """Both cumulative curves of the selected trades, in (close_time, id) order.

    Columns: ``id, close_time, net_profit, kept, cum_pnl, t, cum_kept``.
    ``cum_pnl`` is the scaled running profit over all trades; ``kept`` is
    false for marker rows, and on kept rows ``t`` is the 1-based ordinal and
    ``cum_kept`` the scaled running profit among kept rows only (both NULL on
    marker rows). Running sums are NULL until the first non-NULL profit.
    With key columns ``by`` (placed first), each key has its own curves.
    """
    kept = F.col("category_name") != F.lit(p.marker)
    narrow = trades.select(
        *by,
        "id",
        "close_time",
        "net_profit",
        kept.alias("kept"),
        (F.col("net_profit") * F.lit(p.scale)).alias("_scaled"),
        F.when(kept, F.lit(1)).otherwise(F.lit(0)).alias("_one"),
        F.when(kept, F.col("net_profit") * F.lit(p.scale)).alias("_scaled_kept"),
    )
    curve = running_totals(
        narrow,
        [asc("close_time"), asc("id")],
        partition_by=list(by),
        sums={"cum_pnl": "_scaled", "_t": "_one", "_cum_kept": "_scaled_kept"},
        ordinal=None,
    )
    return curve.select(
        *by,
        "id",
        "close_time",
        "net_profit",
        "kept",
        "cum_pnl",
        F.when(F.col("kept"), F.col("_t")).alias("t"),
        F.when(F.col("kept"), F.col("_cum_kept")).alias("cum_kept"),
    )


def equity_curve(trades: DataFrame, p: ForecastParams = DEFAULT, curve: DataFrame | None = None) -> DataFrame:
    """Running scaled profit after each selected trade: ``id, close_time, net_profit, cum_pnl``."""
    curve = curve if curve is not None else trade_curve(trades, p)
    return curve.select("id", "close_time", "net_profit", "cum_pnl")


def last_equity_point(trades: DataFrame, p: ForecastParams = DEFAULT) -> DataFrame:
    """Latest close time and the scaled total profit; no row when there are no trades."""
    return (
        trades.agg(
            F.max("close_time").alias("last_close_time"),
            F.sum(F.col("net_profit") * F.lit(p.scale)).alias("last_cum_pnl"),
            F.count("*").alias("_n"),
        )
        .filter(F.col("_n") > 0)
        .drop("_n")
    )


def profit_stats(trades: DataFrame, p: ForecastParams = DEFAULT) -> DataFrame:
    """One row: ``n`` (all trades), sample ``stddev``, ``median``, ``p05``, ``p95`` of unscaled profit."""
    base = trades.agg(
        F.count("*").alias("n"),
        F.stddev_samp("net_profit").alias("stddev"),
    )
    pct = exact_percentiles(trades, "net_profit", [0.5, 0.05, 0.95], ["median", "p05", "p95"], tiebreak="id")
    return base.join(F.broadcast(pct), how="left").select("n", "stddev", "median", "p05", "p95")


def trade_rate(trades: DataFrame, p: ForecastParams = DEFAULT) -> DataFrame:
    """Selected trades per calendar day between the first and last close date.

    NULL when both dates are equal or there are no trades.
    """
    agg = trades.agg(
        F.count("*").alias("_n"),
        days_between_dates(F.min("close_time"), F.max("close_time")).alias("_days"),
    )
    return agg.select(F.try_divide(F.col("_n").cast("double"), F.col("_days").cast("double")).alias("rate"))


def recent_quantile_offsets(trades: DataFrame, p: ForecastParams = DEFAULT) -> DataFrame:
    """Standardised offsets ``(p_q - median) / stddev`` over the latest ``recent_n`` trades.

    The latest trades are taken by (close_time, id) descending with a
    distributed top-k; the statistics then see at most ``recent_n`` rows.
    All offsets are NULL when the deviation is 0 or NULL.
    """
    recent = trades.orderBy(F.col("close_time").desc(), F.col("id").desc()).limit(p.recent_n)
    qs = [0.5] + list(p.quantiles)
    stats = recent.agg(
        F.percentile("net_profit", F.array(*[F.lit(q) for q in qs])).alias("_ps"),
        F.stddev_samp("net_profit").alias("_sd"),
    )
    sd = F.when(F.col("_sd") != 0, F.col("_sd"))
    cols = [
        F.try_divide(F.col("_ps")[i + 1] - F.col("_ps")[0], sd).alias(offset_name(q))
        for i, q in enumerate(p.quantiles)
    ]
    return stats.select(*cols)


def offset_name(q: float) -> str:
    """Column name of quantile ``q`` in the offsets table: 0.05 -> ``z05``."""
    return f"z{round(q * 100):02d}"


def path_name(q: float) -> str:
    """Column name of quantile ``q``'s forecast path: 0.05 -> ``cum_p05``."""
    return f"cum_p{round(q * 100):02d}"


def indexed_curve(trades: DataFrame, p: ForecastParams = DEFAULT, curve: DataFrame | None = None) -> DataFrame:
    """Ordinal and scaled running profit of the non-marker trades: ``id, close_time, t, cum_pnl``."""
    curve = curve if curve is not None else trade_curve(trades, p)
    return curve.filter(F.col("kept")).select("id", "close_time", "t", F.col("cum_kept").alias("cum_pnl"))


def curve_ends(indexed: DataFrame) -> DataFrame:
    """One row: ``min_t, max_t`` and cum_pnl at each (``first_pnl, last_pnl``)."""
    return indexed.agg(
        F.min("t").alias("min_t"),
        F.max("t").alias("max_t"),
        F.min_by("cum_pnl", "t").alias("first_pnl"),
        F.max_by("cum_pnl", "t").alias("last_pnl"),
    )


def curve_endpoints(indexed: DataFrame) -> DataFrame:
    """One row: ``min_t, max_t``, cum_pnl at each (``first_pnl, last_pnl``) and the median cum_pnl."""
    ends = curve_ends(indexed)
    med = exact_percentiles(indexed, "cum_pnl", [0.5], ["median_cum"], tiebreak="id")
    return ends.join(F.broadcast(med), how="left").select("min_t", "max_t", "first_pnl", "last_pnl", "median_cum")


def chord_slope(endpoints: DataFrame) -> DataFrame:
    """``k = (last_pnl - first_pnl) / (max_t - min_t)``; NULL for one point or a NULL end."""
    return endpoints.select(
        F.try_divide(F.col("last_pnl") - F.col("first_pnl"), (F.col("max_t") - F.col("min_t")).cast("double")).alias("k")
    )


def ols_slope(indexed: DataFrame) -> DataFrame:
    """Least-squares slope of cum_pnl (NULL taken as 0) on t; NULL below two points.

    ``regr_slope`` accumulates centred moments, so it neither overflows nor
    loses precision the way the raw sums of t, t^2 and t*y would.
    """
    y = F.coalesce(F.col("cum_pnl"), F.lit(0.0))
    agg = indexed.agg(
        F.regr_slope(y, F.col("t").cast("double")).alias("_b"),
        F.count("*").alias("_n"),
        F.count("cum_pnl").alias("_m"),
    )
    return agg.select(F.when((F.col("_n") >= 2) & (F.col("_m") > 0), F.col("_b")).alias("b"))


def median_drift_line(indexed: DataFrame, stats: DataFrame, p: ForecastParams = DEFAULT) -> DataFrame:
    """``cum_median_regression = t * median * scale`` on each indexed row."""
    one = F.broadcast(stats.select("median"))
    return indexed.crossJoin(one).select(
        "id", "t", (F.col("t") * F.col("median") * F.lit(p.scale)).alias("cum_median_regression")
    )


def regression_line(indexed: DataFrame, slope: DataFrame) -> DataFrame:
    """``cum_regression = t * b``, drawn through the origin."""
    return indexed.crossJoin(F.broadcast(slope.select("b"))).select(
        "id", "t", (F.col("t") * F.col("b")).alias("cum_regression")
    )


def chord_line(indexed: DataFrame, endpoints: DataFrame, chord: DataFrame) -> DataFrame:
    """``cum_median_cum_pnl = t * k + first_pnl``: the chord one step high (t = 1 gives first + k)."""
    one = F.broadcast(endpoints.select("first_pnl").crossJoin(chord.select("k")))
    return indexed.crossJoin(one).select(
        "id", "t", (F.col("t") * F.col("k") + F.col("first_pnl")).alias("cum_median_cum_pnl")
    )
