"""Replay the forecast at every past day's close and score it against what followed.

For each calendar day ``d`` on which a selected trade of the model closed,
the forecast is rebuilt from the trades closed up to the end of that day,
exactly as :mod:`tradeflow.plans.forecast` builds it from all trades, and
its last step (about ``horizon_days`` after the day's last trade) is set
against the cumulative profit actually reached by then:

* last cumulative profit, trade count, trade rate, step count and the
  deviation of all trades up to the cutoff are exact running values over
  days;
* the quantile offsets come from the latest ``recent_n`` trades before the
  cutoff, computed exactly per cutoff;
* the median of all trades up to the cutoff is exact: trades are counted per
  day and range of profits, the running counts tell which range holds the
  cutoff's middle trades, and only that range's trades are ranked;
* the realised profit is the cumulative profit of the last trade closed at
  or before the forecast's last step.

The work is one distributed running total over the trades, a daily
aggregate, a window over the days (one row per calendar day), a join of each
cutoff with its recent trades (at most ``recent_n`` per cutoff), a second
running total that places each forecast end among the trades, and a ranking of
the trades by profit. For the median, a cutoff is joined with about as many
ranges, and as many trades, as the square root of the number of trades.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.config import ForecastParams
from tradeflow.functions.timecols import micros
from tradeflow.operators.ordered import asc, materialize, running_totals
from tradeflow.plans import pnl
from tradeflow.plans.codes import MAX_CODES, code_names, tag_codes
from tradeflow.plans.ledger_reports import selected_for_curves

DEFAULT = ForecastParams()

# Coverage bands reported, as pairs of fan quantiles.
BANDS = ((0.05, 0.95), (0.25, 0.75), (0.01, 0.99))


def _band_name(lo: float, hi: float) -> str:
    return f"within_p{round(lo * 100):02d}_p{round(hi * 100):02d}"


def forecast_backtest(ledger: DataFrame, p: ForecastParams = DEFAULT) -> DataFrame:
    """One row per cutoff day: the forecast's end point and fan against the realised profit.

    Columns: ``cutoff_date``, ``trades``, ``last_close_time``,
    ``last_cum_pnl``, ``median``, ``stddev``, ``steps``, ``horizon_end``,
    ``predicted`` (the centre line), one ``cum_pNN`` per fan quantile,
    ``realised_cum_pnl``, ``realised_trades`` (trades closed after the
    cutoff up to ``horizon_end``), ``error`` (realised minus predicted), one
    ``within_pLL_pHH`` flag per band and ``complete`` (the ledger reaches
    ``horizon_end``, so the realised value is final).
    """
    return backtest_rows(pnl.select_trades(ledger, p), p)


def backtest_rows(selected: DataFrame, p: ForecastParams = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """The rows of :func:`forecast_backtest` over already selected trades.

    With key columns ``by`` (placed first), each key is replayed on its own
    trades, as if it were the only model.
    """
    by = list(by)
    scale = F.lit(p.scale)
    trades = selected.select(
        *by, "id", "close_time", "net_profit", (F.col("net_profit") * scale).alias("_scaled")
    )
    curve = running_totals(
        trades, [asc("close_time"), asc("id")], partition_by=by, sums={"cum_pnl": "_scaled"}, ordinal="ordinal"
    )

    days = trades.groupBy(*by, F.to_date("close_time").alias("cutoff_date")).agg(
        F.count("*").alias("_n"),
        F.count("net_profit").alias("_k"),
        F.sum("net_profit").alias("_s"),
        F.sum(F.col("net_profit") * F.col("net_profit")).alias("_ss"),
        F.sum("_scaled").alias("_cum"),
        F.max("close_time").alias("_last"),
    )
    # One row per calendar day with trades (and key): without keys the window
    # runs in one task by design, with keys in one task per key.
    upto = Window.partitionBy(*by).orderBy("cutoff_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.select(
        *by,
        "cutoff_date",
        F.sum("_n").over(upto).alias("trades"),
        F.sum("_k").over(upto).alias("_k"),
        F.sum("_s").over(upto).alias("_s"),
        F.sum("_ss").over(upto).alias("_ss"),
        F.sum("_cum").over(upto).alias("last_cum_pnl"),
        F.col("_last").alias("last_close_time"),
        F.min("cutoff_date").over(upto).alias("_first_date"),
    )
    var = (F.col("_ss") - F.col("_s") * F.col("_s") / F.col("_k")) / (F.col("_k") - 1)
    rate = F.try_divide(
        F.col("trades").cast("double"), F.datediff("cutoff_date", "_first_date").cast("double")
    ).cast("decimal(28,10)")
    steps = F.coalesce(F.greatest(F.lit(1), F.round(rate * F.lit(p.horizon_days)).cast("int")), F.lit(1))
    horizon_us = p.horizon_days * micros_per_day()
    cutoffs = (
        running.select(
            *by,
            "cutoff_date",
            "trades",
            "last_close_time",
            "last_cum_pnl",
            F.when(F.col("_k") >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev"),
            steps.alias("steps"),
        )
        .withColumn("_step_us", F.round(F.lit(horizon_us) / F.col("steps")).cast("long"))
        .withColumn(
            "horizon_end",
            F.timestamp_add("MICROSECOND", F.col("steps").cast("long") * F.col("_step_us"), F.col("last_close_time")),
        )
    )

    offsets = _recent_offsets(curve, cutoffs, p, by)
    realised = _realised(curve, cutoffs, by)
    medians = _running_medians(trades, running.select(*by, "cutoff_date", "_k"), by)
    # One row, or one per key (a bounded list of keys), so it is broadcast.
    last_close = F.broadcast(curve.groupBy(*by).agg(F.max("close_time").alias("_end")))

    fan_step = F.col("steps") - 1
    paths = [
        (
            F.col("last_cum_pnl")
            + fan_step * (F.col("median") + F.col(pnl.offset_name(q)) * F.col("stddev")) * scale
        ).alias(pnl.path_name(q))
        for q in p.quantiles
    ]
    at_cutoff = cutoffs
    for found in (medians, offsets, realised):
        at_cutoff = at_cutoff.join(found, [*by, "cutoff_date"], "left")
    scored = (
        (at_cutoff.join(last_close, by) if by else at_cutoff.crossJoin(last_close))
        .select(
            *by,
            "cutoff_date",
            "trades",
            "last_close_time",
            "last_cum_pnl",
            "median",
            "stddev",
            "steps",
            "horizon_end",
            (F.col("last_cum_pnl") + fan_step * F.col("median") * scale).alias("predicted"),
            *paths,
            "realised_cum_pnl",
            "realised_trades",
            (F.col("horizon_end") <= F.col("_end")).alias("complete"),
        )
        .withColumn("error", F.col("realised_cum_pnl") - F.col("predicted"))
    )
    for lo, hi in BANDS:
        if lo in p.quantiles and hi in p.quantiles:
            r = F.col("realised_cum_pnl")
            inside = (r >= F.col(pnl.path_name(lo))) & (r <= F.col(pnl.path_name(hi)))
            scored = scored.withColumn(_band_name(lo, hi), inside)
    return scored


def _running_medians(trades: DataFrame, days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per cutoff: the exact median profit of all trades closed up to that day.

    ``days`` holds every cutoff day with its running count ``_k`` of profits.
    Of ``_k`` profits in order, the median is the mean of numbers
    floor((_k + 1) / 2) and floor(_k / 2) + 1, which are one for odd ``_k``.
    A cutoff without profits has no row.
    """
    profits = trades.where("net_profit is not null").select(*by, "id", "close_time", "net_profit")
    order = [asc("net_profit"), asc("close_time"), asc("id")]
    ranked = running_totals(profits, order, partition_by=by, ordinal="_rank")
    # One row, or one per key (a bounded list of keys), so it is broadcast.
    sizes = F.broadcast(ranked.groupBy(*by).agg(F.ceil(F.sqrt(F.max("_rank"))).alias("_width")))

    def sized(df: DataFrame) -> DataFrame:
        return df.join(sizes, by) if by else df.crossJoin(sizes)

    placed = sized(ranked).select(
        *by,
        F.to_date("close_time").alias("_date"),
        "net_profit",
        "_rank",
        F.floor((F.col("_rank") - 1) / F.col("_width")).cast("long").alias("_range"),
    )
    placed = materialize(placed)
    counts = placed.groupBy(*by, F.col("_date").alias("cutoff_date"), "_range").agg(F.count("*").alias("_n"))
    # at most _width ranges of _width trades each
    every = sized(days).withColumn("_range", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_width") - 1)))
    upto = Window.partitionBy(*by, "_range").orderBy("cutoff_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    through = Window.partitionBy(*by, "cutoff_date").orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = (
        every.join(counts, [*by, "cutoff_date", "_range"], "left")
        .withColumn("_held", F.sum(F.coalesce("_n", F.lit(0))).over(upto))
        .withColumn("_below", F.sum("_held").over(through) - F.col("_held"))
    )
    asked = held.select(
        *by,
        "cutoff_date",
        "_range",
        "_held",
        (F.floor((F.col("_k") + 1) / 2) - F.col("_below")).alias("_lo"),
        (F.floor(F.col("_k") / 2) + 1 - F.col("_below")).alias("_hi"),
    ).where("_lo <= _held and _hi >= 1")
    nth = F.row_number().over(Window.partitionBy(*by, "cutoff_date", "_range").orderBy("_rank"))
    middle = placed.join(asked, [*by, "_range"]).where("_date <= cutoff_date").withColumn("_nth", nth)
    return middle.where("_nth between _lo and _hi").groupBy(*by, "cutoff_date").agg(F.avg("net_profit").alias("median"))


def _ordinal_bin(ordinal: F.Column, width: int) -> F.Column:
    return F.floor((ordinal - 1) / F.lit(width)).cast("long")


def _recent_offsets(curve: DataFrame, cutoffs: DataFrame, p: ForecastParams, by: Sequence[str] = ()) -> DataFrame:
    """Per cutoff: standardised quantile offsets over its latest ``recent_n`` trades.

    The trades up to a cutoff are ordinals 1..trades, so its recent trades
    are ordinals (trades - recent_n, trades]. Ordinals are cut into bins of
    ``recent_n``; each cutoff is joined with its two bins only, so every
    cutoff sees at most ``2 * recent_n`` rows and no group grows with the data.
    """
    n = p.recent_n
    rows = curve.select(*by, "ordinal", "net_profit", _ordinal_bin(F.col("ordinal"), n).alias("_bin"))
    last_bin = _ordinal_bin(F.col("_upto"), n)
    asked = cutoffs.select(*by, "cutoff_date", F.col("trades").alias("_upto")).withColumn(
        "_bin", F.explode(F.array(last_bin - 1, last_bin))
    )
    pairs = rows.join(asked, [*by, "_bin"]).filter(
        (F.col("ordinal") <= F.col("_upto")) & (F.col("ordinal") > F.col("_upto") - F.lit(n))
    )
    qs = [0.5] + list(p.quantiles)
    stats = pairs.groupBy(*by, "cutoff_date").agg(
        F.percentile("net_profit", F.array(*[F.lit(q) for q in qs])).alias("_ps"),
        F.stddev_samp("net_profit").alias("_sd"),
    )
    sd = F.when(F.col("_sd") != 0, F.col("_sd"))
    return stats.select(
        *by,
        "cutoff_date",
        *[
            F.try_divide(F.col("_ps")[i + 1] - F.col("_ps")[0], sd).alias(pnl.offset_name(q))
            for i, q in enumerate(p.quantiles)
        ],
    )


def _realised(curve: DataFrame, cutoffs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per cutoff: cumulative profit of the last trade closed at or before ``horizon_end``.

    Trades and forecast ends are put in one order (time, trades before ends
    at equal times); the running count of trades at an end is the ordinal of
    the trade it asks for, which is then an equi-join away.
    """
    trade_rows = curve.select(
        *by,
        F.col("close_time").alias("_time"),
        F.lit(0).alias("_kind"),
        F.col("id").alias("_id"),
        F.lit(None).cast("date").alias("cutoff_date"),
        F.lit(1).alias("_one"),
    )
    end_rows = cutoffs.select(
        *by,
        F.col("horizon_end").alias("_time"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("_id"),
        "cutoff_date",
        F.lit(0).alias("_one"),
    )
    placed = running_totals(
        trade_rows.unionByName(end_rows),
        [asc("_time"), asc("_kind"), asc("_id"), asc("cutoff_date")],
        partition_by=list(by),
        sums={"_before": "_one"},
        ordinal=None,
    ).filter(F.col("_kind") == 1)
    at = curve.select(*by, F.col("ordinal").alias("_before"), F.col("cum_pnl").alias("realised_cum_pnl"))
    found = placed.join(at, [*by, "_before"], "left")
    upto = cutoffs.select(*by, "cutoff_date", "trades")
    return found.join(upto, [*by, "cutoff_date"]).select(
        *by,
        "cutoff_date",
        "realised_cum_pnl",
        (F.col("_before") - F.col("trades")).alias("realised_trades"),
    )


def backtest_by_model_code(
    ledger: DataFrame,
    trade_models: DataFrame,
    p: ForecastParams = DEFAULT,
    max_codes: int = MAX_CODES,
) -> DataFrame:
    """:func:`forecast_backtest` of every listed model code in one plan, ``model_code`` first.

    ``p`` gives every setting but the model. Each code's rows equal the
    backtest run with that code as the model.
    """
    names = materialize(code_names(ledger, trade_models, max_codes))
    return backtest_rows(tag_codes(selected_for_curves(ledger, p), names), p, by=["model_code"])


def forecast_coverage_by_model_code(ledger: DataFrame, trade_models: DataFrame, p: ForecastParams = DEFAULT) -> DataFrame:
    """Per listed model code: how often the backtested fan held the profit that followed.

    Only complete cutoffs count (the ledger reaches the forecast's end).
    Columns: ``model_code``, ``cutoffs`` (complete cutoffs), ``scored``
    (those with a realised value and a full fan), ``mean_abs_error`` of the
    centre line, and per band ``share_within_pLL_pHH``, the share of scored
    cutoffs whose realised profit lay inside the band. A code with no
    complete cutoff has no row.
    """
    rows = backtest_by_model_code(ledger, trade_models, p).filter(F.col("complete"))
    bands = [_band_name(lo, hi) for lo, hi in BANDS if lo in p.quantiles and hi in p.quantiles]
    full = None
    for b in bands:
        full = F.col(b).isNotNull() if full is None else full & F.col(b).isNotNull()
    full = full if full is not None else F.lit(True)
    scored = F.col("realised_cum_pnl").isNotNull() & full
    return rows.groupBy("model_code").agg(
        F.count("*").alias("cutoffs"),
        F.count(F.when(scored, 1)).alias("scored"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        *[F.avg(F.when(scored, F.col(b).cast("double"))).alias("share_" + b) for b in bands],
    )


def micros_per_day() -> int:
    import datetime as dt

    return micros(dt.timedelta(days=1))
