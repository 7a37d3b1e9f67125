"""The forecast chart of one model: real rows, a three-day fan and the trade fields.

:class:`ForecastParts` builds every intermediate relation once and shares it,
so the single distributed curve pass and the percentile passes are not
repeated for each line of the chart. The chart is

* real rows: one per selected trade with its cumulative profit and the three
  trend lines (median drift, least squares, chord), and
* predicted rows: a centre line, six percentile paths and the continued
  chord at evenly spaced steps over ``horizon_days`` after the last trade.

The paths are scenarios, not confidence intervals: offsets standardised on
the latest ``recent_n`` trades are rescaled by the median and deviation of
all selected trades and widen linearly; step 1 repeats the last profit.
"""

from __future__ import annotations

from functools import cached_property
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.config import ForecastParams
from tradeflow.functions.timecols import days_between_dates, micros, ntz_literal
from tradeflow.operators.ordered import materialize
from tradeflow.operators.percentiles import exact_percentiles
from tradeflow.plans import pnl
from tradeflow.plans.codes import MAX_CODES, code_names, tag_codes
from tradeflow.plans.ledger_reports import selected_for_curves
from tradeflow.sources.schemas import LEDGER_SCHEMA

DEFAULT = ForecastParams()

SERIES_COLUMNS = [
    "close_time",
    "cum_pnl",
    "cum_p01",
    "cum_p25",
    "cum_p75",
    "cum_p95",
    "cum_p05",
    "cum_p99",
    "cum_regression",
    "cum_median_regression",
    "cum_median_cum_pnl",
    "label",
]

# The 25 ledger fields carried by every chart row, then the category.
TRADE_FIELDS = [
    "id",
    "symbol",
    "model_name",
    "open_time",
    "duration",
    "qty",
    "avg_price_entry",
    "avg_price_exit",
    "net_profit",
    "realized_pnl",
    "commission",
    "funding",
    "unit_percent",
    "trades_count",
    "maximum_drawdown",
    "profit_deposit",
    "orders",
    "percent",
    "max_win_percent",
    "max_loose_percent",
    "peak_qty",
    "volume",
    "closed_value",
    "open_qty",
    "rounded_qty",
]

REPORT_COLUMNS = SERIES_COLUMNS + TRADE_FIELDS + ["category_name"]


class ForecastParts:
    """Lazily built, shared pieces of the forecast for one selection of trades."""

    def __init__(self, ledger: DataFrame, p: ForecastParams = DEFAULT):
        self.ledger = ledger
        self.p = p

    @cached_property
    def trades(self) -> DataFrame:
        return pnl.select_trades(self.ledger, self.p)

    @cached_property
    def curve(self) -> DataFrame:
        return pnl.trade_curve(self.trades, self.p)

    @cached_property
    def indexed(self) -> DataFrame:
        return pnl.indexed_curve(self.trades, self.p, self.curve)

    @cached_property
    def last_point(self) -> DataFrame:
        return pnl.last_equity_point(self.trades, self.p)

    @cached_property
    def stats(self) -> DataFrame:
        return pnl.profit_stats(self.trades, self.p)

    @cached_property
    def rate(self) -> DataFrame:
        return pnl.trade_rate(self.trades, self.p)

    @cached_property
    def offsets(self) -> DataFrame:
        return pnl.recent_quantile_offsets(self.trades, self.p)

    @cached_property
    def endpoints(self) -> DataFrame:
        return pnl.curve_endpoints(self.indexed)

    @cached_property
    def ends(self) -> DataFrame:
        """The curve's end points without its median, which the chart does not draw."""
        return pnl.curve_ends(self.indexed)

    @cached_property
    def chord(self) -> DataFrame:
        return pnl.chord_slope(self.ends)

    @cached_property
    def slope(self) -> DataFrame:
        return pnl.ols_slope(self.indexed)

    @cached_property
    def values(self) -> dict:
        """Every one-row statistic of the chart, read in one job.

        ``b``, ``k``, ``first_pnl``, ``median``, ``stddev``, the offsets
        ``zNN``, the last point (``last_close_time``, ``last_cum_pnl``), the
        grid (``steps``, ``step_us``) and ``last_chord``, the chord's value
        at the latest trade. The last point and grid are NULL without
        trades. Drawing the lines with these as literals keeps each
        statistic's plan out of every branch of the chart.
        """
        latest = self.curve.agg(F.max(F.struct("close_time", "id", "t")).alias("_last"))
        row = (
            self.slope.select("b")
            .crossJoin(self.chord.select("k"))
            .crossJoin(self.ends.select("first_pnl"))
            .crossJoin(self.stats.select("median", "stddev"))
            .crossJoin(self.offsets)
            .crossJoin(latest)
            .join(self._step_row, how="left")
            .withColumn("last_chord", F.col("_last.t") * F.col("k") + F.col("first_pnl"))
            .drop("_last")
        ).first()
        return row.asDict()

    @cached_property
    def actual(self) -> DataFrame:
        """Real chart rows with ``id``: cumulative profit and the three lines."""
        t = F.col("t")
        v = self.values
        nothing = F.lit(None).cast("double")
        return self.curve.select(
            "id",
            "close_time",
            "cum_pnl",
            *[nothing.alias(c) for c in SERIES_COLUMNS[2:8]],
            (t * _number(v["b"])).alias("cum_regression"),
            (t * _number(v["median"]) * F.lit(self.p.scale)).alias("cum_median_regression"),
            (t * _number(v["k"]) + _number(v["first_pnl"])).alias("cum_median_cum_pnl"),
            F.lit("real").alias("label"),
        )

    @cached_property
    def last_chord(self) -> DataFrame:
        """Chord value at the latest trade (ties to the highest id); no row without trades."""
        latest = self.actual.orderBy(F.col("close_time").desc(), F.col("id").desc()).limit(1)
        return latest.select(F.col("cum_median_cum_pnl").alias("last_chord"))

    @cached_property
    def _step_row(self) -> DataFrame:
        horizon_us = self.p.horizon_days * micros_per_day()
        rate = F.col("rate").cast("decimal(28,10)")
        n = F.coalesce(F.greatest(F.lit(1), F.round(rate * F.lit(self.p.horizon_days)).cast("int")), F.lit(1))
        return (
            self.last_point.crossJoin(self.rate)
            .select("last_close_time", "last_cum_pnl", n.alias("steps"))
            .withColumn("step_us", F.round(F.lit(horizon_us) / F.col("steps")).cast("long"))
        )

    @cached_property
    def steps(self) -> DataFrame:
        """One row (none without trades): step count and step length in microseconds.

        The rate is rounded as an exact decimal with 10 places, halves up, so
        3 trades over 2 days give 5 steps and 5 over 6 days give 2.
        """
        return self._step_row.select("last_close_time", "steps", "step_us")

    @cached_property
    def step_values(self):
        """``last_close_time``, ``steps``, ``step_us`` from :attr:`values` (None without trades)."""
        v = self.values
        if v["steps"] is None:
            return None
        return SimpleNamespace(last_close_time=v["last_close_time"], steps=v["steps"], step_us=v["step_us"])

    @cached_property
    def grid(self) -> DataFrame:
        """Forecast steps ``step = 1..steps`` at ``last_close_time + step * step_us``.

        The steps are a distributed range, so a long grid is generated by
        many tasks.
        """
        spark = self.ledger.sparkSession
        sv = self.step_values
        if sv is None:
            return spark.createDataFrame([], "step int, step_time timestamp_ntz, last_close_time timestamp_ntz")
        start = ntz_literal(sv.last_close_time)
        steps = spark.range(1, sv.steps + 1).select(F.col("id").cast("int").alias("step"))
        return steps.select(
            "step",
            F.timestamp_add("MICROSECOND", F.col("step").cast("long") * F.lit(sv.step_us), start).alias("step_time"),
            start.alias("last_close_time"),
        )

    @cached_property
    def fan(self) -> DataFrame:
        """Predicted chart rows, one per grid step."""
        v = self.values
        last_cum = _number(v["last_cum_pnl"])
        last_chord = _number(v["last_chord"])
        scale = F.lit(self.p.scale)
        s = F.col("step")
        median, stddev = _number(v["median"]), _number(v["stddev"])
        centre = last_cum + (s - 1) * median * scale
        paths = {
            pnl.path_name(q): last_cum + (s - 1) * (median + _number(v[pnl.offset_name(q)]) * stddev) * scale
            for q in self.p.quantiles
        }
        nothing = F.lit(None).cast("double")
        return self.grid.select(
            F.col("step_time").alias("close_time"),
            centre.cast("double").alias("cum_pnl"),
            *[paths.get(c, nothing).cast("double").alias(c) for c in SERIES_COLUMNS[2:8]],
            nothing.alias("cum_regression"),
            nothing.alias("cum_median_regression"),
            (last_chord + s * _number(v["k"])).cast("double").alias("cum_median_cum_pnl"),
            F.lit("predicted").alias("label"),
        )

    @cached_property
    def combined(self) -> DataFrame:
        """Real and predicted rows together in the twelve chart columns."""
        return self.actual.select(*SERIES_COLUMNS).unionByName(self.fan.select(*SERIES_COLUMNS))

    @cached_property
    def with_fields(self) -> DataFrame:
        """Chart rows with each real row's own trade fields; predicted rows carry the marker."""
        fields = self.trades.select(*TRADE_FIELDS, "category_name")
        real = self.actual.join(fields, "id", "left").select(*REPORT_COLUMNS)
        types = {f.name: f.dataType for f in LEDGER_SCHEMA.fields}
        predicted = self.fan.select(
            *SERIES_COLUMNS,
            *[F.lit(None).cast(types[c]).alias(c) for c in TRADE_FIELDS],
            F.lit(self.p.marker).alias("category_name"),
        )
        return real.unionByName(predicted)

    @cached_property
    def fanned_out(self) -> DataFrame:
        """The chart joined to trades by close time, multiplying rows on shared close times.

        This is the original dashboard query's behaviour: the lines and then
        the trade fields are attached with joins on ``close_time`` alone, so m
        trades sharing a close time give m^5 rows for it. Kept for comparison
        with dashboards built on it; :attr:`with_fields` is the default.
        """
        base = self.curve.select("close_time", "cum_pnl")
        kept = self.curve.filter(F.col("kept"))
        v = self.values
        t = F.col("t")
        reg = kept.select("close_time", (t * _number(v["b"])).alias("cum_regression"))
        med = kept.select(
            "close_time", (t * _number(v["median"]) * F.lit(self.p.scale)).alias("cum_median_regression")
        )
        cho = kept.select("close_time", (t * _number(v["k"]) + _number(v["first_pnl"])).alias("cum_median_cum_pnl"))
        nothing = F.lit(None).cast("double")
        actual = (
            base.join(reg, "close_time", "left")
            .join(med, "close_time", "left")
            .join(cho, "close_time", "left")
            .select(
                "close_time",
                "cum_pnl",
                *[nothing.alias(c) for c in SERIES_COLUMNS[2:8]],
                "cum_regression",
                "cum_median_regression",
                "cum_median_cum_pnl",
                F.lit("real").alias("label"),
            )
        )
        chart = actual.unionByName(self.fan.select(*SERIES_COLUMNS))
        fields = self.trades.select("close_time", *TRADE_FIELDS, "category_name").withColumnRenamed(
            "close_time", "_ct"
        )
        joined = chart.join(fields, chart["close_time"] == fields["_ct"], "left")
        return joined.select(
            *SERIES_COLUMNS,
            *TRADE_FIELDS,
            F.when(F.col("label") == "predicted", F.lit(self.p.marker))
            .otherwise(F.col("category_name"))
            .alias("category_name"),
        )

    def report(self, sort: bool = True) -> DataFrame:
        """The 38-column chart sorted by close time; empty when no trade is selected.

        ``sort=False`` skips the final range shuffle, for writing the rows
        to a table.
        """
        rows = self.fanned_out if self.p.tie_fanout else self.with_fields
        if not sort:
            return rows
        return rows.orderBy(F.col("close_time").asc_nulls_last(), F.col("label").desc(), F.col("id").asc_nulls_last())


def _number(value: float | None) -> Column:
    """A double literal (NULL for None)."""
    return F.lit(value).cast("double")


def micros_per_day() -> int:
    import datetime as dt

    return micros(dt.timedelta(days=1))


class ForecastByCode:
    """The forecast chart of every listed model code in one plan, keyed by ``model_code``.

    Each code's rows equal :class:`ForecastParts` run with that code as the
    model (trade fields joined by id; ``tie_fanout`` is not offered here).
    Instead of one plan branch per code, the selected trades are tagged with
    their codes (:mod:`tradeflow.plans.codes`), the curves are one range-
    bucketed pass partitioned by code, and the statistics every line needs
    (median, deviation, offsets, slopes, chord, last point, rate) are one
    table of at most one row per listed code, materialised once and
    broadcast. The forecast steps of all codes are one distributed range
    joined with each code's step count.
    """

    KEY = "model_code"

    def __init__(
        self, ledger: DataFrame, trade_models: DataFrame, p: ForecastParams = DEFAULT, max_codes: int = MAX_CODES
    ):
        """``p`` gives every setting but the model, which is each listed code."""
        if p.tie_fanout:
            raise ValueError("the keyed forecast joins trade fields by id; tie_fanout is not offered")
        self.ledger = ledger
        self.trade_models = trade_models
        self.p = p
        self.max_codes = max_codes
        self._held: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        kept = materialize(df)
        self._held.append(kept)
        return kept

    def release(self) -> None:
        """Unpersist the materialised pieces (checkpointed ones stay on storage)."""
        for df in self._held:
            df.unpersist()
        self._held.clear()

    @cached_property
    def names(self) -> DataFrame:
        return self._keep(code_names(self.ledger, self.trade_models, self.max_codes))

    @cached_property
    def trades(self) -> DataFrame:
        """Selected trades of every code, ``model_code`` added, once per code the name holds."""
        return tag_codes(selected_for_curves(self.ledger, self.p), self.names)

    @cached_property
    def curve(self) -> DataFrame:
        return pnl.trade_curve(self.trades, self.p, by=[self.KEY])

    @cached_property
    def values(self) -> DataFrame:
        """One row per code with a selected trade: every statistic the chart draws with.

        ``n, stddev, last_close_time, last_cum_pnl, rate, median`` over all
        selected trades, the offsets ``zNN`` over the latest ``recent_n``,
        ``b, k, first_pnl`` from the indexed curve and ``last_t``, the
        ordinal of the latest trade (NULL for a marker row).
        """
        p, key = self.p, self.KEY
        base = self.trades.groupBy(key).agg(
            F.count("*").alias("n"),
            F.stddev_samp("net_profit").alias("stddev"),
            F.max("close_time").alias("last_close_time"),
            F.sum(F.col("net_profit") * F.lit(p.scale)).alias("last_cum_pnl"),
            F.try_divide(
                F.count("*").cast("double"),
                days_between_dates(F.min("close_time"), F.max("close_time")).cast("double"),
            ).alias("rate"),
        )
        median = exact_percentiles(self.trades, "net_profit", [0.5], ["median"], group_by=[key], tiebreak="id")

        # The latest trades per code; the rank filter is a group limit applied
        # in each task before the shuffle.
        w = Window.partitionBy(key).orderBy(F.col("close_time").desc(), F.col("id").desc())
        recent = (
            self.trades.select(key, "id", "close_time", "net_profit")
            .withColumn("_r", F.row_number().over(w))
            .filter(F.col("_r") <= p.recent_n)
        )
        qs = [0.5] + list(p.quantiles)
        spread = recent.groupBy(key).agg(
            F.percentile("net_profit", F.array(*[F.lit(q) for q in qs])).alias("_ps"),
            F.stddev_samp("net_profit").alias("_sd"),
        )
        sd = F.when(F.col("_sd") != 0, F.col("_sd"))
        offsets = spread.select(
            key,
            *[
                F.try_divide(F.col("_ps")[i + 1] - F.col("_ps")[0], sd).alias(pnl.offset_name(q))
                for i, q in enumerate(p.quantiles)
            ],
        )

        indexed = self.curve.filter(F.col("kept")).select(key, "t", F.col("cum_kept").alias("cum_pnl"))
        y = F.coalesce(F.col("cum_pnl"), F.lit(0.0))
        fit = indexed.groupBy(key).agg(
            F.min("t").alias("_min_t"),
            F.max("t").alias("_max_t"),
            F.min_by("cum_pnl", "t").alias("first_pnl"),
            F.max_by("cum_pnl", "t").alias("_last_pnl"),
            F.regr_slope(y, F.col("t").cast("double")).alias("_b"),
            F.count("*").alias("_n"),
            F.count("cum_pnl").alias("_m"),
        )
        lines = fit.select(
            key,
            F.when((F.col("_n") >= 2) & (F.col("_m") > 0), F.col("_b")).alias("b"),
            F.try_divide(
                F.col("_last_pnl") - F.col("first_pnl"), (F.col("_max_t") - F.col("_min_t")).cast("double")
            ).alias("k"),
            "first_pnl",
        )
        last = self.curve.groupBy(key).agg(F.max(F.struct("close_time", "id", "t")).alias("_last"))
        last = last.select(key, F.col("_last.t").alias("last_t"))

        joined = base
        for part in (median, offsets, lines, last):
            joined = joined.join(part, key, "left")
        return self._keep(joined)

    @cached_property
    def actual(self) -> DataFrame:
        """Real chart rows with ``model_code`` and ``id``."""
        t = F.col("t")
        nothing = F.lit(None).cast("double")
        v = F.broadcast(self.values.select(self.KEY, "b", "median", "k", "first_pnl"))
        return self.curve.join(v, self.KEY).select(
            self.KEY,
            "id",
            "close_time",
            "cum_pnl",
            *[nothing.alias(c) for c in SERIES_COLUMNS[2:8]],
            (t * F.col("b")).alias("cum_regression"),
            (t * F.col("median") * F.lit(self.p.scale)).alias("cum_median_regression"),
            (t * F.col("k") + F.col("first_pnl")).alias("cum_median_cum_pnl"),
            F.lit("real").alias("label"),
        )

    @cached_property
    def steps(self) -> DataFrame:
        """Per code: step count and length, with the statistics the fan needs.

        Rounded as in :attr:`ForecastParts.steps`.
        """
        horizon_us = self.p.horizon_days * micros_per_day()
        rate = F.col("rate").cast("decimal(28,10)")
        n = F.coalesce(F.greatest(F.lit(1), F.round(rate * F.lit(self.p.horizon_days)).cast("int")), F.lit(1))
        return (
            self.values.withColumn("steps", n)
            .withColumn("step_us", F.round(F.lit(horizon_us) / F.col("steps")).cast("long"))
            .withColumn("last_chord", F.col("last_t") * F.col("k") + F.col("first_pnl"))
        )

    @cached_property
    def grid(self) -> DataFrame:
        """Steps ``1..steps`` of every code at ``last_close_time + step * step_us``.

        One distributed range up to the largest step count (read once as a
        value) is joined with the per-code table, at most one row per listed
        code, which is broadcast.
        """
        spark = self.ledger.sparkSession
        top = self.steps.agg(F.max("steps")).first()[0]
        per_code = self.steps
        if top is None:
            return per_code.withColumn("step", F.lit(1)).withColumn("step_time", F.col("last_close_time")).limit(0)
        steps = spark.range(1, top + 1).select(F.col("id").cast("int").alias("step"))
        return steps.join(F.broadcast(per_code), F.col("step") <= F.col("steps")).withColumn(
            "step_time",
            F.timestamp_add("MICROSECOND", F.col("step").cast("long") * F.col("step_us"), F.col("last_close_time")),
        )

    @cached_property
    def fan(self) -> DataFrame:
        """Predicted chart rows of every code, one per grid step."""
        scale = F.lit(self.p.scale)
        s = F.col("step")
        last_cum, median, stddev = F.col("last_cum_pnl"), F.col("median"), F.col("stddev")
        centre = last_cum + (s - 1) * median * scale
        paths = {
            pnl.path_name(q): last_cum + (s - 1) * (median + F.col(pnl.offset_name(q)) * stddev) * scale
            for q in self.p.quantiles
        }
        nothing = F.lit(None).cast("double")
        return self.grid.select(
            self.KEY,
            F.col("step_time").alias("close_time"),
            centre.cast("double").alias("cum_pnl"),
            *[paths.get(c, nothing).cast("double").alias(c) for c in SERIES_COLUMNS[2:8]],
            nothing.alias("cum_regression"),
            nothing.alias("cum_median_regression"),
            (F.col("last_chord") + s * F.col("k")).cast("double").alias("cum_median_cum_pnl"),
            F.lit("predicted").alias("label"),
        )

    def report(self, sort: bool = True) -> DataFrame:
        """``model_code`` and the 38 chart columns; sorted by code, then as the one-model chart."""
        key = self.KEY
        fields = self.trades.select(key, *TRADE_FIELDS, "category_name")
        real = self.actual.join(fields, [key, "id"], "left").select(key, *REPORT_COLUMNS)
        types = {f.name: f.dataType for f in LEDGER_SCHEMA.fields}
        predicted = self.fan.select(
            key,
            *SERIES_COLUMNS,
            *[F.lit(None).cast(types[c]).alias(c) for c in TRADE_FIELDS],
            F.lit(self.p.marker).alias("category_name"),
        )
        rows = real.unionByName(predicted)
        if not sort:
            return rows
        return rows.orderBy(
            F.col(key).asc_nulls_last(),
            F.col("close_time").asc_nulls_last(),
            F.col("label").desc(),
            F.col("id").asc_nulls_last(),
        )


def forecast_by_model_code(ledger: DataFrame, trade_models: DataFrame, p: ForecastParams = DEFAULT) -> DataFrame:
    """The forecast chart of every listed model code, ``model_code`` first."""
    return ForecastByCode(ledger, trade_models, p).report()


def forecast_report(ledger: DataFrame, p: ForecastParams = DEFAULT) -> DataFrame:
    """The whole forecast chart of one model (38 columns, sorted by close time)."""
    return ForecastParts(ledger, p).report()
