"""Cumulative profit curves per model name, revised in place as late trades arrive.

The stored curve has one row per trade: its ordinal ``t`` within the model
and the running scaled profit ``cum_pnl``, in (close_time, id) order, with
the selection of :func:`tradeflow.plans.ledger_reports.equity_curve_by_model`.
A trade that arrives late belongs somewhere inside its model's curve, so
every later point of that model changes. Each micro-batch therefore:

1. stores its selected rows (a version of the ``rows`` table);
2. finds, per model it touches, the earliest (close_time, id) it brings;
3. re-runs the distributed running total over that model's stored rows from
   that point on only, starting from the stored point just before it;
4. writes the revised suffix as a version of the ``curve`` table.

Models the batch does not touch, and the part of a touched model's curve
before its earliest new trade, are not read again. Versions make each batch
exactly-once: a replayed batch overwrites its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradeflow.config import ForecastParams
from tradeflow.operators.ordered import asc, broadcast_if_small, running_totals
from tradeflow.plans.ledger_reports import selected_for_curves
from tradeflow.streaming import versioned
from tradeflow.streaming.aggregates import read_ledger_stream

DEFAULT = ForecastParams()

ROWS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("close_time", T.TimestampNTZType()),
        T.StructField("scaled", T.DoubleType()),
    ]
)
CURVE_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("close_time", T.TimestampNTZType()),
        T.StructField("t", T.LongType()),
        T.StructField("cum_pnl", T.DoubleType()),
    ]
)


def _at_or_after(time_col: str, id_col: str, from_time: str, from_id: str) -> F.Column:
    t, i = F.col(time_col), F.col(id_col)
    return (t > F.col(from_time)) | ((t == F.col(from_time)) & (i >= F.col(from_id)))


class EquityCurveTable:
    """The stored curves under ``path`` (``rows`` and ``curve`` versioned tables)."""

    def __init__(self, spark: SparkSession, path: str, p: ForecastParams = DEFAULT):
        self.spark = spark
        self.rows = os.path.join(path, "rows")
        self.curve = os.path.join(path, "curve")
        self.p = p

    def create(self) -> None:
        versioned.create(self.spark, self.rows, ROWS_SCHEMA)
        versioned.create(self.spark, self.curve, CURVE_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch of ledger rows and revise the curves it changes."""
        spark = self.spark
        selected = selected_for_curves(batch, self.p).select(
            "model_name", "id", "close_time", (F.col("net_profit") * F.lit(self.p.scale)).alias("scaled")
        )
        versioned.write_version(selected, self.rows, batch_id)
        stored = versioned.versions(spark, self.rows, ROWS_SCHEMA, before=batch_id + 1)
        new = stored.filter(F.col(versioned.BATCH) == F.lit(batch_id))

        first = F.min(F.struct("close_time", "id")).alias("_f")
        starts = new.groupBy("model_name").agg(first).select(
            F.col("model_name").alias("_m"), F.col("_f.close_time").alias("_ft"), F.col("_f.id").alias("_fi")
        )
        starts = broadcast_if_small(starts)
        # The earliest revision point of all models: stored rows before it are
        # never read, and Parquet statistics skip the row groups that hold them.
        earliest = starts.agg(F.min("_ft")).first()[0]
        if earliest is None:
            return

        model_match = F.col("model_name").eqNullSafe(F.col("_m"))
        suffix = (
            stored.filter(F.col("close_time") >= F.lit(earliest))
            .join(starts, model_match)
            .filter(_at_or_after("close_time", "id", "_ft", "_fi"))
            .select(*ROWS_SCHEMA.fieldNames())
        )
        before_point = F.max_by(F.struct("t", "cum_pnl"), F.struct("close_time", "id", versioned.BATCH))
        prior = (
            versioned.versions(spark, self.curve, CURVE_SCHEMA, before=batch_id)
            .join(starts, model_match)
            .filter(~_at_or_after("close_time", "id", "_ft", "_fi"))
            .groupBy(F.col("model_name").alias("_pm"))
            .agg(before_point.alias("_p"))
        )

        held: list[DataFrame] = []
        local = running_totals(
            suffix,
            [asc("close_time"), asc("id")],
            partition_by=["model_name"],
            sums={"_cum": "scaled"},
            ordinal="_t",
            materialized=held,
        )
        prev_cum = F.col("_p.cum_pnl")
        cum = F.when(prev_cum.isNull() & F.col("_cum").isNull(), F.lit(None).cast("double")).otherwise(
            F.coalesce(prev_cum, F.lit(0.0)) + F.coalesce(F.col("_cum"), F.lit(0.0))
        )
        revised = local.join(prior, F.col("model_name").eqNullSafe(F.col("_pm")), "left").select(
            "model_name",
            "id",
            "close_time",
            (F.coalesce(F.col("_p.t"), F.lit(0)) + F.col("_t")).alias("t"),
            cum.alias("cum_pnl"),
        )
        versioned.write_version(revised, self.curve, batch_id)
        for df in held:
            df.unpersist()

    def current(self) -> DataFrame:
        """Every trade's latest curve point."""
        return versioned.latest(self.spark, self.curve, CURVE_SCHEMA, ["id"])


def start_equity_curve(
    spark: SparkSession,
    source: str,
    path: str,
    checkpoint: str,
    p: ForecastParams = DEFAULT,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the per-model curves under ``path`` current from ledger files landing in ``source``."""
    table = EquityCurveTable(spark, path, p)
    table.create()
    stream = read_ledger_stream(spark, source, max_files_per_trigger)
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(table.apply)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def equity_curve_table(spark: SparkSession, path: str, p: ForecastParams = DEFAULT) -> DataFrame:
    """The current curves kept by :func:`start_equity_curve`."""
    return EquityCurveTable(spark, path, p).current()
