"""The deal-to-trade reconciliation kept current while legs and trades arrive.

The report of one symbol depends on that symbol's legs and trades, and on
two one-row bounds taken over everything: the model's time bounds (which
legs form deals) and the span of the deals (which trades are candidates).
Both bounds only widen as rows arrive. Each micro-batch therefore:

1. stores its legs and trades (versions of the ``legs`` and ``ledger`` tables);
2. widens the bounds, reading only the stored rows that the widening can
   newly take in (filters on time ranges that reach the Parquet scan);
3. rebuilds the report for the *affected* symbols only: those of the batch's
   legs and model trades, and those of stored rows newly inside a bound;
4. writes those symbols' report rows and the list of rebuilt symbols as one
   version, so a replayed batch overwrites its own output.

The current report holds, per symbol, the rows of the latest version that
rebuilt it. After every row has arrived it equals the batch report of
:mod:`tradeflow.plans.reconcile` over the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradeflow.config import ReconcileParams
from tradeflow.functions.timecols import ntz_literal
from tradeflow.operators.ordered import broadcast_if_small
from tradeflow.plans.reconcile import ReconcileParts, ledger_deals, model_time_bounds, model_trades
from tradeflow.sources.schemas import LEDGER_SCHEMA, LEGS_SCHEMA
from tradeflow.streaming import versioned
from tradeflow.streaming.aggregates import read_ledger_stream, read_legs_stream

DEFAULT = ReconcileParams()

SOURCE = "_source"

BOUNDS_SCHEMA = T.StructType(
    [
        T.StructField("lo", T.TimestampNTZType()),
        T.StructField("hi", T.TimestampNTZType()),
        T.StructField("span_start", T.TimestampNTZType()),
        T.StructField("span_end", T.TimestampNTZType()),
    ]
)
SYMBOLS_SCHEMA = T.StructType([T.StructField("symbol", T.StringType())])


def _least(a, b):
    return b if a is None else a if b is None else min(a, b)


def _greatest(a, b):
    return b if a is None else a if b is None else max(a, b)


def _all_nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


class ReconciliationTable:
    """Stored legs, trades, bounds and the per-symbol report under ``path``."""

    def __init__(self, spark: SparkSession, path: str, p: ReconcileParams = DEFAULT):
        self.spark = spark
        self.p = p
        self.legs = os.path.join(path, "legs")
        self.ledger = os.path.join(path, "ledger")
        self.bounds = os.path.join(path, "bounds")
        self.report = os.path.join(path, "report")
        self.rebuilt = os.path.join(path, "rebuilt")
        empty = ReconcileParts(
            spark.createDataFrame([], LEDGER_SCHEMA), spark.createDataFrame([], LEGS_SCHEMA), p
        )
        self.report_schema = _all_nullable(empty.report(sort=False).schema)
        empty.release()

    def create(self) -> None:
        for path, schema in (
            (self.legs, LEGS_SCHEMA),
            (self.ledger, LEDGER_SCHEMA),
            (self.bounds, BOUNDS_SCHEMA),
            (self.report, self.report_schema),
            (self.rebuilt, SYMBOLS_SCHEMA),
        ):
            versioned.create(self.spark, path, schema)

    def _stored(self, path: str, schema: T.StructType, before: int) -> DataFrame:
        return versioned.versions(self.spark, path, schema, before=before).drop(versioned.BATCH)

    def _previous_bounds(self, batch_id: int) -> Row:
        rows = versioned.versions(self.spark, self.bounds, BOUNDS_SCHEMA, before=batch_id)
        last = rows.agg(F.max_by(F.struct(*BOUNDS_SCHEMA.fieldNames()), versioned.BATCH).alias("b")).first().b
        return last if last is not None else Row(lo=None, hi=None, span_start=None, span_end=None)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch of legs and trades and rebuild the symbols it affects."""
        spark, p = self.spark, self.p
        versioned.write_version(
            batch.filter(F.col(SOURCE) == "legs").select(*LEGS_SCHEMA.fieldNames()), self.legs, batch_id
        )
        versioned.write_version(
            batch.filter(F.col(SOURCE) == "ledger").select(*LEDGER_SCHEMA.fieldNames()), self.ledger, batch_id
        )
        legs_old = self._stored(self.legs, LEGS_SCHEMA, batch_id)
        legs_all = self._stored(self.legs, LEGS_SCHEMA, batch_id + 1)
        legs_new = versioned.versions(spark, self.legs, LEGS_SCHEMA).filter(F.col(versioned.BATCH) == batch_id)
        ledger_all = self._stored(self.ledger, LEDGER_SCHEMA, batch_id + 1)
        ledger_new = versioned.versions(spark, self.ledger, LEDGER_SCHEMA).filter(
            F.col(versioned.BATCH) == batch_id
        )

        prev = self._previous_bounds(batch_id)
        found = model_time_bounds(ledger_new, p).first()
        lo, hi = _least(prev.lo, found.lo), _greatest(prev.hi, found.hi)
        bounds_changed = (lo, hi) != (prev.lo, prev.hi)

        touched = [legs_new.select("symbol"), model_trades(ledger_new, p).select("symbol")]
        span_start, span_end = prev.span_start, prev.span_end
        if lo is not None:
            inside = F.col("close_time").isNotNull() & (F.col("close_time") >= ntz_literal(lo)) & (
                F.col("entry_time") <= ntz_literal(hi)
            )
            entering = [legs_new.filter(inside)]
            if bounds_changed:
                was_inside = (
                    (F.col("close_time") >= ntz_literal(prev.lo)) & (F.col("entry_time") <= ntz_literal(prev.hi))
                    if prev.lo is not None
                    else F.lit(False)
                )
                newly = legs_old.filter(inside & ~F.coalesce(was_inside, F.lit(False)))
                entering.append(newly)
                touched.append(newly.select("symbol"))
            widened = entering[0].select("entry_time", "close_time")
            for more in entering[1:]:
                widened = widened.unionByName(more.select("entry_time", "close_time"))
            grown = widened.agg(F.min("entry_time").alias("s"), F.max("close_time").alias("e")).first()
            span_start, span_end = _least(prev.span_start, grown.s), _greatest(prev.span_end, grown.e)

        if span_start is not None and (span_start, span_end) != (prev.span_start, prev.span_end):
            trades = ledger_deals(ledger_all, p)
            now_in = (F.col("open_msk") <= ntz_literal(span_end)) & (F.col("close_msk") >= ntz_literal(span_start))
            was_in = (
                (F.col("open_msk") <= ntz_literal(prev.span_end)) & (F.col("close_msk") >= ntz_literal(prev.span_start))
                if prev.span_start is not None
                else F.lit(False)
            )
            touched.append(trades.filter(now_in & ~F.coalesce(was_in, F.lit(False))).select("symbol"))

        affected = touched[0]
        for more in touched[1:]:
            affected = affected.unionByName(more)
        affected = broadcast_if_small(affected.distinct().withColumnRenamed("symbol", "_sym"))
        same_symbol = F.col("symbol").eqNullSafe(F.col("_sym"))

        bounds = spark.createDataFrame([(lo, hi)], "lo timestamp_ntz, hi timestamp_ntz")
        span = spark.createDataFrame([(span_start, span_end)], "_s timestamp_ntz, _e timestamp_ntz")
        parts = ReconcileParts(
            ledger_all.join(affected, same_symbol, "left_semi"),
            legs_all.join(affected, same_symbol, "left_semi"),
            p,
            bounds=bounds,
            span=span,
        )
        versioned.write_version(parts.report(sort=False), self.report, batch_id)
        versioned.write_version(affected.select(F.col("_sym").alias("symbol")), self.rebuilt, batch_id)
        versioned.write_version(
            spark.createDataFrame([(lo, hi, span_start, span_end)], BOUNDS_SCHEMA), self.bounds, batch_id
        )
        parts.release()

    def current(self) -> DataFrame:
        """The report now: per symbol, the rows of the latest batch that rebuilt it."""
        rebuilt = (
            versioned.versions(self.spark, self.rebuilt, SYMBOLS_SCHEMA)
            .groupBy(F.col("symbol").alias("_sym"))
            .agg(F.max(versioned.BATCH).alias("_last"))
        )
        rows = versioned.versions(self.spark, self.report, self.report_schema)
        latest = rows.join(
            rebuilt, F.col("symbol").eqNullSafe(F.col("_sym")) & (F.col(versioned.BATCH) == F.col("_last"))
        )
        return latest.select(*self.report_schema.fieldNames())


def start_reconciliation(
    spark: SparkSession,
    legs_source: str,
    ledger_source: str,
    path: str,
    checkpoint: str,
    p: ReconcileParams = DEFAULT,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the reconciliation under ``path`` current from leg and ledger files landing in two folders."""
    table = ReconciliationTable(spark, path, p)
    table.create()
    legs = read_legs_stream(spark, legs_source, max_files_per_trigger).withColumn(SOURCE, F.lit("legs"))
    ledger = read_ledger_stream(spark, ledger_source, max_files_per_trigger).withColumn(SOURCE, F.lit("ledger"))
    both = legs.unionByName(ledger, allowMissingColumns=True)
    return (
        both.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(table.apply)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def reconciliation_table(spark: SparkSession, path: str, p: ReconcileParams = DEFAULT) -> DataFrame:
    """The current report kept by :func:`start_reconciliation` (28 columns, unsorted)."""
    return ReconciliationTable(spark, path, p).current()
