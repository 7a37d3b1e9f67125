"""Daily profit per model and deals assembled from legs, kept current from streams.

Both are Spark streaming aggregations in update mode: the state store holds
one aggregate per key, each micro-batch emits the keys it changed, and the
versioned table (:mod:`tradeflow.streaming.versioned`) records them
exactly once. After every row has arrived, the table equals the batch
result (:func:`tradeflow.plans.ledger_reports.model_daily_pnl`, and the
deals of closed legs).

Late rows are never dropped by default: the state keeps every key, which
for the daily profit is one row per model and day. ``late_by`` sets a
watermark instead, so state for keys older than the newest close time minus
``late_by`` is released; a row arriving later than that is then ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradeflow.plans import ledger_reports as lr
from tradeflow.sources.schemas import LEDGER_SCHEMA, LEGS_SCHEMA
from tradeflow.streaming import versioned

DAILY_PNL_KEY = ["model_name", "close_date"]
DAILY_PNL_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("close_date", T.DateType()),
        T.StructField("trades", T.LongType()),
        T.StructField("net_profit", T.DoubleType()),
        T.StructField("realized_pnl", T.DoubleType()),
        T.StructField("commission", T.DoubleType()),
        T.StructField("funding", T.DoubleType()),
        T.StructField("volume_usd", T.DoubleType()),
    ]
)

DEAL_KEY = ["symbol", "deal_exit"]
DEAL_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("deal_exit", T.TimestampNTZType()),
        T.StructField("deal_start", T.TimestampNTZType()),
        T.StructField("leg_count", T.LongType()),
        T.StructField("pnl", T.DoubleType()),
    ]
)


def read_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing in ``folder``, read as a stream with a fixed schema.

    Files are taken oldest first; ``max_files_per_trigger`` bounds how many
    one micro-batch reads.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_ledger_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, folder, LEDGER_SCHEMA, max_files_per_trigger)


def read_legs_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, folder, LEGS_SCHEMA, max_files_per_trigger)


def daily_pnl_updates(ledger: DataFrame, late_by: str | None = None) -> DataFrame:
    """The daily profit aggregate of a ledger stream (or table), one row per model and day."""
    closed = ledger.filter(F.col("close_time").isNotNull())
    if late_by is None:
        return lr.model_daily_pnl(closed).select(*DAILY_PNL_SCHEMA.fieldNames())
    day = F.window("close_time", "1 day")
    agg = (
        closed.withWatermark("close_time", late_by)
        .groupBy("model_name", day.alias("_day"))
        .agg(*lr.daily_pnl_aggregates())
    )
    return agg.withColumn("close_date", F.to_date("_day.start")).select(*DAILY_PNL_SCHEMA.fieldNames())


def deal_updates(legs: DataFrame, late_by: str | None = None) -> DataFrame:
    """Deals of closed legs: per (symbol, close time) the earliest entry, leg count and summed pnl.

    Repeated legs count once each; ``pnl`` is NULL when no leg has one.
    """
    closed = legs.filter(F.col("close_time").isNotNull())
    if late_by is not None:
        closed = closed.withWatermark("close_time", late_by)
    agg = closed.groupBy("symbol", "close_time").agg(
        F.min("entry_time").alias("deal_start"),
        F.count("*").alias("leg_count"),
        F.sum("pnl").alias("pnl"),
    )
    return agg.withColumnRenamed("close_time", "deal_exit").select(*DEAL_SCHEMA.fieldNames())


def start_upserts(
    updates: DataFrame,
    table: str,
    schema: T.StructType,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in update mode into the versioned ``table``.

    ``trigger`` holds the keyword arguments of ``DataStreamWriter.trigger``;
    the default processes everything available and stops.
    """
    versioned.create(updates.sparkSession, table, schema)
    names = schema.fieldNames()

    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(batch.select(*names), table, batch_id)

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_model_daily_pnl(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    late_by: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the daily profit per model in ``table`` current from ledger files landing in ``source``."""
    stream = read_ledger_stream(spark, source, max_files_per_trigger)
    return start_upserts(daily_pnl_updates(stream, late_by), table, DAILY_PNL_SCHEMA, checkpoint, trigger)


def start_deal_assembly(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    late_by: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the deals in ``table`` current from screener leg files landing in ``source``."""
    stream = read_legs_stream(spark, source, max_files_per_trigger)
    return start_upserts(deal_updates(stream, late_by), table, DEAL_SCHEMA, checkpoint, trigger)


def model_daily_pnl_table(spark: SparkSession, table: str) -> DataFrame:
    """The current daily profit rows of a table kept by :func:`start_model_daily_pnl`."""
    return versioned.latest(spark, table, DAILY_PNL_SCHEMA, DAILY_PNL_KEY)


def deal_table(spark: SparkSession, table: str) -> DataFrame:
    """The current deals of a table kept by :func:`start_deal_assembly`."""
    return versioned.latest(spark, table, DEAL_SCHEMA, DEAL_KEY)
