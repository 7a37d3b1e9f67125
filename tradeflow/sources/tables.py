"""Typed reads of the trading tables, and the writers of the cleaned copies.

A read never drops or alters a row. It checks each file's own schema against
the fixed one first, so a missing column or a column of another type stops
the job instead of turning silently into NULLs.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.sources.schemas import (
    INSTRUMENTS_SCHEMA,
    LEDGER_SCHEMA,
    LEGS_SCHEMA,
    TRADE_MODELS_SCHEMA,
)

# Widenings that keep every value exact; anything else is a type mismatch.
_SAFE_WIDENING = {
    (T.IntegerType(), T.LongType()),
    (T.ShortType(), T.LongType()),
    (T.ShortType(), T.IntegerType()),
    (T.ByteType(), T.LongType()),
    (T.ByteType(), T.IntegerType()),
    (T.FloatType(), T.DoubleType()),
    (T.IntegerType(), T.DoubleType()),
}


TABLES_SETTING = "tradeflow.tables.dir"


class SchemaMismatch(ValueError):
    """A source file lacks a column or stores it with an unreadable type."""


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def _check_columns(stored: T.StructType, schema: T.StructType, what: str) -> None:
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in schema.fields:
        have = found.get(field.name)
        if have is None:
            problems.append(f"missing column {field.name}")
        elif have != field.dataType and (have, field.dataType) not in _SAFE_WIDENING:
            problems.append(
                f"column {field.name} is {have.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_typed(
    spark: SparkSession, path: str, schema: T.StructType, what: str
) -> DataFrame:
    """Read Parquet at ``path`` and return exactly ``schema``'s columns.

    Only the files' footers are inspected up front; the scan itself stays
    lazy, so filters and column pruning still reach the Parquet reader.
    ``orders`` texts may repeat a key within an order; the last value counts.
    """
    df = spark.read.parquet(path)
    _check_columns(df.schema, schema, what)
    files = [unquote(f) for f in df.inputFiles()]
    if len(files) > 1:
        # the schema of the whole is that of one file; a column that another lacks would read as NULL
        with ThreadPoolExecutor(16) as pool:
            for file, stored in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files), strict=True):
                _check_columns(stored, schema, f"{what}, {file}")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The account ledger: one row per closed trade, 27 typed columns."""
    return read_typed(spark, path, LEDGER_SCHEMA, "ledger")


def read_legs(spark: SparkSession, path: str) -> DataFrame:
    """The screener's legs: one row per leg, 9 typed columns, no key."""
    return read_typed(spark, path, LEGS_SCHEMA, "screener legs")


def read_instruments(spark: SparkSession, path: str) -> DataFrame:
    """The list of tradable instruments, one row per symbol."""
    return read_typed(spark, path, INSTRUMENTS_SCHEMA, "instruments")


def read_trade_models(spark: SparkSession, path: str) -> DataFrame:
    """The list of model names seen in the ledger with their numeric codes."""
    return read_typed(spark, path, TRADE_MODELS_SCHEMA, "trade models")


def load_ledger_trades(spark: SparkSession, path: str) -> DataFrame:
    """Typed ledger with its 27 columns plus ``close_date``, every row kept.

    ``close_date`` is the calendar date of ``close_time`` (NULL when the close
    time is NULL); it is the partition column of the stored ledger table.
    """
    ledger = read_ledger(spark, path)
    return ledger.withColumn("close_date", F.to_date("close_time"))


def load_screener_legs(spark: SparkSession, path: str) -> DataFrame:
    """Typed screener legs, repeats and open legs included."""
    return read_legs(spark, path)


def new_table_path(spark: SparkSession, name: str) -> str:
    """Path for a new copy of table ``name`` that no earlier run wrote.

    It lies in the folder named by the session setting ``tradeflow.tables.dir``,
    or else under ``spark.checkpoint.dir``. A local session with neither gets a
    temporary folder; on a cluster one of them is required.
    """
    folder = spark.conf.get(TABLES_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {TABLES_SETTING} to the folder for the cleaned tables")
        folder = tempfile.mkdtemp(prefix="tradeflow-tables-")
    return f"{folder}/{name}-{uuid.uuid4().hex}"


def write_ledger_table(ledger: DataFrame, target: str, files_per_day: int = 0) -> None:
    """Write the ledger as Parquet partitioned by ``close_date``.

    Rows are range-partitioned on (close_date, id) first, so each task writes
    a contiguous run of days and a busy day is spread over several tasks by
    id instead of landing in one task. ``files_per_day`` bounds the number of
    output partitions when given; otherwise the session's shuffle partition
    count is used.
    """
    if "close_date" not in ledger.columns:
        ledger = ledger.withColumn("close_date", F.to_date("close_time"))
    spark = ledger.sparkSession
    parts = files_per_day or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        ledger.repartitionByRange(parts, "close_date", "id")
        .write.mode("overwrite")
        .partitionBy("close_date")
        .parquet(target)
    )


def read_ledger_table(spark: SparkSession, target: str) -> DataFrame:
    """Read a ledger table written by :func:`write_ledger_table`."""
    schema = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("close_date", T.DateType())])
    return spark.read.schema(schema).parquet(target).select(schema.fieldNames())


def write_leg_table(legs: DataFrame, target: str) -> None:
    """Write the screener legs as Parquet, unchanged."""
    legs.write.mode("overwrite").parquet(target)
