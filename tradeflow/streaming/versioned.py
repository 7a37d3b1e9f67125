"""A keyed result table kept current by micro-batches, with exactly-once writes.

Each micro-batch writes the rows it changed as one *version*: a Parquet
folder ``batch=<id>`` under the table. A batch that is run again after a
failure (Structured Streaming replays an uncommitted batch with the same id
and the same input) overwrites its own version, so nothing is counted twice.
The current table is, for every key, the row of the highest version that
holds that key. Reading it is one aggregate grouped by the key, partial in
each task, so no key's versions are gathered in one place.

Versions accumulate with the number of batches; a long-running table is
best restarted now and then from a snapshot of :func:`latest` written as its
first version.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def version_path(table: str, batch_id: int) -> str:
    return os.path.join(table, f"{BATCH}={batch_id}")


def create(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Give ``table`` an empty first version so it can be read before any batch ran.

    An existing table is left as it is.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(version_path(table, -1))


def write_version(rows: DataFrame, table: str, batch_id: int) -> None:
    """Store ``rows`` as version ``batch_id`` of ``table``, replacing an earlier attempt of it."""
    rows.write.mode("overwrite").parquet(version_path(table, batch_id))


def versions(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Every stored row with its version number, optionally only versions below ``before``."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    rows = spark.read.schema(full).parquet(table)
    if before is not None:
        rows = rows.filter(F.col(BATCH) < F.lit(before))
    return rows


def latest(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    key: Sequence[str],
    before: int | None = None,
) -> DataFrame:
    """The current rows: for every key, the row from the highest version holding it.

    NULL key values are a key like any other.
    """
    rows = versions(spark, table, schema, before)
    values = [f.name for f in schema.fields if f.name not in key]
    if not values:
        return rows.select(*key).distinct()
    newest = F.max_by(F.struct(*values), BATCH).alias("_row")
    agg = rows.groupBy(*key).agg(newest)
    return agg.select(*[F.col(k) for k in key], *[F.col(f"_row.{v}").alias(v) for v in values]).select(
        *schema.fieldNames()
    )

