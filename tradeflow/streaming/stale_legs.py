"""Screener legs held open too long, reported while the leg stream runs.

The stream keeps one row per leg: when it first closed and the latest time
any of its rows speaks of. That is a streaming aggregation, so no row is
dropped for coming late and the order of arrival changes nothing. A leg
turns stale because time passes, not because something arrives for it.
So the report compares each leg's age with the latest time seen in the whole
table when it is read, and needs no further row of the leg.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions.timecols import shift
from tradeflow.streaming import versioned
from tradeflow.streaming.aggregates import read_legs_stream, start_upserts

LEG_KEY = ["symbol", "entry_time", "link"]
LEG_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("entry_time", T.TimestampNTZType()),
        T.StructField("link", T.StringType()),
        T.StructField("closed_at", T.TimestampNTZType()),
        T.StructField("last_seen", T.TimestampNTZType()),
    ]
)
MAX_HOLD = dt.timedelta(hours=24)


def leg_updates(legs: DataFrame) -> DataFrame:
    """One row per leg of a leg stream (or table); rows equal in symbol, entry time and link are one leg."""
    return legs.groupBy(*LEG_KEY).agg(
        F.min("close_time").alias("closed_at"), F.max(F.greatest("entry_time", "close_time")).alias("last_seen")
    )


def start_stale_legs(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the legs in ``table`` current from screener leg files landing in ``source``."""
    stream = read_legs_stream(spark, source, max_files_per_trigger)
    return start_upserts(leg_updates(stream), table, LEG_SCHEMA, checkpoint, trigger)


def stale_legs(legs: DataFrame, max_hold: dt.timedelta = MAX_HOLD) -> DataFrame:
    """Legs of :func:`leg_updates` held for longer than ``max_hold``, still open or closed since.

    ``closed_at`` is NULL while the leg is open; an open leg's age is measured
    up to the latest time in the whole table.
    """
    now = legs.agg(F.max("last_seen").alias("_now"))
    since = shift("entry_time", max_hold)
    return (
        legs.crossJoin(F.broadcast(now))
        .filter(F.coalesce("closed_at", "_now") > since)
        .select(*LEG_KEY, since.alias("stale_since"), "closed_at")
    )


def stale_legs_table(spark: SparkSession, table: str, max_hold: dt.timedelta = MAX_HOLD) -> DataFrame:
    """The stale legs of a table kept by :func:`start_stale_legs`, as of the latest time it has seen."""
    return stale_legs(versioned.latest(spark, table, LEG_SCHEMA, LEG_KEY), max_hold)
