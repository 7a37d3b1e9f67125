"""Stale legs while a stream runs, stops and starts again; all legs are made up."""

import datetime as dt

from tradeflow.sources.schemas import LEGS_SCHEMA
from tradeflow.streaming.stale_legs import leg_updates, stale_legs, stale_legs_table, start_stale_legs

START = dt.datetime(2025, 5, 1)
HOUR = dt.timedelta(hours=1)


def leg(symbol, entered, closed=None, link=None):
    row = dict(symbol=symbol, entry_time=START + entered * HOUR, close_time=None if closed is None else START + closed * HOUR, link=link)
    return tuple(row.get(n) for n in LEGS_SCHEMA.fieldNames())


ARRIVALS = [
    [leg("AA", 0), leg("AA", 0), leg("BB", 1, link="x"), leg("CC", 0, 24), leg("DD", 0, 25)],
    [leg("EE", 25)],  # nothing more of AA and BB arrives, yet AA turns stale: the latest time is now 25 hours
    [leg("AA", 0, 3), leg("BB", 1, 90, link="x"), leg("BB", 1, 80, link="x"), leg("BB", 1)],
]
#: (symbol, link, hours until closed) reported after each arrival.
REPORTS = [
    {("AA", None, None), ("DD", None, 25)},
    {("AA", None, None), ("DD", None, 25)},
    {("BB", "x", 80), ("BB", None, None), ("DD", None, 25), ("EE", None, None)},
]


def shown(df):
    rows = df.collect()
    assert all(r.stale_since == r.entry_time + 24 * HOUR for r in rows)
    found = {(r.symbol, r.link, r.closed_at and (r.closed_at - START) / HOUR) for r in rows}
    assert len(found) == len(rows)
    return found


def test_reports_follow_the_stream(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    for rows, expected in zip(ARRIVALS, REPORTS, strict=True):
        spark.createDataFrame(rows, LEGS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        start_stale_legs(spark, source, table, checkpoint).awaitTermination()
        assert shown(stale_legs_table(spark, table)) == expected


def test_order_of_arrival_changes_nothing(spark):
    every = spark.createDataFrame([r for rows in reversed(ARRIVALS) for r in rows], LEGS_SCHEMA)
    assert shown(stale_legs(leg_updates(every))) == REPORTS[-1]
    assert shown(stale_legs(leg_updates(every.limit(0)))) == set()
