"""Time arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def micros(delta: dt.timedelta) -> int:
    """Whole microseconds in a time span."""
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def shift(ts: Column | str, delta: dt.timedelta) -> Column:
    """``ts`` moved by a fixed span (no time-zone rules involved)."""
    return F.timestamp_add("MICROSECOND", F.lit(micros(delta)), F.col(ts) if isinstance(ts, str) else ts)


def micros_since_epoch(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to ``ts`` as a long."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, fractions of a second kept, as a double."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(1_000_000.0)


def from_epoch_millis(ms: Column) -> Column:
    """``timestamp_ntz`` that lies ``ms`` milliseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH))


def from_epoch_micros(us: Column | str) -> Column:
    """``timestamp_ntz`` that lies ``us`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", F.col(us) if isinstance(us, str) else us, F.expr(_EPOCH))


def time_bin(ts: Column | str, width: dt.timedelta) -> Column:
    """Index of the fixed-width time bin holding ``ts`` (floor division)."""
    return F.floor(micros_since_epoch(ts) / F.lit(micros(width))).cast("long")


def days_between_dates(first: Column | str, last: Column | str) -> Column:
    """Calendar days (midnights crossed) from the date of ``first`` to that of ``last``."""
    f = F.col(first) if isinstance(first, str) else first
    la = F.col(last) if isinstance(last, str) else last
    return F.datediff(F.to_date(la), F.to_date(f))


def ntz_literal(value: dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime (NULL for None).

    Built from text, so no time zone is involved and filters on it reach
    the Parquet scan.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
