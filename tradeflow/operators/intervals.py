"""Range joins: which points of a key fall inside which closed intervals.

A join on ``key`` with a ``BETWEEN`` condition is quadratic per key: every
point of a busy symbol meets every interval of it. Here each interval is
exploded into the fixed-width time bins it covers and each point gets its
one bin; the join is then an equi-join on (key, bin) plus the exact test.
A point lies in exactly one bin, so every matching pair appears once.

Only inner pairs come out of the binned join. Unmatched rows are found by
looking for a first partner in the same bins, so the pairs, which may be many
times the rows, are never shuffled; an outer join on exploded rows would
invent unmatched copies. Inverted intervals (end before start) cover no bin
and match nothing.

Totals of the points in each interval need no pairs at all:
:func:`interval_totals` adds up runs of neighbouring points once and gives
each interval the few runs it is made of.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.timecols import from_epoch_micros, micros, micros_since_epoch, time_bin

_BIN = "_bin"

_CELL = dt.timedelta(hours=6)  # what meets in one group when points are totalled
_BITS = 2  # a block holds 4 blocks of the level below
_LEVELS = 8


class BinnedIntervals:
    """Points and closed intervals with equal keys, laid out in time bins; they meet where start <= time <= end.

    ``start`` and ``end`` are expressions over ``intervals``; the two inputs
    must not share column names. ``point_key`` and ``interval_key`` name one
    column each or equally long lists of columns compared pairwise.
    """

    def __init__(
        self,
        points: DataFrame,
        intervals: DataFrame,
        *,
        point_key: str | Sequence[str],
        point_time: str,
        interval_key: str | Sequence[str],
        start: Column,
        end: Column,
        bin_width: dt.timedelta,
    ):
        point_keys = [point_key] if isinstance(point_key, str) else list(point_key)
        interval_keys = [interval_key] if isinstance(interval_key, str) else list(interval_key)
        if len(point_keys) != len(interval_keys):
            raise ValueError("point_key and interval_key must have the same number of columns")
        with_bins = intervals.withColumn("_s", start).withColumn("_e", end)
        self._exploded = exploded = with_bins.withColumn(
            _BIN,
            F.explode(
                F.when(
                    F.col("_e") >= F.col("_s"),
                    F.sequence(time_bin("_s", bin_width), time_bin("_e", bin_width)),
                ).otherwise(F.array().cast("array<long>"))
            ),
        )
        self._located = located = points.withColumn("_pbin", time_bin(point_time, bin_width))
        cond = None
        for pk, ik in zip(point_keys, interval_keys):
            same = located[pk] == exploded[ik]
            cond = same if cond is None else cond & same
        self._meet = (
            cond
            & (located["_pbin"] == exploded[_BIN])
            & (located[point_time] >= exploded["_s"])
            & (located[point_time] <= exploded["_e"])
        )

    def pairs(self) -> DataFrame:
        """Every point with every interval it lies in, with all columns of both."""
        return self._located.join(self._exploded, self._meet, "inner").drop("_pbin", _BIN, "_s", "_e")

    def points_outside(self) -> DataFrame:
        """The points that lie in no interval; each is looked up in its one bin."""
        return self._located.join(self._exploded, self._meet, "left_anti").drop("_pbin")

    def intervals_with_points(self) -> DataFrame:
        """The intervals that hold a point, once for each bin in which they do."""
        return self._exploded.join(self._located, self._meet, "left_semi").drop(_BIN, "_s", "_e")


def interval_pairs(points: DataFrame, intervals: DataFrame, **layout) -> DataFrame:
    """Inner pairs of (point, interval), laid out as :class:`BinnedIntervals` describes."""
    return BinnedIntervals(points, intervals, **layout).pairs()


def interval_totals(
    points: DataFrame,
    intervals: DataFrame,
    *,
    key: Sequence[str],
    time: str,
    start: str,
    end: str,
    measures: Mapping[str, tuple[Callable[[str], Column], Column]],
) -> DataFrame:
    """Per distinct interval, totals over the points with equal keys and start <= time <= end.

    ``measures`` maps each output to an aggregate (``F.sum``, ``F.min`` or
    ``F.max``) and the value it takes from a point; values are computed only
    for points that lie in some interval. Intervals without a point have no row.

    Time is cut into cells of ``_CELL``. Points and the intervals that begin or
    end in a cell meet there, sorted by time, and are totalled without listing
    their pairs. Cells that lie whole in an interval are added up in blocks of
    1, 4, 16 and so on, so a long interval is made of few parts, too.
    """
    key = list(key)
    span = [*key, "_from", "_to"]
    totals = [total(value).alias(name) for name, (total, value) in measures.items()]
    merged = [total(name).alias(name) for name, (total, _) in measures.items()]
    located = points.withColumn("_time", micros_since_epoch(time)).withColumn("_cell", time_bin(time, _CELL))
    types = {f.name: f.dataType for f in points.agg(*totals).schema}
    spans = intervals.where(F.col(end) >= F.col(start)).dropna(subset=key).select(
        *key, micros_since_epoch(start).alias("_from"), micros_since_epoch(end).alias("_to"),
        time_bin(start, _CELL).alias("_first"), time_bin(end, _CELL).alias("_last"),
    ).distinct()

    edges = spans.select(*span, F.col("_from").alias("_time"), F.explode(F.array_distinct(F.array("_first", "_last"))).alias("_cell"))
    in_order = Window.partitionBy(*key, "_cell").orderBy("_time", F.col("_to").isNull())
    line = located.dropna(subset=key).unionByName(edges, allowMissingColumns=True).select(
        "*", F.max("_to").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("_reach"), F.row_number().over(in_order).alias("_nth")
    )
    inside = F.col("_to").isNull() & (F.col("_reach") >= F.col("_time"))
    values = [F.when(inside, value.cast(types[name])).alias(name) for name, (_, value) in measures.items()]
    parts = spans.select(*span).schema.fields + [T.StructField(name, kind) for name, kind in types.items()]
    at_edges = line.select(*span, "_cell", "_time", "_nth", *values).mapInArrow(
        _cell_totals(span, {name: total for name, (total, _) in measures.items()}), T.StructType(parts)
    )

    blocks = spans.select(*span, F.explode(_whole_blocks(F.col("_first") + 1, F.col("_last"), _LEVELS)).alias("_b"))
    held = F.expr(f"sequence(shiftleft(_b._block, {_BITS} * _b._level), shiftleft(_b._block + 1, {_BITS} * _b._level) - 1)")
    cells = blocks.select(*key, "_b").distinct().select(*key, "_b", F.explode(held).alias("_cell"))
    whole = located.join(cells, [*key, "_cell"]).groupBy(*key, "_b").agg(*totals)
    found = at_edges.unionByName(blocks.join(whole, [*key, "_b"]).drop("_b")).groupBy(*span).agg(*merged)
    return found.select(*key, from_epoch_micros("_from").alias(start), from_epoch_micros("_to").alias(end), *measures)


def _over_ranges(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, merge: np.ufunc, nothing) -> np.ndarray:
    """``merge`` over ``values[lo:hi]`` for each pair of places; runs of 2, 4, 8 and so on values are merged once for all."""
    found = np.full(len(lo), nothing, dtype=values.dtype)
    while np.any(lo < hi):
        odd = np.flatnonzero((lo < hi) & (lo % 2 == 1))
        found[odd] = merge(found[odd], values[lo[odd]])
        lo = lo + lo % 2
        odd = np.flatnonzero((lo < hi) & (hi % 2 == 1))
        found[odd] = merge(found[odd], values[hi[odd] - 1])
        lo, hi = lo // 2, hi // 2
        even = len(values) // 2 * 2
        values = merge(values[0:even:2], values[1:even:2])
    return found


def _total(values: pa.Array, lo: np.ndarray, hi: np.ndarray, total: Callable) -> pa.Array:
    """Sum, least or greatest of ``values[lo:hi]`` for each pair of places; NULLs are passed over."""
    known = values.is_valid().to_numpy(zero_copy_only=False)
    if total is F.sum:
        seen = _over_ranges(known.astype(np.int64), lo, hi, np.add, 0) > 0
        sums = _over_ranges(values.fill_null(0).to_numpy(zero_copy_only=False), lo, hi, np.add, 0)
        return pa.array(sums, values.type, mask=~seen)
    # The least and greatest are found by rank, which suits every type; NULLs rank beyond all values.
    order = pc.sort_indices(values).to_numpy()
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.arange(len(order))
    merge, nothing = {F.min: (np.minimum, len(order)), F.max: (np.maximum, -1)}[total]
    best = _over_ranges(np.where(known, ranks, nothing), lo, hi, merge, nothing)
    seen = best != nothing
    return values.take(pa.array(order[np.where(seen, best, 0)], mask=~seen))


def _cell_totals(span: list[str], measures: Mapping[str, Callable]):
    """Totals of the points that each interval holds in its cell; rows come sorted by cell and time."""
    width = micros(_CELL)

    def totals(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        column = lambda name: rows.column(name).to_numpy()
        begins = column("_cell") * width
        # Cells follow one another on one line, each with a gap behind it.
        origin = np.cumsum(column("_nth") == 1) * 2 * width
        is_point = rows.column("_to").is_null().to_numpy()
        at = origin + np.clip(column("_time") - begins, 0, width)
        ends = rows.column("_to").fill_null(0).to_numpy()
        lo = np.searchsorted(at[is_point], at[~is_point])
        hi = np.searchsorted(at[is_point], (origin + np.clip(ends - begins, 0, width))[~is_point], side="right")
        some = lo < hi
        if some.any():
            points = rows.filter(pa.array(is_point)).combine_chunks()
            found = rows.select(span).filter(pa.array(~is_point)).filter(pa.array(some))
            for name, total in measures.items():
                values = pa.concat_arrays(points.column(name).chunks)
                found = found.append_column(name, _total(values, lo[some], hi[some], total))
            yield from found.combine_chunks().to_batches()

    def run(batches):
        held: list[pa.RecordBatch] = []  # the last cell may go on in the next batch
        for batch in batches:
            new = np.flatnonzero(batch.column("_nth").to_numpy() == 1)
            if len(new):
                yield from totals([*held, batch.slice(0, new[-1])])
                held = []
            held.append(batch.slice(new[-1] if len(new) else 0))
        if held:
            yield from totals(held)

    return run


def _whole_blocks(lo: Column, hi: Column, levels: int) -> Column:
    """The largest blocks that together hold the numbers from ``lo`` up to, but not including, ``hi``."""

    def numbers(first: Column, stop: Column) -> Column:
        return F.when(stop > first, F.sequence(first, stop - 1)).otherwise(F.array().cast("array<long>"))

    def within(level: int) -> tuple[Column, Column]:
        bits = _BITS * level
        return F.shiftright(lo + ((1 << bits) - 1), bits), F.shiftright(hi, bits)

    found = []
    for level in range(levels):
        first, stop = within(level)
        taken = numbers(first, stop)
        if level + 1 < levels:
            # what the next larger blocks hold is left to them
            above_first, above_stop = (F.shiftleft(n, _BITS) for n in within(level + 1))
            sides = F.concat(numbers(first, above_first), numbers(above_stop, stop))
            taken = F.when(above_stop > above_first, sides).otherwise(taken)
        found.append(F.transform(taken, lambda n: F.struct(F.lit(level).alias("_level"), n.alias("_block"))))
    return F.concat(*found)
