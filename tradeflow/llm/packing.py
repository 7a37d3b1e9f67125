"""Packing tokenised documents into as few fixed-size sequences as possible.

A document longer than a sequence is cut; all its pieces but the first fill a
sequence each. What remains is bin packing, solved on the histogram of piece
lengths, which has at most ``capacity`` entries however many documents there
are. Bin completion takes the largest length left and searches, branch and
bound, the undominated fillings of the room beside it: larger pieces first, a
branch ends once its waste can't beat the best filling known, and the best-fit
filling is the first incumbent. A filling is repeated while its lengths last,
so the plan is a short table. Spark then numbers the pieces of each length and
looks up each one's place in the plan.
"""

from __future__ import annotations

import base64
import zlib
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.shared import slices, stored, with_fields

# how text is split before byte pairs are merged: endings, words, numbers, symbols and white space
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass(frozen=True)
class Slot:
    """Where the pieces of one length go, from the ``first``-th on: ``each`` to a sequence."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


def best_filling(lengths: Sequence[int], counts: dict[int, int], room: int, nodes: int) -> dict[int, int]:
    """Copies of each length that together leave the least of ``room`` unused.

    ``lengths`` are ascending and ``counts`` says how many there are of each.
    The first branch takes the largest piece that fits again and again. The
    search ends at a filling without waste, or after ``nodes`` steps back with
    the best filling so far.
    """
    best, waste, steps = {}, room, nodes
    all_up_to = np.cumsum([n * counts[n] for n in lengths])

    def search(chosen: dict[int, int], left: int, below: int) -> None:
        nonlocal best, waste, steps
        if left < waste:
            best, waste = dict(chosen), left
        for at in range(bisect_right(lengths, left, hi=below) - 1, -1, -1):
            if not waste or steps <= 0 or left - all_up_to[at] >= waste:
                return  # even all the pieces left would waste as much
            length = lengths[at]
            for copies in range(min(counts[length], left // length), 0, -1):
                search(chosen | {length: copies}, left - copies * length, at)
                steps -= 1
                if not waste or steps <= 0:
                    return

    search({}, room, len(lengths))
    return best


def _best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Fillings and how often each is used when every piece, largest first, goes where it leaves least room."""
    by_room: dict[int, list[tuple[int, dict[int, int]]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = min((r for r in by_room if r >= length), default=capacity)
            times, filling = by_room[room].pop() if room in by_room else (left, {})
            if room in by_room and not by_room[room]:
                del by_room[room]
            # the sequence just added to has the least room, so it takes all it can
            copies = min(room // length, left)
            used = min(times, left // copies)
            left -= used * copies
            by_room.setdefault(room - copies * length, []).append((used, filling | {length: copies}))
            if times > used and filling:
                by_room.setdefault(room, []).append((times - used, filling))
    return [group for groups in by_room.values() for group in groups]


def _complete_bins(histogram: dict[int, int], capacity: int, nodes: int) -> list[tuple[int, dict[int, int]]]:
    """Fillings and how often each is used when the largest piece left always gets its best company."""
    counts = {n: c for n, c in histogram.items() if c}
    lengths, fillings = sorted(counts), []
    while lengths:
        top = lengths[-1]
        counts[top] -= 1
        each = best_filling(lengths, counts, capacity - top, nodes)
        counts[top] += 1
        each[top] = each.get(top, 0) + 1
        times = min(counts[n] // k for n, k in each.items())
        fillings.append((times, each))
        for n, k in each.items():
            counts[n] -= k * times
            if not counts[n]:
                lengths.remove(n)
    return fillings


def plan_sequences(histogram: dict[int, int], capacity: int, nodes: int = 400) -> tuple[list[Slot], int]:
    """Slots for every piece of ``histogram`` (length: count), and the number of sequences.

    Best fit over all pieces is the incumbent; bin completion replaces it
    where it needs no more sequences.
    """
    size = lambda fillings: sum(times for times, _ in fillings)
    fillings = min(_complete_bins(histogram, capacity, nodes), _best_fit(histogram, capacity), key=size)
    used = dict.fromkeys(histogram, 0)
    slots, sequence = [], 0
    for times, each in fillings:
        offset = 0
        for n, k in each.items():
            slots.append(Slot(n, used[n], k, sequence, offset))
            offset += n * k
            used[n] += k * times
        sequence += times
    return slots, sequence


def rank_encoding(ranks: bytes):
    """The byte-level encoding of a rank file: lines of a token in base 64 and its id."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(token): int(n) for token, n in pairs}, special_tokens={})


_encodings: dict = {}


def _pieces(ranks, capacity: int, end: int):
    last = int(end).to_bytes(4, "little")

    def run(batches):
        from pyspark import TaskContext

        key = zlib.crc32(ranks.value)
        if key not in _encodings:
            _encodings[key] = rank_encoding(ranks.value)
        task = TaskContext.get().partitionId()
        met = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for start, texts in slices(batch.column("_text").to_pylist(), 1_000_000):
                rows, columns = [], ([], [], [], [], [])
                for i, text in enumerate(texts):
                    ids = np.array(_encodings[key].encode_ordinary(text), dtype="<u4").tobytes() + last
                    size = len(ids) // 4
                    cut = size % capacity or capacity
                    for piece, at in enumerate([0, *range(cut, size, capacity)]):
                        length = cut if not piece else capacity
                        rows.append(start + i)
                        for column, value in zip(columns, (piece, at, length, zlib.crc32(ids[4 * at : 4 * (at + length)]), met[length]), strict=True):
                            column.append(value)
                        met[length] += 1
                kept = batch.drop_columns(["_text"]).take(pa.array(rows, pa.int64()))
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
                yield pa.record_batch(
                    [*kept.columns, *arrays, pa.array([task] * len(rows), pa.int32())],
                    [*kept.schema.names, "piece", "start", "length", "ids_crc32", "_nth", "_task"],
                )

    return run


def _places(slots: list[Slot]):
    """Looks up each piece's slot by its length and its number among the pieces of that length."""
    slots = sorted(slots, key=lambda s: (s.length, s.first))
    table = {k: np.array([getattr(s, k) for s in slots], dtype=np.int64) for k in ("length", "first", "each", "sequence", "offset")}
    begins = np.searchsorted(table["length"], np.arange(table["length"].max(initial=0) + 2))

    def run(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            at = np.empty(len(length), dtype=np.int64)
            for n in np.unique(length):
                here = length == n
                at[here] = begins[n] + np.searchsorted(table["first"][begins[n] : begins[n + 1]], rank[here], side="right") - 1
            past = rank - table["first"][at]
            sequence = table["sequence"][at] + past // table["each"][at]
            offset = table["offset"][at] + past % table["each"][at] * length
            kept = batch.drop_columns(["_rank"])
            yield pa.record_batch([*kept.columns, pa.array(sequence), pa.array(offset)], [*kept.schema.names, "sequence_id", "offset"])

    return run


def pack_documents(
    docs: DataFrame, text: Column, keep: list[str], ranks_path: str, capacity: int = 2048, end_of_text: int = 0
) -> DataFrame:
    """One row per piece: its tokens' place in the document and in a sequence.

    ``ranks_path`` is the rank file of a byte-level vocabulary.
    A NULL or empty text is the end-of-text id alone. Repeated rows are
    packed like any others. An empty table gives no rows.
    """
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(*keep, text.alias("_text"))
    kept, layout = rows.drop("_text"), "piece int, start long, length long, ids_crc32 long"
    # the numbering of pieces by task must not change if a task runs again
    pieces = stored(rows.mapInArrow(_pieces(ranks, capacity, end_of_text), with_fields(kept, layout, "_nth long, _task int")))
    by_task = pieces.groupBy("length", "_task").count()
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots, _ = plan_sequences(histogram, capacity)
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "_task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    ranked = pieces.join(before, ["length", "_task"]).withColumn("_rank", F.col("_nth") + F.col("_before"))
    ranked = ranked.select(*keep, "piece", "start", "length", "ids_crc32", "_rank")
    return ranked.mapInArrow(_places(slots), with_fields(kept, layout, "sequence_id long, offset long"))
