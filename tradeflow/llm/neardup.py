"""Near-duplicate texts by order min-hashing and banded alignment.

A text's k-mers are its runs of five words, each labelled with its number of
earlier occurrences. For every hash function the ``picked`` smallest k-mers
are taken and kept in text order, so two texts agree where they share k-mers
*and* their order, which follows edit similarity. Texts that agree on a whole
band of functions are candidates. A candidate pair is confirmed by aligning
the k-mers: the longest common subsequence within the band of offsets that a
similarity of ``similarity`` allows, over the number of k-mers in either text.
Only pairs whose signatures allow that similarity are aligned: a signature has
one bit of each of ``SIGNATURE`` functions, so the bits in which two texts differ
tell how alike they are.

Exact copies are folded first and get their text's class. In each bucket of
candidates every text is compared with up to ``leads`` leading texts of other
classes: one of each class in turn, that with the most matches first, so that
an original leads before its copies. Texts that have not led stay, matched or
not, while a bucket holds several classes of them. They are bucketed again: by
bands of more functions, and by as many more bands as keep the chance that a
true pair meets. Unlike texts that share a passage fall apart by a constant
factor each time, and no bucket is ever compared pair by pair.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass, replace
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.components import connected_components
from tradeflow.llm.shared import code_points, slices, stored

_BASE = np.uint64(0x9E3779B97F4A7C15)
SIGNATURE = 512


@dataclass(frozen=True)
class NearDuplicateParams:
    """A pair at the least similarity meets in some band with a chance above 0.999."""

    similarity: float = 0.8
    words: int = 5
    picked: int = 2
    rows: int = 2
    bands: int = 16
    leads: int = 8

    def stricter(self) -> NearDuplicateParams:
        """More functions per band, and more bands, so that a pair at the least similarity meets as surely as before.

        The smaller buckets that follow are compared with more of their texts.
        """
        agree = self.similarity**self.picked
        missed = self.bands * math.log1p(-(agree**self.rows))
        rows = self.rows + 3
        return replace(self, rows=rows, leads=8 * self.leads, bands=math.ceil(missed / math.log1p(-(agree**rows))))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _word_character(codes: np.ndarray) -> np.ndarray:
    """Letters and digits; beyond ASCII all but punctuation and spaces."""
    beyond = (codes >= 0xAA) & ~((codes >= 0x2000) & (codes <= 0x206F)) & ~((codes >= 0x3000) & (codes <= 0x303F))
    beyond &= ~np.isin(codes, (0xAB, 0xAC, 0xAD, 0xB0, 0xB6, 0xB7, 0xBB, 0xBF))
    return ((codes >= 97) & (codes <= 122)) | ((codes >= 48) & (codes <= 57)) | beyond


def kmers(texts: list[str], k: int) -> list[np.ndarray]:
    """Each text's labelled k-mers in order as 64-bit hashes; a shorter text is one k-mer."""
    codes, starts = code_points(texts, 1)
    inside = _word_character(codes)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    at = np.flatnonzero(first)
    if not len(at):
        return [np.empty(0, dtype=np.uint64) for _ in texts]
    order = np.arange(len(codes)) - np.repeat(np.concatenate([[0], at]), np.diff(np.concatenate([[0], at, [len(codes)]])))
    power = np.cumprod(np.full(int(order.max()) + 1, _BASE | np.uint64(1), dtype=np.uint64))
    words = _mix(np.add.reduceat(np.where(inside, (codes.astype(np.uint64) + np.uint64(1)) * power[order], np.uint64(0)), at))
    cuts = np.searchsorted(at, starts)
    out = []
    for i in range(len(texts)):
        w = words[cuts[i] : cuts[i + 1]]
        size = max(len(w) - k + 1, min(len(w), 1))
        h = np.zeros(size, dtype=np.uint64)
        for j in range(min(k, len(w))):
            h = _mix(h * _BASE + w[j : j + size])
        by_value = np.argsort(h, kind="stable")
        ranked = h[by_value]
        new = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if size else np.empty(0, dtype=bool)
        if not new.all():
            place = np.arange(size)
            h[by_value] = _mix(ranked + (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64))
        out.append(h)
    return out


def _order_hashes(h: np.ndarray, seeds: np.ndarray, picked: int) -> np.ndarray:
    """Per hash function, one hash of a text's ``picked`` smallest k-mers in text order."""
    picked = min(picked, len(h))
    sketch = np.zeros(len(seeds), dtype=np.uint64)
    some = max(1, 2_000_000 // len(h))
    for a in range(0, len(seeds), some):
        x = h[None, :] * seeds[a : a + some, None]
        rows = np.arange(len(x))
        places = np.empty((len(x), picked), dtype=np.int64)
        for p in range(picked):
            places[:, p] = x.argmin(axis=1)
            x[rows, places[:, p]] = np.iinfo(np.uint64).max
        places.sort(axis=1)
        for p in range(picked):
            sketch[a : a + some] = _mix(sketch[a : a + some] * _BASE + h[places[:, p]])
    return sketch


def _seeds(functions: int) -> np.ndarray:
    return _mix(np.arange(1, functions + 1, dtype=np.uint64) * _BASE) | np.uint64(1)


def band_hashes(h: np.ndarray, params: NearDuplicateParams) -> np.ndarray:
    """One hash per band of the order min-hash sketch of labelled k-mers."""
    sketch = _order_hashes(h, _seeds(params.rows * params.bands), params.picked)
    bands = np.arange(params.bands, dtype=np.uint64)
    for row in sketch.reshape(params.bands, params.rows).T:
        bands = _mix(bands * _BASE + row)
    return bands


def signature(h: np.ndarray, params: NearDuplicateParams) -> np.ndarray:
    """One bit per hash function, packed; functions that agree give equal bits, others do so half the time."""
    seeds = _seeds(SIGNATURE)
    return np.packbits((_mix(_order_hashes(h, seeds, params.picked) ^ seeds) >> np.uint64(40)).astype(np.uint8) & 1).view(np.int64)


def most_apart(size: int, params: NearDuplicateParams) -> int:
    """Bits in which a text of ``size`` k-mers differs from one at the least similarity, exceeded with a chance below 0.001."""
    agree = 1.0
    for p in range(min(params.picked, size)):
        agree *= max(params.similarity * size - p, 0) / (size - p)
    differ = (1 - agree) / 2
    return math.ceil(SIGNATURE * differ + 3.2 * math.sqrt(SIGNATURE * differ * (1 - differ)))


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of k-mers that align in order within the band; 0 once ``least`` is out of reach."""
    total = len(a) + len(b)
    needed = least * total / (1 + least)
    if min(len(a), len(b)) < needed:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= total - 2 * needed
    j = j[near][np.argsort(i[near])]
    if len(j) < needed:
        return 0.0
    if np.all(j[1:] > j[:-1]):
        common = len(j)
    else:
        tails: list[int] = []
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at : at + 1] = [x]
        common = len(tails)
    return common / (total - common)


def _sketches(params: NearDuplicateParams):
    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            for start, texts in slices(batch.column(1).to_pylist()):
                every = kmers(texts, params.words)
                bands = [band_hashes(h, params).view(np.int64) if len(h) else np.empty(0, np.int64) for h in every]
                order = [int((h * (2 * np.arange(len(h), dtype=np.uint64) + np.uint64(1))).sum().view(np.int64)) if len(h) else None for h in every]
                yield pa.record_batch(
                    [ids.slice(start, len(texts)), pa.array(order, pa.int64()), pa.array([len(h) for h in every], pa.int32()), pa.array(bands, pa.list_(pa.int64()))],
                    ["id", "content", "size", "bands"],
                )

    return run


def _sequences(params: NearDuplicateParams):
    def run(batches):
        for batch in batches:
            for start, texts in slices(batch.column(1).to_pylist()):
                every = kmers(texts, params.words)
                bits = [signature(h, params) if len(h) else None for h in every]
                yield pa.record_batch(
                    [
                        batch.column(0).slice(start, len(texts)),
                        pa.array([h.view(np.int64) for h in every], pa.list_(pa.int64())),
                        pa.array(bits, pa.list_(pa.int64())),
                        pa.array([most_apart(len(h), params) for h in every], pa.int32()),
                    ],
                    ["id", "kmers", "bits", "apart"],
                )

    return run


def _buckets(params: NearDuplicateParams):
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.slice(at, 1000)
                bands = [band_hashes(h.values.to_numpy().view(np.uint64), params).view(np.int64) for h in some.column("kmers")]
                yield pa.record_batch(
                    [some.column("id").take(pa.array(np.repeat(np.arange(len(some)), params.bands))), pa.array(np.concatenate(bands))],
                    ["id", "bucket"],
                )

    return run


def _aligned(least: float):
    def run(batches):
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            same = [
                aligned_similarity(x.values.to_numpy().view(np.uint64), y.values.to_numpy().view(np.uint64), least) >= least
                for x, y in zip(left, right, strict=True)
            ]
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(same)], ["a", "b", "same"])

    return run


def _differing(a: Column, b: Column) -> Column:
    """Number of bits in which two signatures differ."""
    return reduce(add, (F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SIGNATURE // 64)))


def _named(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows (id, bucket, class) of ``members``; a text without links is its own class."""
    named = members.join(classes, members.id == classes.node, "left")
    return named.select("id", "bucket", F.coalesce("component", "id").alias("class"))


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (node, component) joined up by further links (a, b), stored; only links between classes are followed."""
    left, right = classes.toDF("a", "of_a"), classes.toDF("b", "of_b")
    between = links.join(left, "a", "left").join(right, "b", "left").select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    merges = connected_components(between)
    known = classes.union(merges.select("node", F.col("node").alias("component"))).distinct()
    known = known.join(merges.toDF("component", "smallest"), "component", "left")
    return stored(known.select("node", F.coalesce("smallest", "component").alias("component")))


def _undecided(named: DataFrame) -> DataFrame:
    """Those rows (id, bucket, class) whose buckets hold texts of several classes."""
    mixed = named.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return named.join(mixed, "bucket").select("id", "bucket", "class")


def _leading(members: DataFrame, links: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` rows (id, bucket, class) of each bucket, from each class in turn and by their number of links, stored."""
    linked = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    ranked = members.join(linked, "id", "left").fillna(0, ["links"])
    order = [F.desc("links"), F.col("id")]
    # only a few rows of each bucket and partition are shuffled for its leading texts
    turn = F.row_number().over(Window.partitionBy("bucket", "class").orderBy(*order))
    ranked = ranked.withColumn("turn", turn).where(F.col("turn") <= most)
    nth = F.row_number().over(Window.partitionBy("bucket").orderBy("turn", *order))
    return stored(ranked.withColumn("nth", nth).where(F.col("nth") <= most).select("id", "bucket", "class"))


def near_duplicates(docs: DataFrame, key: Column, text: Column, params: NearDuplicateParams = NearDuplicateParams()) -> DataFrame:
    """(id, class_id) for every row of ``docs``; a class is named by its smallest id.

    A text without words is in a class of its own, and a row without an id in
    none (NULL). Rows that repeat an id are returned as often.
    """
    rows = docs.select(key.cast("long").alias("id"), text.alias("text"))
    sketches = stored(rows.mapInArrow(_sketches(params), "id long, content long, size int, bands array<long>"))
    texts = sketches.where("content is not null and id is not null").groupBy("content", "size")
    texts = texts.agg(F.min("id").alias("head"), F.any_value("bands").alias("bands"))
    texts = stored(texts)

    links = texts.select(F.col("head").alias("a"), F.col("head").alias("b")).limit(0)
    classes = links.toDF("node", "component")
    members = stored(_undecided(texts.select(F.col("head").alias("id"), F.explode("bands").alias("bucket"), F.col("head").alias("class"))))
    chosen = rows.join(members.select("id").distinct(), "id", "left_semi")
    sequences = stored(chosen.mapInArrow(_sequences(params), "id long, kmers array<long>, bits array<long>, apart int"))
    signatures = sequences.select("id", "bits", "apart")
    met = links

    while not members.isEmpty():
        leading = _leading(members, links, params.leads)
        leads = leading.join(signatures, "id").groupBy("bucket").agg(F.collect_list(F.struct("id", "class", "bits")).alias("leads"))
        alike = F.filter("leads", lambda x: (x["class"] != F.col("class")) & (_differing(x["bits"], F.col("bits")) <= F.col("apart")))
        pairs = members.join(signatures, "id").join(leads, "bucket").select("id", F.explode(alike["id"]).alias("lead"))
        pairs = pairs.select(F.least("id", "lead").alias("a"), F.greatest("id", "lead").alias("b")).distinct().join(met, ["a", "b"], "left_anti")
        pairs = pairs.join(sequences.select(F.col("id").alias("a"), F.col("kmers").alias("left")), "a")
        pairs = pairs.join(sequences.select(F.col("id").alias("b"), F.col("kmers").alias("right")), "b")
        judged = stored(pairs.select("a", "b", "left", "right").mapInArrow(_aligned(params.similarity), "a long, b long, same boolean"))
        met = met.union(judged.select("a", "b"))
        found = judged.where("same").select("a", "b")
        links = links.union(found)
        classes = _merged(classes, found)
        # a leading text has met all of its bucket
        rest = members.select("id", "bucket").join(leading, ["id", "bucket"], "left_anti")
        others = _undecided(_named(rest, classes)).select("id").distinct()
        params = params.stricter()
        buckets = sequences.select("id", "kmers").join(others, "id", "left_semi").mapInArrow(_buckets(params), "id long, bucket long")
        members = stored(_undecided(stored(_named(buckets.distinct(), classes))))

    named = texts.join(classes, texts["head"] == classes.node, "left").select("content", "size", F.coalesce("component", "head").alias("class_id"))
    found = sketches.select("id", "content", "size").join(named, ["content", "size"], "left")
    return found.select("id", F.coalesce("class_id", "id").alias("class_id"))
