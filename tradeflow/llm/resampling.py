"""Importance resampling of a corpus towards a target distribution.

A text's features are its runs of up to ``longest`` consecutive words, hashed
into buckets. A bucket's gain is the scaled logarithm of how much more frequent
it is in the target than in the corpus, and a document's weight is the sum of
its features' gains. Scores add a Gumbel draw fixed by seed and id, so taking
the highest scores samples without replacement in proportion to the weights'
exponentials, and any re-run repeats the sample.

Weights are exact sums of integers found by bit slicing. The counts of a
document's buckets become bit planes, one bit per bucket and plane, and so do
the gains in two's complement. The planes of a document are ANDed with those of
the gains; each pair adds its number of common bits times its power of two.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.shared import stored
from tradeflow.operators.ordered import asc, desc, running_totals

# letters and digits of ASCII, and every byte of the characters beyond it
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass(frozen=True)
class ResamplingParams:
    """``percent`` of the documents with at least ``least_words`` words are drawn."""

    longest: int = 1
    buckets: int = 10_000
    percent: int = 10
    least_words: int = 20
    seed: int = 2024


class _Buckets(dict):
    """Bucket of each feature met; emptied when it holds a million."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.buckets
        return bucket


def feature_buckets(text: str | None, longest: int, known: _Buckets) -> tuple[int, list[int]]:
    """The number of words of a text, and the bucket of every feature, repeats included."""
    words = _WORDS.findall((text or "").encode("utf-8", "surrogatepass").lower())
    found = list(map(known.__getitem__, words))
    for k in range(2, longest + 1):
        found += [known[b" ".join(words[i : i + k])] for i in range(len(words) - k + 1)]
    return len(words), found


def bit_planes(buckets: np.ndarray, values: np.ndarray, size: int, planes: int) -> np.ndarray:
    """The lowest ``planes`` bits of the buckets' values, each plane packed into 64-bit words; other buckets hold 0."""
    bits = np.zeros((planes, -(-size // 64) * 64), dtype=bool)
    bits[:, buckets] = (values >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits, axis=1).view(np.uint64)


def gain_planes(gains: np.ndarray) -> np.ndarray:
    """Gains of all buckets in two's complement, the last plane for the sign."""
    return bit_planes(np.arange(len(gains)), gains, len(gains), int(np.abs(gains).max(initial=0)).bit_length() + 1)


def bit_sliced_weight(features: list[int], gains: np.ndarray, size: int) -> int:
    """Sum of the gains of a document's features, given as buckets, repeats included."""
    buckets, counts = np.unique(features, return_counts=True)
    planes = bit_planes(buckets, counts, size, int(counts.max()).bit_length())
    common = np.bitwise_count(planes[:, None] & gains[None]).sum(axis=2, dtype=np.int64)
    powers = [1 << j for j in range(len(gains) - 1)] + [-1 << (len(gains) - 1)]
    return sum((n << i) * power for i, row in enumerate(common.tolist()) for n, power in zip(row, powers, strict=True))


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, from how often it occurs in the corpus and in the target."""
    size = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + size, int(target.sum()) + size
    ratios = ((t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def gumbel(seed: int, key: object) -> int:
    """A Gumbel draw in thousandths fixed by seed and key."""
    h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def bucket_counts(texts: DataFrame, text: Column, params: ResamplingParams = ResamplingParams()) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches):
        known, total = _Buckets(params.buckets), np.zeros(params.buckets, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(feature_buckets(value.as_py(), params.longest, known)[1], minlength=params.buckets)
        met = np.flatnonzero(total)
        yield pa.record_batch([pa.array(met, pa.int32()), pa.array(total[met])], ["bucket", "n"])

    out = np.zeros(params.buckets, dtype=np.int64)
    counted = texts.select(text.alias("text")).mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in counted.collect():  # at most one row a bucket
        out[row.bucket] = row.n
    return out


def _weights(gains: np.ndarray, params: ResamplingParams):
    planes = gain_planes(gains)

    def run(batches):
        known = _Buckets(params.buckets)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("_id").to_pylist(), batch.column("_text"), strict=True):
                words, found = feature_buckets(text.as_py(), params.longest, known)
                weight = bit_sliced_weight(found, planes, params.buckets) if found else 0
                rows.append((len(found), weight, weight + gumbel(params.seed, "" if key is None else key), words >= params.least_words))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = pa.int64(), pa.int64(), pa.int64(), pa.bool_()
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.record_batch([batch.column("_id"), *arrays], ["doc_id", "n_features", "weight", "score", "_eligible"])

    return run


def resample(
    docs: DataFrame, key: Column, text: Column, target: DataFrame, target_text: Column, params: ResamplingParams = ResamplingParams()
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``; rows not drawn have no rank.

    Ranks follow the scores, ties the smaller id. A NULL or empty text has no
    features, weighs 0 and is never drawn. Repeated rows are drawn like any
    others, next to each other. With an empty target all gains follow from the
    corpus alone; an empty corpus gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, text, params), bucket_counts(target, target_text, params))
    rows = docs.select(key.cast("long").alias("_id"), text.alias("_text"))
    layout = "doc_id long, n_features long, weight long, score long, _eligible boolean"
    scored = stored(rows.mapInArrow(_weights(gains, params), layout))
    eligible = scored.where("_eligible").drop("_eligible")
    drawn = params.percent * eligible.count() // 100
    ranked = running_totals(eligible, [desc("score"), asc("doc_id")], ordinal="rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.union(scored.where("not _eligible").drop("_eligible").withColumn("rank", F.lit(None).cast("long")))
