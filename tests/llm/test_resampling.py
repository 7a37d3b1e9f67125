"""Importance resampling against plain sums over features; all texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeflow.llm.resampling import ResamplingParams, bit_sliced_weight, gain_planes, resample

# extra columns carry the names of results
SCHEMA = "doc_id long, text string, rank string, score double"


def _features(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    return len(words), [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def _plain(rows, target, params):
    bucket = lambda feature: zlib.crc32(feature.encode()) % params.buckets
    corpus = Counter(bucket(f) for _, t in rows for f in _features(t, params.longest)[1])
    wanted = Counter(bucket(f) for t in target for f in _features(t, params.longest)[1])
    a, b = sum(corpus.values()) + params.buckets, sum(wanted.values()) + params.buckets
    gain = [math.floor(1000 * math.log((wanted[i] + 1) * a / ((corpus[i] + 1) * b))) for i in range(params.buckets)]
    out, eligible = [], []
    for key, text in rows:
        words, features = _features(text, params.longest)
        weight = sum(gain[bucket(f)] for f in features)
        h = int(hashlib.sha256(f"{params.seed}:{key}".encode()).hexdigest()[:8], 16)
        out.append([key, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        if words >= params.least_words:
            eligible.append(out[-1])
    drawn = sorted(eligible, key=lambda r: (-r[3], r[0]))[: params.percent * len(eligible) // 100]
    for rank, row in enumerate(drawn, 1):
        row[4] = rank
    return sorted(map(tuple, out), key=str)


@pytest.mark.parametrize("params", [ResamplingParams(), ResamplingParams(longest=2, buckets=97, percent=50, least_words=3, seed=1)])
def test_equals_plain_sums(spark, params):
    rng = random.Random(3)
    vocabulary = [f"Word{i}" for i in range(60)] + ["日本", "Straße", "it's", "NO-ONE"]
    text = lambda: " ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 90)))
    rows = [(i, text()) for i in range(120)] + [(200, None), (201, ""), (202, "..."), (203, "deep " * 40_000)]
    rows += [rows[5], (300, rows[6][1])]
    target = [" ".join(vocabulary[:9]) * 3, None, ""]
    docs = spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA).repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resample(docs, F.col("doc_id"), F.col("text"), wanted, F.col("text"), params)
    assert sorted(map(tuple, found.collect()), key=str) == _plain(rows, target, params)


def test_bit_sliced_sum_of_extreme_gains():
    rng = np.random.default_rng(1)
    for gains in (rng.integers(-(2**20), 2**20, 130), np.zeros(70, dtype=np.int64), np.full(64, -1024)):
        features = rng.integers(0, len(gains), 3000).tolist() + [0] * 5000
        assert bit_sliced_weight(features, gain_planes(gains), len(gains)) == sum(int(gains[f]) for f in features)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a b", None, None)], SCHEMA)
    assert resample(none, F.col("doc_id"), F.col("text"), some, F.col("text")).collect() == []
    assert [r.rank for r in resample(some, F.col("doc_id"), F.col("text"), none, F.col("text")).collect()] == [None]
