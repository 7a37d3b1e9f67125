"""Near-duplicate vectors against all pairs compared by brute force; all vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeflow.llm.vectordup import CapParams, near_duplicate_vectors

# extra columns carry the names of results
SCHEMA = "vec_id long, v array<double>, component_id string, node long"


def _brute_force(rows, least):
    """(vec_id, n_links, component_id, kept) per row from all pairs."""
    usable = [i for i, (_, v) in enumerate(rows) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    near = {i: [] for i in range(len(rows))}
    for i in usable:
        for j in usable:
            a, b = (np.array(rows[k][1], dtype=np.longdouble) for k in (i, j))  # no square overflows
            if i != j and len(a) == len(b) and a @ b / (np.sqrt(a @ a) * np.sqrt(b @ b)) >= least:
                near[i].append(j)
    out = []
    for i in near:
        seen, waiting = {i}, [i]
        while waiting:
            for j in near[waiting.pop()]:
                if j not in seen:
                    seen.add(j)
                    waiting.append(j)
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        component = min(ids, default=None)
        out.append((rows[i][0], len(near[i]), component, rows[i][0] == component))
    return out


def _found(spark, rows, params):
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA).repartition(3)
    return [tuple(r) for r in near_duplicate_vectors(table, F.col("vec_id"), F.col("v"), params).collect()]


@pytest.fixture(scope="module")
def rows():
    """Groups of near copies of two sizes, a chain whose ends are far apart, copies, and odd vectors."""
    rng = np.random.default_rng(4)
    out = []
    for size in (24, 40):
        for _ in range(6):
            centre = rng.normal(size=size)
            out += [centre + rng.normal(size=size) * 0.12 for _ in range(12)]
    a, b = np.linalg.qr(rng.normal(size=(24, 2)))[0].T
    out += [np.cos(t) * a + np.sin(t) * b for t in np.arange(0, 1.5, 0.25)]
    out += [out[0]] * 5 + [2.0 * out[1], -out[2], np.array([20.0, 0, 0, 0, 0]), np.array([19.0, 5, 3, 2, 1])]
    rows = [(1000 - i, v.tolist()) for i, v in enumerate(out)]
    odd = [None, [], [0.0] * 24, [1.0, None], [1.0, float("nan")], [float("inf"), 1.0], [1e200] * 3, [1e200, 1e200, 1.1e200], [-2.0], [-3.0]]
    rows += [(i, v) for i, v in enumerate(odd)]
    return [*rows, rows[3], rows[3], (None, rows[20][1]), (None, [5.0, -1.0, 7.0, 1.0])]


@pytest.mark.parametrize("piece_rows", [2048, 5])
def test_equals_all_pairs(spark, rows, piece_rows):
    found = _found(spark, rows, CapParams(piece_rows=piece_rows))
    assert sorted(found, key=str) == sorted(_brute_force(rows, 0.95), key=str)


def test_pairs_right_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(2, 1000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    near = 0.9501 * a + np.sqrt(1 - 0.9501**2) * b
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([a, near]))]
    found = {i: (n, c) for i, n, c, _ in _found(spark, rows, CapParams())}
    assert sum(found[i + 1000] == (1, i) for i in range(1000)) >= 980
    assert all(n <= 1 for n, _ in found.values())


def test_empty_table(spark):
    assert _found(spark, [], CapParams()) == []
    assert _found(spark, [(1, None)], CapParams()) == [(1, 0, 1, True)]
