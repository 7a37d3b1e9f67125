"""Nearest neighbours by inner product with collision-counting hashing.

Vectors lie in blocks of bounded size. A block keeps, for each of ``lines``
random directions, its vectors sorted by their projection. A query opens a
window around its own projection in every sorted array; a vector inside the
windows of enough directions has collided often enough to be verified with its
exact inner product. While the ``k``-th best verified vector is farther than
the radius the windows stand for, the radius grows (virtual rehashing: the
arrays stay, only the windows widen). Any vector within the final radius
collides often enough with a chance of about 0.93 or more, whatever the data, and closer ones almost surely.

Inner products become distances by one more coordinate that gives all vectors
of a block the same length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NeighbourParams:
    """A window reaches ``width`` radii to each side; ``collisions`` of ``lines`` windows suffice."""

    k: int = 20
    lines: int = 32
    collisions: int = 20
    width: float = 1.1
    growth: float = 1.12
    block_rows: int = 65_536
    query_rows: int = 1_024
    seed: int = 3


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, params: NeighbourParams):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.params = ids[order], vectors[order], params
        squares = (self.vectors**2).sum(axis=1)
        self.length = float(np.sqrt(squares.max()))
        lifted = np.column_stack([self.vectors, np.sqrt(np.maximum(self.length**2 - squares, 0))])
        self.lines = np.random.default_rng(params.seed).normal(size=(lifted.shape[1], params.lines))
        projected = lifted @ self.lines
        self.order = projected.argsort(axis=0).T.astype(np.int32).ravel()
        # the sorted arrays end to end, far enough apart that one search serves all of them
        self.apart = 8 * float(np.abs(projected).max()) + 16 * self.length
        self.shift = self.apart * np.arange(params.lines)
        self.sorted = (np.sort(projected, axis=0) + self.shift).T.ravel()

    def search(self, query_id: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the nearest vectors, nearest first, the query's own row left out."""
        p, size = self.params, len(self.ids)
        norm = np.sqrt((query**2).sum())
        centre = (query * (self.length / norm)) @ self.lines[:-1] + self.shift
        left = right = np.searchsorted(self.sorted, centre)
        collisions = np.zeros(size, dtype=np.int64)
        done = self.ids == query_id
        found, scores = np.empty(0, dtype=np.int64), np.empty(0)
        wanted = min(p.k, size - int(done.sum()))
        radius = self.length / 4
        while len(found) < wanted or wanted and self._distance(np.partition(scores, -wanted)[-wanted], norm) > radius:
            radius *= p.growth
            if radius > 2 * self.length:  # no two vectors are farther apart
                new = np.flatnonzero(~done)
            else:
                reach = min(p.width * radius, self.apart / 4)
                wider = np.searchsorted(self.sorted, centre - reach), np.searchsorted(self.sorted, centre + reach, side="right")
                # only what the wider windows add is counted
                added = [self.order[a:b] for a, b in zip(np.concatenate([wider[0], right]).tolist(), np.concatenate([left, wider[1]]).tolist(), strict=True)]
                left, right = wider
                collisions += np.bincount(np.concatenate(added), minlength=size)
                new = np.flatnonzero((collisions >= p.collisions) & ~done)
            done[new] = True
            found = np.concatenate([found, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            if radius > 2 * self.length:
                break
        if wanted:
            # the matrix product may round equal vectors apart; those at the top are summed one like the other
            found = found[scores >= np.partition(scores, -wanted)[-wanted] - 1e-9 * self.length * norm]
        scores = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort((self.ids[found], -scores))[: p.k]
        return self.ids[found[best]], scores[best]

    def _distance(self, score: float, norm: float) -> float:
        return float(np.sqrt(max(2 * self.length**2 - 2 * score * self.length / norm, 0.0)))


def _search(params: NeighbourParams):
    def matrix(table: pa.Table) -> np.ndarray:
        flat = table.column("vector").combine_chunks().flatten().to_numpy().astype(np.float64)
        return flat.reshape(table.num_rows, -1)

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        rows = ([], [], [])
        if vectors.num_rows and queries.num_rows:
            index = CollisionIndex(vectors.column("id").to_numpy(), matrix(vectors), params)
            for query_id, query in zip(queries.column("id").to_pylist(), matrix(queries), strict=True):
                ids, scores = index.search(query_id, query)
                for column, values in zip(rows, (np.full(len(ids), query_id), ids, scores), strict=True):
                    column.append(values)
        types = np.int64, np.int64, np.float64
        return pa.table({n: np.concatenate([np.empty(0, t), *c]) for n, c, t in zip(("query_id", "vec_id", "score"), rows, types, strict=True)})

    return run


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector, size) of the vectors that have a direction: not NULL, finite throughout, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col(key).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    return rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("size"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, key: str, vector: str, params: NeighbourParams = NeighbourParams()) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` largest inner products in ``vectors``.

    Ties go to the smaller id, and a row with the query's id is no candidate.
    Unusable vectors take no part on either side, and only vectors of equal
    size are compared. Each pair of a vector block and a query block is one
    task of bounded size. Of queries that repeat an id one is used.
    """
    vectors, queries = usable_vectors(vectors, key, vector), usable_vectors(queries, key, vector).dropDuplicates(["id"])
    blocks = max(1, -(-vectors.count() // params.block_rows))
    query_blocks = max(1, -(-queries.count() // params.query_rows))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    left = vectors.withColumn("block", block(blocks, 1)).withColumn("query_block", each(query_blocks))
    right = queries.withColumn("query_block", block(query_blocks, 2)).withColumn("block", each(blocks))
    keys = ["size", "block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search(params), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= params.k)
    return found.select("query_id", "rank", "vec_id", "score")
