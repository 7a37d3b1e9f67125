"""Near-duplicate vectors by spherical-cap filters.

Filters are directions on the sphere. Each direction of a product code joins one
codeword per block of coordinates, so a short table of codewords spans a huge
number of directions, and those nearest to a vector are decoded from the
blocks' best codewords without trying the others. A vector belongs to every
filter in its cap, the smallest one around it that holds ``caps`` directions of
a code. Similar vectors have similar caps and meet in some filter; unlike ones
hardly ever do, since the codes grow with the table. Several codes, each in
coordinates of its own random rotation, make a miss unlikely: of pairs right at a
cosine of 0.95 between 64-dimensional vectors, about one in 500 is missed.

Equal vectors are folded first. Then each vector is compared with one leading
vector of its filters, which joins most groups of copies in linear time. Filters
that still hold several groups are compared in full, and last, each group of
linked vectors counts its members' links exactly. Both steps multiply pieces of
bounded size, so neither a large filter nor a large group meets in one task,
and no table of pairs arises. Counting all links of a group takes a time that
grows with the square of its different vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.components import connected_components
from tradeflow.llm.shared import stored


@dataclass(frozen=True)
class CapParams:
    """``crowd`` is the number of unrelated vectors expected beside a vector in one filter."""

    cosine: float = 0.95
    codes: int = 6
    blocks: int = 3
    caps: int = 4
    crowd: float = 0.05
    piece_rows: int = 2048
    seed: int = 11


def product_code(size: int, words: int, code: int, params: CapParams) -> tuple[np.ndarray, np.ndarray]:
    """A rotation into blocks of coordinates, and each block's codewords of equal length."""
    rng = np.random.default_rng([params.seed, size, code])
    width = max(-(-size // params.blocks), 8)
    rotation = np.linalg.qr(rng.normal(size=(params.blocks * width, size)))[0]
    codewords = rng.normal(size=(params.blocks, words, width))
    return rotation.T, codewords / np.linalg.norm(codewords, axis=2, keepdims=True)


def nearest_directions(vectors: np.ndarray, code: tuple[np.ndarray, np.ndarray], caps: int) -> np.ndarray:
    """The ``caps`` directions of a product code with the largest inner products, as numbers, for every row."""
    rotation, codewords = code
    turned = (vectors @ rotation).reshape(len(vectors), len(codewords), -1)
    best, found = np.zeros((len(vectors), 1)), np.zeros((len(vectors), 1), dtype=np.int64)
    for block, table in enumerate(codewords):
        scores = turned[:, block] @ table.T
        top = _largest(scores, caps)
        sums = (best[:, :, None] + np.take_along_axis(scores, top, 1)[:, None]).reshape(len(vectors), -1)
        names = (found[:, :, None] * len(table) + top[:, None]).reshape(len(vectors), -1)
        top = _largest(sums, caps)
        best, found = np.take_along_axis(sums, top, 1), np.take_along_axis(names, top, 1)
    return found


def _largest(scores: np.ndarray, most: int) -> np.ndarray:
    most = min(most, scores.shape[1])
    return np.argpartition(-scores, most - 1, axis=1)[:, :most]


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one size in doubles, scaled by powers of two so that no square overflows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, initial=0))[1][:, None])


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    length = lambda x: np.sqrt((x * x).sum(axis=1))
    return (a @ b.T) / (length(a)[:, None] * length(b))


def _filters(words: int, params: CapParams):
    def run(batches):
        known: dict[int, list] = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                if size not in known:
                    known[size] = [product_code(size, words, c, params) for c in range(params.codes)]
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                for at in range(0, len(rows), 1000):
                    some = rows.slice(at, 1000)
                    vectors = _matrix(some.column("vector"))
                    for number, code in enumerate(known[size]):
                        found = nearest_directions(vectors, code, params.caps) * params.codes + number
                        nodes = np.repeat(some.column("node").to_numpy(), found.shape[1])
                        yield pa.record_batch([pa.array(nodes), pa.array(np.full(len(nodes), size, np.int32)), pa.array(found.ravel())], ["node", "size", "filter"])

    return run


def _similar(least: float):
    def run(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                a, b = _matrix(rows.column("left")), _matrix(rows.column("right"))
                cosines = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1)) / np.sqrt((b * b).sum(axis=1))
                yield rows.filter(pa.array(cosines >= least)).select(["a", "b"])

    return run


def in_pieces(rows: DataFrame, group: list[str], most: int) -> DataFrame:
    """Rows of each group dealt to pieces of about ``most`` rows, once for every pair of pieces they belong to.

    The rows of a pair, named by ``_low`` and ``_high``, follow each other in one partition.
    """
    pieces = rows.groupBy(*group).agg(F.ceil(F.count("*") / most).alias("_pieces"))
    dealt = rows.join(pieces, group).withColumn("_piece", F.pmod(F.xxhash64("node"), F.col("_pieces")))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)))
    dealt = dealt.withColumn("_low", F.least("_piece", "_other")).withColumn("_high", F.greatest("_piece", "_other"))
    pair = [*group, "_low", "_high"]
    return dealt.drop("_pieces", "_other").repartition(*pair).sortWithinPartitions(*pair)


def each_run(group: list[str], judge: Callable[[pa.Table], pa.RecordBatch]):
    """Calls ``judge`` with the rows of each pair of pieces."""

    def runs(batches) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.column_stack([batch.column(c).to_numpy() for c in (*group, "_low", "_high")])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            if last is not None and (keys[0] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                held.append(batch.slice(start, end - start))
                if end < len(batch):
                    yield pa.Table.from_batches(held)
                    held = []
            last = keys[-1]
        if held:
            yield pa.Table.from_batches(held)

    def run(batches):
        for table in runs(batches):
            yield judge(table)

    return run


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the first and of the second piece of a pair; the same rows where a piece meets itself."""
    piece = table.column("_piece").to_numpy()
    return np.flatnonzero(piece == table.column("_low")[0].as_py()), np.flatnonzero(piece == table.column("_high")[0].as_py())


def _joined(least: float):
    """Links every vector with the first of its group, where similar vectors and those of one class are a group."""

    def judge(table: pa.Table) -> pa.RecordBatch:
        nodes, vectors = table.column("node").to_numpy(), _matrix(table.column("vector"))
        left, right = _sides(table)
        named = np.unique(table.column("class").to_numpy(), return_inverse=True)[1]
        group = np.arange(named.max() + 1, dtype=np.int32)
        near = np.zeros((len(group), len(group)), dtype=bool)
        for at in range(0, len(left), 512):
            i, j = np.nonzero(_cosines(vectors[left[at : at + 512]], vectors[right]) >= least)
            near[named[left[at + i]], named[right[j]]] = True
        near |= near.T | np.eye(len(group), dtype=bool)
        while True:
            lower = np.where(near, group, len(group)).min(axis=1)
            if (lower == group).all():
                break
            group = lower
        first = np.full(len(group), np.iinfo(np.int64).max)
        np.minimum.at(first, group[named], nodes)
        head = first[group[named]]
        moved = head != nodes
        return pa.record_batch([pa.array(nodes[moved]), pa.array(head[moved])], ["a", "b"])

    return judge


def _linked(least: float):
    """Counts the vectors similar to each one, itself and equal ones included."""

    def judge(table: pa.Table) -> pa.RecordBatch:
        nodes, vectors, copies = table.column("node").to_numpy(), _matrix(table.column("vector")), table.column("copies").to_numpy()
        left, right = _sides(table)
        met = np.zeros(len(nodes), dtype=np.int64)
        for at in range(0, len(left), 512):
            some = left[at : at + 512]
            near = _cosines(vectors[some], vectors[right]) >= least
            met[some] += near @ copies[right]
            if left[0] != right[0]:
                met[right] += copies[some] @ near
        return pa.record_batch([pa.array(nodes), pa.array(met)], ["node", "met"])

    return judge


def _classes(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` with the class of each node; one without links is its own."""
    named = members.join(labels.withColumnRenamed("component", "class"), "node", "left")
    return named.withColumn("class", F.coalesce("class", "node"))


def near_duplicate_vectors(rows: DataFrame, key: Column, vector: Column, params: CapParams = CapParams()) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``rows``.

    ``n_links`` counts the other rows at a cosine of ``params.cosine`` or more,
    and the smallest id that links lead to names the component. Vectors that are
    NULL, all zero, or hold a NULL or a number that is not finite link with
    nothing, and so do vectors of unequal size. Repeated rows are vectors of
    their own; those that share a component's smallest id are all kept. A row
    without an id takes the component of the vectors it links with, or none.
    An empty table gives no rows.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("vector", lambda x: x != 0)
    every = rows.select(key.cast("long").alias("vec_id"), vector.alias("vector"))
    every = every.select("vec_id", F.monotonically_increasing_id().alias("node"), F.when(usable, F.col("vector")).alias("vector"))
    every = stored(every)  # from here on a row keeps its number
    content = [F.xxhash64(F.lit(seed), "vector").alias(f"content{seed}") for seed in (1, 2)]
    contents = every.where("vector is not null").select("node", *content)
    heads = stored(contents.groupBy("content1", "content2").agg(F.min("node").alias("head"), F.count("*").alias("copies")))
    vectors = every.select("node", "vector", F.size("vector").alias("size")).join(heads.select(F.col("head").alias("node"), "copies"), "node")
    vectors = stored(vectors)

    words = int(np.ceil((params.caps * max(heads.count(), 1) / params.crowd) ** (1 / params.blocks)))
    members = stored(vectors.select("node", "size", "vector").mapInArrow(_filters(words, params), "node long, size int, filter long"))
    shared = members.groupBy("size", "filter").agg(F.min("node").alias("lead"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(members.join(shared, ["size", "filter"]))

    pairs = members.groupBy(F.col("node").alias("a"), "size").agg(F.min("lead").alias("b")).where("a != b")
    pairs = pairs.join(vectors.select(F.col("node").alias("a"), F.col("vector").alias("left")), "a")
    pairs = pairs.join(vectors.select(F.col("node").alias("b"), F.col("vector").alias("right")), "b")
    links = stored(pairs.mapInArrow(_similar(params.cosine), "a long, b long"))

    named = stored(_classes(members, connected_components(links)))
    mixed = named.groupBy("size", "filter").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    undecided = named.join(mixed.drop("low", "high"), ["size", "filter"]).drop("lead").join(vectors.select("node", "vector"), "node")
    group = ["size", "filter"]
    more = in_pieces(undecided, group, params.piece_rows).mapInArrow(each_run(group, _joined(params.cosine)), "a long, b long")
    labels = stored(connected_components(links.union(more)))

    grouped = vectors.join(labels, "node").withColumnRenamed("component", "class")
    counted = in_pieces(grouped, ["class"], params.piece_rows).mapInArrow(each_run(["class"], _linked(params.cosine)), "node long, met long")
    counted = counted.groupBy(F.col("node").alias("head")).agg(F.sum("met").alias("met"))

    of_row = every.select("vec_id", F.col("node").alias("row"), *(F.when(F.col("vector").isNotNull(), c).alias(c_name) for c, c_name in zip(content, ("content1", "content2"))))
    found = of_row.join(heads, ["content1", "content2"], "left").join(counted, "head", "left")
    found = found.select("vec_id", F.coalesce("head", "row").alias("node"), (F.coalesce("met", "copies", F.lit(1)) - 1).alias("n_links"))
    found = stored(_classes(found, labels))
    smallest = found.groupBy("class").agg(F.min("vec_id").alias("component_id"))
    out = found.join(smallest, "class")
    return out.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
