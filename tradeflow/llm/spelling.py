"""Spelling variants: words that differ by one inserted, deleted or replaced character.

Every word is a point that counts its letters. One edit changes one count by
one, or two counts by one in opposite directions, so the near words of a word
lie in a small range around its point. For each pair of lengths that one edit
can join, a k-d tree over the points of one length is searched for the words of
the other: a box is left out as soon as it lies outside the range. The letters'
order is then verified for the few words left.

Spark splits the words of each length into the cells of a k-d tree built from a
sample that no more than ``sample_words`` words enter. A word lives in one cell
and visits each cell that its range touches. A task builds a tree of its own
cell, so a wrong guess of the sample changes the cells' sizes and no result.
Visitors bring back the number of near words and the most frequent one, never
the pairs.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.shared import stored, uniform

_RUNS = re.compile("[a-zÀ-ÿ]+")
_CLASSES = 32
_HELD_WORDS = 400_000

# how a word's letter counts may exceed the point searched for and fall short of it, by the difference in length
_RANGES = {-1: (0, 1), 0: (1, 1), 1: (1, 0)}


def letter_runs(docs: DataFrame, key: Column, text: Column, typo_every: int = 97) -> DataFrame:
    """(word, n): how often each run of Latin letters occurs in all texts, ASCII capitals lowered.

    One in ``typo_every`` pairs of document and run, fixed by a checksum, loses
    one letter in that document. 0 leaves all runs as they are.
    """

    def run(batches):
        total: Counter[str] = Counter()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                lowered = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                found = Counter(_RUNS.findall(lowered))
                if typo_every:
                    start = zlib.crc32(f"{'' if doc is None else doc}:".encode())
                    for word in list(found):
                        h = zlib.crc32(word.encode(), start)
                        if not h % typo_every:
                            at = h % len(word)
                            total[word[:at] + word[at + 1 :]] += found.pop(word)
                total.update(found)
                if len(total) > _HELD_WORDS:
                    yield pa.record_batch([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
                    total = Counter()
        yield pa.record_batch([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    counted = docs.select(key.alias("key"), text.alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def letter_codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return codes.reshape(len(words), -1)


def letter_points(codes: np.ndarray) -> np.ndarray:
    """Each word's letter counts; letters beyond ASCII share the counts of others, which never widens a range."""
    rows = np.arange(len(codes))[:, None] * _CLASSES
    return np.bincount((rows + codes % _CLASSES).ravel(), minlength=len(codes) * _CLASSES).reshape(-1, _CLASSES)


class LetterTree:
    """K-d tree over letter counts, cut until a leaf holds ``leaf`` points or equal ones."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(points, np.arange(len(points)), leaf)

    def _grow(self, points: np.ndarray, members: np.ndarray, leaf: int):
        if len(members) > leaf:
            here = points[members]
            widest = int(here.var(axis=0).argmax())
            values = here[:, widest]
            cut = min(int(np.median(values)), int(values.max()) - 1)
            low = values <= cut
            if low.any():
                return widest, cut, self._grow(points, members[low], leaf), self._grow(points, members[~low], leaf)
        self.leaves.append(members)
        return len(self.leaves) - 1

    def search(self, points: np.ndarray, over: int, under: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves with the rows of ``points`` whose range meets their boxes.

        The range of a point takes in what exceeds its counts by ``over`` and
        falls short of them by ``under`` at most, each summed over all letters.
        """
        lowest, highest = (0,) * _CLASSES, (1 << 40,) * _CLASSES
        nothing = np.zeros(len(points), dtype=np.int64)
        waiting = [(self.root, lowest, highest, np.arange(len(points)), nothing, nothing)]
        while waiting:
            node, low, high, rows, above, below = waiting.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            letter, cut, left, right = node
            counts = points[rows, letter]
            short = below + np.maximum(counts - cut, 0) - np.maximum(counts - high[letter], 0)
            near = short <= under
            waiting.append((left, low, (*high[:letter], cut, *high[letter + 1 :]), rows[near], above[near], short[near]))
            long = above + np.maximum(cut + 1 - counts, 0) - np.maximum(low[letter] - counts, 0)
            near = long <= over
            waiting.append((right, (*low[:letter], cut + 1, *low[letter + 1 :]), high, rows[near], long[near], below[near]))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of code points differ by exactly one edit; ``b`` is as long as ``a`` or one longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    before = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= a.shape[1]


def near_in_cell(words: list[str], visitors: list[str], leaf: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``visitors``, row of ``words``) one edit apart; each list holds words of one length."""
    codes, others = letter_codes(words), letter_codes(visitors)
    points, seen = letter_points(codes), letter_points(others)
    over, under = _RANGES[codes.shape[1] - others.shape[1]]
    tree, found = LetterTree(points, leaf), [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for node, rows in tree.search(seen, over, under):
        members = tree.leaves[node]
        for at in range(0, len(rows), max(1, 500_000 // len(members))):
            some = rows[at : at + max(1, 500_000 // len(members))]
            change = points[members][None].astype(np.int16) - seen[some][:, None].astype(np.int16)
            i, j = np.nonzero((np.maximum(change, 0).sum(axis=2) <= over) & (np.maximum(-change, 0).sum(axis=2) <= under))
            i, j = some[i], members[j]
            short, long = (others[i], codes[j]) if codes.shape[1] >= others.shape[1] else (codes[j], others[i])
            right = one_edit_apart(short, long)
            found.append((i[right], j[right]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _by_length(words: list[str]) -> dict[int, np.ndarray]:
    lengths = np.array([len(w) for w in words])
    return {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}


def _visits(trees: dict[int, LetterTree]):
    """Rows (length, cell, word, n, home): each word in its own cell and in those it visits."""
    whole = LetterTree(np.zeros((1, _CLASSES), dtype=np.int64), 1)

    def run(batches):
        for batch in batches:
            words = batch.column("word").to_pylist()
            for length, rows in _by_length(words).items():
                points = letter_points(letter_codes([words[i] for i in rows]))
                for change, (over, under) in [*_RANGES.items(), (None, (0, 0))]:
                    other = length + (change or 0)
                    for cell, near in trees.get(other, whole).search(points, over, under):
                        here = batch.take(pa.array(rows[near]))
                        constant = [pa.array(np.full(len(here), v)) for v in (other, cell, change is None)]
                        yield pa.record_batch([*constant, *here.columns], ["length", "cell", "home", "word", "n"])

    return run


def _meet(table: pa.Table) -> pa.Table:
    """For every visitor with near words in the cell: how many, and the most frequent of them."""
    home = table.column("home").to_numpy()
    words, counts = (table.column(c).to_numpy() for c in ("word", "n"))
    living, visiting = np.flatnonzero(home), np.flatnonzero(~home)
    living = living[np.argsort(words[living])]
    rows = []
    if len(living):
        for mine in _by_length(list(words[visiting])).values():
            mine = visiting[mine]
            i, j = near_in_cell(list(words[living]), list(words[mine]))
            order = np.lexsort((j, -counts[living[j]], i))
            i, j = i[order], j[order]
            first = np.flatnonzero(np.diff(i, prepend=-1))
            rows += zip(words[mine[i[first]]], np.diff(first, append=len(i)), counts[living[j[first]]], words[living[j[first]]], strict=True)
    names = ["word", "n_near", "best_n", "best"]
    types = pa.string(), pa.int64(), pa.int64(), pa.string()
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def near_words(words: DataFrame, cell_words: int = 16_384, sample_words: int = 65_536) -> DataFrame:
    """(word, n, n_near, best_n, best) for every row of ``words`` (word, n), which holds each word once.

    ``best`` is the near word of largest n, ties going to the first in
    code-point order. Both are NULL for a word without near words.
    """
    total = words.count()
    sample = words.where(uniform(F.col("word"), 5) < 0.9 * sample_words / max(total, 1)).select("word").limit(sample_words)
    sampled = sorted(r.word for r in sample.collect())
    leaf = max(1, cell_words * len(sampled) // max(total, 1))
    trees = {n: LetterTree(letter_points(letter_codes([sampled[i] for i in rows])), leaf) for n, rows in _by_length(sampled).items()}
    visits = words.mapInArrow(_visits(trees), "length long, cell long, home boolean, word string, n long")
    met = visits.groupBy("length", "cell").applyInArrow(_meet, "word string, n_near long, best_n long, best string")
    nobody = words.select("word", "n", F.lit(0).alias("n_near"), F.lit(None).cast("long").alias("best_n"), F.lit(None).cast("string").alias("best"))
    every = nobody.unionByName(met.withColumn("n", F.lit(None).cast("long")))
    first = F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("less"), "best")))
    found = every.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), first.alias("first"))
    return found.select("word", "n", "n_near", (-F.col("first.less")).alias("best_n"), F.col("first.best").alias("best"))


def spelling_forms(words: DataFrame, least_ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n).

    A word's form is its most frequent near word, if that is at least
    ``least_ratio`` times as frequent. Its root is the last word reached by
    going from form to form. An empty table gives no rows.
    """
    found = near_words(words)
    larger = F.col("best_n") >= least_ratio * F.col("n")
    found = stored(found.select("word", "n", "n_near", F.when(larger, F.col("best")).alias("form"), F.when(larger, F.col("best_n")).alias("form_n")))
    roots = stored(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:  # each pass doubles the steps taken, and frequencies double with every step
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    out = found.join(roots, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
