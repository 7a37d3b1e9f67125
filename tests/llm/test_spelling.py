"""Spelling variants against all pairs of words; all words are made up, misspelt ones on purpose."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tradeflow.llm.spelling import letter_runs, near_words, spelling_forms


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def words():
    rng = random.Random(7)
    out = {"".join(rng.choice("abcdeé") for _ in range(rng.randint(5, 8))): rng.randint(3, 90) for _ in range(500)}
    out |= {w[:2] + "z" + w[3:]: 3 for w in list(out)[:80]}
    # a chain of forms, anagrams, equal frequencies, and a very long word with a misspelt copy
    out |= {"settle": 3, "settled": 7, "settledo": 15, "settledon": 40, "listens": 9, "silents": 9, "enlists": 9}
    return out | {"ka" * 3000: 5, "ka" * 2999 + "k": 50}


@pytest.mark.parametrize("cells", [{}, {"cell_words": 20, "sample_words": 100}])
def test_near_words_equal_all_pairs(spark, words, cells):
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    found = {r.word: tuple(r[1:]) for r in near_words(table, **cells).collect()}
    for word, n in words.items():
        near = [w for w in words if _one_edit(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        assert found.pop(word) == (n, len(near), words.get(best), best)
    assert not found


def test_forms_lead_to_the_root(spark, words):
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = {r.word: r for r in spelling_forms(table).collect()}
    assert found["settle"].form == "settled" and found["settle"].root == "settledon"
    assert found["settledon"].form is None and found["settledon"].root == "settledon"
    for row in found.values():
        assert row.form is None or row.form_n >= 2 * row.n
        assert row.root == (found[row.form].root if row.form else row.word)


def test_runs_of_letters(spark):
    texts = [None, "", "123", "Über ÜBER über naïve x_y", "one ONE One", "łódź", "word " * 500, "no" * 5000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(4, texts[4], "x"), (None, "abc", "x")], "doc_id long, text string, word string")
    found = {r.word: r.n for r in letter_runs(docs, F.col("doc_id"), F.col("text"), typo_every=0).collect()}
    assert found == {"Über": 2, "über": 1, "naïve": 1, "x": 1, "y": 1, "one": 6, "ód": 1, "word": 500, "no" * 5000: 1, "abc": 1}


def test_one_word_in_some_loses_a_letter(spark):
    docs = spark.createDataFrame([(i, "walking home") for i in range(400)], "doc_id long, text string")
    expected = Counter()
    for i in range(400):
        for word in ("walking", "home"):
            h = zlib.crc32(f"{i}:{word}".encode())
            expected[word if h % 97 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    assert len(expected) > 2
    assert {r.word: r.n for r in letter_runs(docs, F.col("doc_id"), F.col("text")).collect()} == expected


def test_empty_tables(spark):
    assert letter_runs(spark.createDataFrame([], "doc_id long, text string"), F.col("doc_id"), F.col("text")).collect() == []
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).collect() == []
