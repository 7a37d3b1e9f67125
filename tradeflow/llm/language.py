"""Language identification with a sparse linear model over character n-grams.

Multinomial logistic regression on hashed TF-IDF character n-grams, trained
with follow-the-regularised-leader under an elastic net and calibrated with a
temperature. Inverse document frequencies come from every training row; the
weights are fitted on a sample of at most about ``rows_per_language`` texts of
each language, drawn by a hash of the id. Every text is scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.ftrl import FtrlParams, softmax, train
from tradeflow.llm.shared import code_points, slices, uniform, with_fields

UNDETERMINED = "und"
_SCALE = 30.0


@dataclass(frozen=True)
class LanguageParams:
    orders: int = 3
    bits: int = 15
    rows_per_language: int = 800
    ftrl: FtrlParams = field(default_factory=lambda: FtrlParams(alpha=0.5, l1=0.002, l2=0.002, epochs=4))


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order and, per hashed n-gram, IDF-scaled and calibrated weights."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    params: LanguageParams


def _ngrams(texts: list[str], params: LanguageParams):
    """Per n-gram order, each position's hashed n-gram; a row of padding hashes to 2**bits."""
    codes, starts = code_points(texts, params.orders)
    blank = codes == 0
    hashed = np.zeros(len(codes), dtype=np.uint32)
    for n in range(params.orders):
        hashed = (hashed ^ np.roll(codes, -n)) * np.uint32(2654435761) + np.uint32(n + 1)
        ids = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(2246822519) >> np.uint32(32 - params.bits)
        ids[blank] = 1 << params.bits
        yield ids, starts


def _document_frequencies(params: LanguageParams):
    dims = 1 << params.bits

    def run(batches):
        seen_in, rows = np.zeros(dims + 1, dtype=np.int64), 0
        for batch in batches:
            for _, texts in slices(batch.column(0).to_pylist()):
                orders = list(_ngrams(texts, params))
                starts = orders[0][1]
                for i in range(len(texts)):
                    seen = np.zeros(dims + 1, dtype=bool)
                    for ids, _ in orders:
                        seen[ids[starts[i] : starts[i + 1]]] = True
                    seen_in += seen
                rows += len(texts)
        seen_in[dims] = rows  # the padding's place carries the number of rows
        used = np.flatnonzero(seen_in)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(seen_in[used], pa.int64())], ["ngram", "rows"])

    return run


def _count_vectors(params: LanguageParams):
    def run(batches):
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for start, texts in slices(batch.column(0).to_pylist()):
                orders = list(_ngrams(texts, params))
                ids, counts = [], []
                for i in range(len(texts)):
                    a, b = orders[0][1][i : i + 2]
                    found, times = np.unique(np.concatenate([x[a:b] for x, _ in orders]), return_counts=True)
                    real = found < 1 << params.bits
                    ids.append(found[real].astype(np.int32))
                    counts.append(times[real].astype(np.int32))
                yield pa.record_batch(
                    [pa.array(langs[start : start + len(texts)]), pa.array(ids, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                    ["lang", "ids", "counts"],
                )

    return run


def _temperature(logits: np.ndarray, truth: np.ndarray) -> float:
    """The divisor of the logits that makes the held-back rows likeliest."""
    grid = np.geomspace(0.5, 20, 40)
    loss = [-np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", params: LanguageParams = LanguageParams()
) -> LanguageModel | None:
    """Learn from the rows of ``docs`` whose text has a letter and whose language is known.

    Returns None if there is no such row.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    dims = 1 << params.bits
    frequency = np.zeros(dims + 1)
    found = rows.select("text").mapInArrow(_document_frequencies(params), "ngram long, rows long")
    for r in found.groupBy("ngram").agg(F.sum("rows").alias("rows")).collect():
        frequency[r["ngram"]] = r["rows"]
    idf = np.log((1 + frequency[dims]) / (1 + frequency[:dims])) + 1

    share = F.create_map(*[F.lit(x) for l in languages for x in (l, min(1.0, params.rows_per_language / sizes[l]))])
    sample = rows.where(uniform(F.col("key"), 11) < share[F.col("lang")]).select("text", "lang")
    vectors = sample.mapInArrow(_count_vectors(params), "lang string, ids array<int>, counts array<int>").toPandas()
    truth = np.array([languages.index(l) for l in vectors["lang"]])
    examples = []
    for ids, counts in zip(vectors["ids"], vectors["counts"], strict=True):
        ids = np.asarray(ids, dtype=np.int64)
        examples.append((ids, _SCALE * idf[ids] * np.asarray(counts) / np.sum(counts)))
    back = np.arange(len(examples)) % 10 == 9
    fit = [e for e, b in zip(examples, back, strict=True) if not b]
    weights, bias = train(fit, np.eye(len(languages))[truth[~back]], dims, params.ftrl)
    if back.any():
        logits = np.array([x @ weights[ids] + bias for (ids, x), b in zip(examples, back, strict=True) if b])
        heat = _temperature(logits, truth[back])
        weights, bias = weights / heat, bias / heat
    return LanguageModel(languages, (_SCALE * idf[:, None] * weights).astype(np.float32), bias, params)


def _predict(model: LanguageModel):
    table = np.vstack([model.weights, np.zeros((1, len(model.languages)), dtype=np.float32)])

    def run(batches):
        for batch in batches:
            names, scores = [], []
            for _, texts in slices(batch.column("_text").to_pylist()):
                total, orders = 0, model.params.orders
                for ids, starts in _ngrams(texts, model.params):
                    total = total + np.column_stack([np.add.reduceat(table[:, c][ids], starts[:-1], dtype=np.float64) for c in range(table.shape[1])])
                length = np.maximum(np.diff(starts) - orders, 1)[:, None] * orders
                chance = softmax(total / length + model.bias)
                best = chance.argmax(axis=1)
                known = [any(map(str.isalpha, t)) for t in texts]
                names += [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
                scores += [float(p) if k else 0.0 for p, k in zip(chance.max(axis=1), known, strict=True)]
            kept = batch.drop_columns(["_text"])
            yield pa.record_batch([*kept.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*kept.schema.names, "lang_pred", "score"])

    return run


def identify_language(docs: DataFrame, model: LanguageModel | None, text: Column, keep: list[str]) -> DataFrame:
    """``docs``' columns ``keep`` with ``lang_pred`` and ``score``, the calibrated probability.

    A text that is NULL or has no letter, and every text if there is no
    model, gets "und" with score 0. Repeated rows are scored alike.
    """
    rows = docs.select(*keep, text.alias("_text"))
    if model is None:
        return rows.drop("_text").withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    return rows.mapInArrow(_predict(model), with_fields(rows.drop("_text"), "lang_pred string", "score double"))
