"""Toxicity scores from weak supervision.

1. Word stems that occur far more often in toxic than in clean labelled rows
   become voters ("some word of the text begins with this stem"), beside fixed
   lexicon and pattern voters. A voter that does not fire abstains.
2. A generative label model estimates, by expectation maximisation over
   labelled and unlabelled rows, how often each voter fires on toxic and on
   clean texts, and how strongly voters fire together given the class.
   Correlated voters share one voter's evidence. The given label is a voter
   of fixed accuracy.
3. A sparse linear classifier is trained on the posterior labels and scores
   every text whole.

Fitting reads samples of at most about ``labelled_rows`` and
``unlabelled_rows`` rows, drawn by a hash of the id.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.ftrl import FtrlParams, train
from tradeflow.llm.shared import code_points, slices, uniform

#: Insults of general use, and shapes of abusive address; the label model weighs them.
LEXICON = ("idiot", "moron", "stupid", "scum", "loser", "trash", "pathetic", "worthless", "disgusting")
PATTERNS = {
    "threat": r"\b(?:kill|hurt|destroy)\s+(?:you|them|her|him)\b",
    "insulting address": r"\byou(?:\s+are|'re)?\s+(?:an?\s+)?(?:idiot|moron|loser|fool|disgrace)",
    "shouted insult": r"\b(?:idiot|moron|loser|trash)s?\s*!",
}
_PATTERNS = [re.compile(p) for p in (*(rf"\b{w}" for w in LEXICON), *PATTERNS.values())]


@dataclass(frozen=True)
class ToxicityParams:
    stem_lengths: tuple[int, ...] = (4, 5, 6)
    bits: int = 20
    labelled_rows: int = 10_000
    unlabelled_rows: int = 3_000
    evidence: float = 12.0
    label_accuracy: float = 0.98
    ftrl: FtrlParams = field(default_factory=lambda: FtrlParams(alpha=0.3, l1=1.0, l2=0.1, epochs=5))


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed stems with a weight, sorted, and the bias."""

    stems: np.ndarray
    weights: np.ndarray
    bias: float
    params: ToxicityParams


def _stems(texts: list[str], params: ToxicityParams):
    """Hashed word beginnings: (ids, index of the text) for every word and stem length."""
    longest = max(params.stem_lengths)
    codes, starts = code_points(texts, longest)
    letter = ((codes >= 97) & (codes <= 122)) | (codes >= 0xAA)
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    at = np.flatnonzero(first)
    owner = np.searchsorted(starts, at, side="right") - 1
    hashed, inside = np.zeros(len(at), dtype=np.uint32), np.ones(len(at), dtype=bool)
    ids, owners = [], []
    for k in range(longest):
        inside = inside & letter[at + k]
        hashed = np.where(inside, (hashed ^ codes[at + k]) * np.uint32(2654435761) + np.uint32(k + 1), hashed)
        if k + 1 in params.stem_lengths:
            # a word shorter than the shortest stem stands for itself
            take = inside if k + 1 > min(params.stem_lengths) else slice(None)
            mixed = (hashed[take] ^ (hashed[take] >> np.uint32(15))) * np.uint32(2246822519)
            ids.append(mixed >> np.uint32(32 - params.bits))
            owners.append(owner[take])
    return np.concatenate(ids), np.concatenate(owners)


def _present(params: ToxicityParams):
    """Each text's distinct stems and the fixed voters that fire."""

    def run(batches):
        for batch in batches:
            labels = batch.column(1)
            for start, texts in slices(batch.column(0).to_pylist()):
                ids, owner = _stems(texts, params)
                both = np.unique(owner.astype(np.int64) << 32 | ids)
                cuts = np.searchsorted(both, np.arange(1, len(texts)) << 32)
                stems = [x.astype(np.int32) for x in np.split(both & 0xFFFFFFFF, cuts)]
                fixed = [[j for j, p in enumerate(_PATTERNS) if p.search(t)] for t in (t.lower() for t in texts)]
                yield pa.record_batch(
                    [labels.slice(start, len(texts)), pa.array(stems, pa.list_(pa.int32())), pa.array(fixed, pa.list_(pa.int32()))],
                    ["toxic", "stems", "fixed"],
                )

    return run


def _voters(stems: list[np.ndarray], label: np.ndarray, weight: np.ndarray, params: ToxicityParams) -> np.ndarray:
    """Stems whose share of toxic rows departs from the base rate by the required evidence."""
    toxic, every = np.zeros(1 << params.bits), np.zeros(1 << params.bits)
    for ids, y, w in zip(stems, label, weight, strict=True):
        if y >= 0:
            every[ids] += w
            toxic[ids] += w * y
    base = np.clip((weight * (label == 1)).sum() / max((weight * (label >= 0)).sum(), 1e-9), 1e-3, 0.5)
    share = np.clip((toxic + 0.05) / (every + 0.1), 1e-6, 1 - 1e-6)
    gain = every * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
    return np.flatnonzero((share > max(0.6, 3 * base)) & (gain > params.evidence))


def label_model(votes: np.ndarray, label: np.ndarray, weight: np.ndarray, accuracy: float, rounds: int = 15) -> np.ndarray:
    """Posterior chance of the toxic class for each row of 0/1 ``votes``; label -1 is unknown.

    The last voter is silence: it fires where no other does.
    """
    votes = np.column_stack([votes, ~votes.any(axis=1)]).astype(np.float64)
    known = np.where(label < 0, 0.0, np.where(label == 1, 1.0, -1.0) * np.log(accuracy / (1 - accuracy)))
    chance = np.where(label < 0, 0.1, np.clip(label, 0.02, 0.98))
    for _ in range(rounds):
        a, b = weight * chance, weight * (1 - chance)
        prior = np.log((a.sum() + 1) / (b.sum() + 1))
        fires = ((votes.T @ a + 0.1) / (a.sum() + 1), (votes.T @ b + 0.1) / (b.sum() + 1))
        centred = (votes - fires[0]) * np.sqrt(a)[:, None]
        spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
        together = (centred.T @ centred) / np.outer(spread, spread)
        shared = np.where(together > 0.3, together, 0.0).sum(axis=0)
        evidence = np.log(fires[0] / fires[1]) / np.maximum(shared, 1.0)
        chance = 1 / (1 + np.exp(-np.clip(prior + votes @ evidence + known, -30, 30)))
    return chance


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, params: ToxicityParams = ToxicityParams()) -> ToxicityModel | None:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1); None without a toxic label."""
    truth = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    n_labels, n_toxic = truth.agg(F.count("*"), F.sum("toxic")).first()
    if not n_toxic:
        return None
    chosen = truth.where(uniform(F.col("doc_id"), 5) < min(1.0, params.labelled_rows / n_labels))
    rows = docs.select("doc_id", "text")
    # at most about labelled_rows small rows, whatever the size of the tables
    known = rows.join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    share = min(1.0, params.unlabelled_rows / max(rows.count(), 1))
    unknown = rows.where(uniform(F.col("doc_id"), 6) < share).select("text", F.lit(-1).alias("toxic"))
    sample = known.unionByName(unknown).mapInArrow(_present(params), "toxic int, stems array<int>, fixed array<int>").toPandas()
    if not (sample["toxic"] == 1).any():
        return None
    stems = [np.asarray(s, dtype=np.int64) for s in sample["stems"]]
    label = sample["toxic"].to_numpy()
    # copies of a text count as one: they share the smallest of their scrambled stems
    group = np.array([((s * 0x9E3779B1) & 0xFFFFFFFF).min() if len(s) else -1 for s in stems])
    _, inverse, sizes = np.unique(group, return_inverse=True, return_counts=True)
    weight = 1 / sizes[inverse]

    mined = _voters(stems, label, weight, params)
    votes = np.zeros((len(stems), len(mined) + len(_PATTERNS)), dtype=bool)
    for i, (s, fixed) in enumerate(zip(stems, sample["fixed"], strict=True)):
        votes[i, : len(mined)] = np.isin(mined, s, assume_unique=True)
        votes[i, len(mined) + np.asarray(fixed, dtype=np.int64)] = True
    chance = label_model(votes, label, weight, params.label_accuracy)
    examples = [(s, np.ones(len(s))) for s in stems]
    w, bias = train(examples, np.column_stack([1 - chance, chance]), 1 << params.bits, params.ftrl)
    used = np.flatnonzero(w[:, 1] - w[:, 0])
    return ToxicityModel(used, (w[:, 1] - w[:, 0])[used], float(bias[1] - bias[0]), params)


def _score(model: ToxicityModel):
    def run(batches):
        place = np.zeros(1 << model.params.bits, dtype=np.float64)
        place[model.stems] = model.weights
        for batch in batches:
            scores = []
            for _, texts in slices(batch.column("_text").to_pylist()):
                ids, owner = _stems(texts, model.params)
                weighty = place[ids] != 0
                both = np.unique(owner[weighty].astype(np.int64) << 32 | ids[weighty])
                total = np.bincount(both >> 32, weights=place[both & 0xFFFFFFFF], minlength=len(texts))
                scores.append(1 / (1 + np.exp(-np.clip(total + model.bias, -30, 30))))
            kept = batch.drop_columns(["_text"])
            yield pa.record_batch([*kept.columns, pa.array(np.concatenate([*scores, []]), pa.float64())], [*kept.schema.names, "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: Column, keep: list[str]) -> DataFrame:
    """``docs``' columns ``keep`` with ``score``, the chance of the toxic label.

    An empty or NULL text gets the score of a text without any known stem;
    without a model every score is 0. Repeated rows are scored alike.
    """
    rows = docs.select(*keep, text.alias("_text"))
    if model is None:
        return rows.drop("_text").withColumn("score", F.lit(0.0))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("_text").schema)
    return rows.mapInArrow(_score(model), f"{fields}, score double")
