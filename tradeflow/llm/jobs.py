"""The operators of this package bound to the tables of a folder.

Every function takes (spark, tables_dir), reads its tables whole and returns
a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import language as lang
from tradeflow.llm import packing as pack
from tradeflow.llm import pieces as pc
from tradeflow.llm import toxicity as tox
from tradeflow.llm.archive import read_pages, write_archive
from tradeflow.llm.licences import find_licences
from tradeflow.llm.neardup import near_duplicates
from tradeflow.llm.neighbours import nearest_neighbours
from tradeflow.llm.resampling import resample
from tradeflow.llm.rules import assess_quality
from tradeflow.llm.shared import held_out, shared_folder, stored
from tradeflow.llm.spelling import letter_runs, spelling_forms
from tradeflow.llm.vectordup import near_duplicate_vectors
from tradeflow.llm.webtext import extract_text


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of the ids that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels")
    learn = ~held_out(F.col("doc_id"))
    model = tox.fit_toxicity_model(docs.where(learn), labels.where(learn))
    scored = tox.score_toxicity(docs, model, F.col("text"), ["doc_id"])
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the ids that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = lang.fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = lang.identify_language(docs, model, F.col("text"), ["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece tokens of every document as counts and digests, with the digest of the text decoded from them."""
    docs = _table(spark, tables_dir, "documents")
    return pc.piece_digests(docs, F.col("text"), ["doc_id"], f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces packed into sequences of 2,048 tokens."""
    docs = _table(spark, tables_dir, "documents")
    return pack.pack_documents(docs, F.col("text"), ["doc_id"], f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return find_licences(_table(spark, tables_dir, "documents"), F.col("text"), ["doc_id"])


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts, distance from the language and verdict for every document."""
    return assess_quality(_table(spark, tables_dir, "documents"), F.col("text"), F.col("lang"), ["doc_id"])


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicate texts of every document, named by its smallest doc_id."""
    found = near_duplicates(_table(spark, tables_dir, "documents"), F.col("doc_id"), F.col("text"))
    return found.withColumnRenamed("id", "doc_id")


def neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every vector whose vec_id is divisible by 20."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding")


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page in a new folder and describe the records as read back from there."""
    folder = shared_folder(spark)
    write_archive(_table(spark, tables_dir, "pages"), folder)
    return read_pages(spark, folder)


def web_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(_table(spark, tables_dir, "pages"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every vector with those at a cosine of 0.95 or more."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id"), F.col("embedding"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of at least 5 letters and 3 occurrences with the more frequent spelling it is a variant of.

    One in 97 words of a document loses a letter first, so that variants occur.
    """
    runs = letter_runs(_table(spark, tables_dir, "documents"), F.col("doc_id"), F.col("text"))
    return spelling_forms(stored(runs.where((F.length("word") >= 5) & (F.col("n") >= 3))))


def target_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    docs, target = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return resample(docs, F.col("doc_id"), F.col("text"), target, F.col("text"))
