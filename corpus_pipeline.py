"""A training corpus from raw documents: four stages, each written before the next.

The stages keep documents in a recognised language that pass the quality rules
and have no near-duplicate with a smaller doc_id, and pack them into sequences.
All but the last return their input's columns. Rows keep their own columns in
one struct while an operator works, so no column name can clash.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.language import UNDETERMINED, fit_language_model, identify_language
from tradeflow.llm.neardup import near_duplicates
from tradeflow.llm.packing import pack_documents
from tradeflow.llm.rules import assess_quality
from tradeflow.llm.shared import held_out, passing_tables, stored

LEAST_LANGUAGE_SCORE = 0.5


def _whole(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("_row"))


def recognised_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised; texts that are NULL or without letters go."""
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = identify_language(_whole(docs), model, F.col("_row.text"), ["_row"])
    if model is None:  # nothing to learn from, so only texts without letters are rejected
        return found.where(F.col("_row.text").rlike(r"\p{L}")).select("_row.*")
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("_row.*")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return assess_quality(_whole(docs), F.col("_row.text"), F.col("_row.lang"), ["_row"]).where("kept").select("_row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, that with the smallest doc_id; rows without an id stay."""
    classes = near_duplicates(docs, F.col("doc_id"), F.col("text"))
    copies = classes.where("id != class_id").select(F.col("id").alias("doc_id"))
    repeated = Window.partitionBy("_row.doc_id").orderBy("_row.doc_id")
    kept = _whole(docs.join(copies, "doc_id", "left_anti").select(*docs.columns)).withColumn("_nth", F.row_number().over(repeated))
    return kept.where("_nth = 1 or _row.doc_id is null").select("_row.*")


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2,048 tokens."""
    return pack_documents(docs, F.col("text"), ["doc_id"], f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", recognised_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``, each stored as Parquet and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        with passing_tables(spark):
            docs = stored(stage(spark, docs, tables_dir))
    return docs
