"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on what the stage before it
kept. Its result is written as Parquet and read again, so a lost executor costs
only its own tasks. All stages but the last return the columns of documents.
Documents are dropped by doc_id: rows repeated under one id stay or go together,
and rows without an id are never dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.benchmark_overlap import find_benchmark_items
from starmart.llm.language_id import UNKNOWN, fit_languages, predict_languages
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.toxicity import fit_toxicity, score_toxicity
from starmart.session import new_run_dir

LABELLED_ROWS = 20_000  # labelled documents the toxicity model is fitted on, at most


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("toxic IS NOT NULL AND doc_id IS NOT NULL")
    sample = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    machine = fit_toxicity(docs.select("doc_id", "text").join(sample, "doc_id"))
    return _without(docs, score_toxicity(docs, machine).where("predicted = 1"))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: no text, no letter, or words unlike those of every labelled language.

    Without a single labelled document no language is known and all documents stay.
    """
    field = fit_languages(docs, reject_foreign=True)
    if field is None:
        return docs
    return _without(docs, predict_languages(docs, field).where(F.col("lang_pred") == UNKNOWN))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, find_benchmark_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of the remaining documents in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"pipeline-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
