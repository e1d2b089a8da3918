"""Prepare a text corpus for language-model training.

``STAGES`` run in order. Each takes the session, the documents its predecessor kept and the
data folder (for labels and test items), and returns a DataFrame that is written before the
next stage reads it. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.llm import decontamination, exact_dedup, jobs, piece_encoding, shingle_join, toxicity
from scorewright.llm.pieces import load_pieces
from scorewright.llm.store import drop_spent, noted_tables, saved


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic passage."""
    return toxicity.drop_toxic(docs, jobs.table(spark, sf_dir, "labels").where(jobs.TRAINING_ROWS))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each exact text."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word sequences."""
    return shingle_join.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat much of the benchmark, and cut its passages out of the others."""
    return decontamination.remove_benchmark(docs, jobs.table(spark, sf_dir, "benchmark"), n_chars="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return piece_encoding.encode(docs, load_pieces())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns key and token ids of those kept.

    What a stage read and wrote on its way is removed once its result is written."""
    docs = jobs.table(spark, sf_dir, "documents")
    with noted_tables() as written:
        for name, stage in STAGES:
            docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
            drop_spent(spark, written)
    return docs
