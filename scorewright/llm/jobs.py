"""The text operators applied to the ``documents`` and ``pages`` tables of a folder.

Each job takes the session and the folder, reads its whole table and returns one row per
document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm import (decontamination, exact_dedup, html_text, license_scan, line_dedup, piece_encoding, sharding,
                             shingle_join, source_mixing, token_counts, toxicity)
from scorewright.llm.pieces import load_pieces
from scorewright.llm.store import small_batches

SHARDS = 16
MIX_WEIGHTS, MIX_SHARE, MIX_MOST = [5, 2, 1], 1.5, 2.0  # by source in code-point order; of all words; times a source's words
TRAINING_ROWS = "crc32(cast(cast(doc_id as string) as binary)) % 5 != 0"  # the other labels are for evaluation


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 16 contiguous shards of nearly equal bytes."""
    return (sharding.assign_shards(table(spark, data_dir, "documents"), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), load_pieces())


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among documents, and which one stays."""
    return exact_dedup.duplicate_groups(table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return piece_encoding.encode(table(spark, data_dir, "documents"), load_pieces())


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many of its pages."""
    return line_dedup.drop_boilerplate(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of held-out rows are not used for training."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.fit(docs, table(spark, data_dir, "labels").where(TRAINING_ROWS))
    return toxicity.score(docs, model).select(
        "doc_id", (~F.expr(TRAINING_ROWS)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by nearly the same word shingles."""
    return shingle_join.near_duplicates(table(spark, data_dir, "documents"), words=4, percent=85)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_text(table(spark, data_dir, "pages"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document, repeats counted."""
    docs = table(spark, data_dir, "documents")
    weights = source_mixing.cyclic_weights(docs, MIX_WEIGHTS)
    return (source_mixing.count_copies(docs, weights, share=MIX_SHARE, most=MIX_MOST)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
