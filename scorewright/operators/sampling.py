"""Seeded, stratified sampling: train / test splits, folds and class weights.

Membership is decided by an md5 hash of the seed and the row's key and
content, never by partitioning or row order, so the same seed and input give
the same split on any cluster. Exact per-class quotas need per-class ranks;
they are computed without a single-task window: rows are bucketed by the top
bits of their hash, bucket offsets come from a small table, and ranks are
taken within buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright import presets as P
from scorewright.functions.expr import col, seeded_hash

RANK_BUCKET_BITS = 16


def hash_rank(df: DataFrame, by: Sequence[str], h: str, bits: int = RANK_BUCKET_BITS) -> DataFrame:
    """Add ``_rank``: the 0-based rank of each row within its ``by`` group by
    the 60-bit hash column ``h`` (ties broken arbitrarily between rows with the
    same hash, which hash the same content), and ``_size``, the group size."""
    by = list(by)
    d = df.withColumn("_bk", F.shiftright(col(h), 60 - bits))
    counts = d.groupBy(*by, "_bk").agg(F.count(F.lit(1)).alias("_c"))
    prev = Window.partitionBy(*by).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bk", F.coalesce(F.sum("_c").over(prev), F.lit(0)).alias("_off"),
                            F.sum("_c").over(Window.partitionBy(*by)).alias("_size"))
    d = d.join(offsets, [*by, "_bk"])  # partitioned as the window below needs it
    inner = Window.partitionBy(*by, "_bk").orderBy(col(h))
    d = d.withColumn("_rank", F.col("_off") + F.row_number().over(inner) - 1)
    return d.drop("_bk", "_off")


def row_hash(df: DataFrame, seed: int, columns: Sequence[str] | None = None, salt: str = "") -> DataFrame:
    cols = list(columns or df.columns)
    return df.withColumn("_h", seeded_hash(seed, F.lit(salt), *cols))


def stratified_split(df: DataFrame, label: str = P.LABEL, test_share: float = P.TEST_SHARE,
                     seed: int = P.SEED, columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``split`` = train / test; each class sends exactly
    round(test_share x class size) rows (half to even) to test."""
    d = hash_rank(row_hash(df, seed, columns, "split"), [label], "_h")
    n_test = F.bround(F.col("_size") * test_share, 0)
    return d.withColumn("split", F.when(F.col("_rank") < n_test, "test").otherwise("train")).drop("_h", "_rank", "_size")


def stratified_folds(df: DataFrame, k: int = 5, label: str = P.LABEL, seed: int = P.SEED,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``fold`` in 0..k-1; per class, fold sizes differ by at most one."""
    d = hash_rank(row_hash(df, seed, columns, "fold"), [label], "_h")
    return d.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_h", "_rank", "_size")


def class_weights(df: DataFrame, label: str = P.LABEL) -> DataFrame:
    """Candidate weights of the good class (1, neg / pos, sqrt(neg / pos), to 2
    decimals) and balanced per-class weights n / (2 x class size)."""
    c = df.agg(F.count_if(col(label) == 1).alias("pos"), F.count_if(col(label) == 0).alias("neg"))
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    n = pos + neg
    both = (F.col("pos") > 0) & (F.col("neg") > 0)
    ratio = F.try_divide(neg, pos)
    def row(kind, name, value, keep):
        return F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("name"), value.cast("double").alias("value"),
                        keep.alias("keep"))

    rows = F.array(
        row("positive_weight", "one", F.lit(1.0), F.lit(True)),
        row("positive_weight", "ratio", F.bround(ratio, 2), both),
        row("positive_weight", "sqrt_ratio", F.bround(F.sqrt(ratio), 2), both),
        row("balanced", "class_0", F.try_divide(n, 2 * neg), F.lit(True)),
        row("balanced", "class_1", F.try_divide(n, 2 * pos), F.lit(True)),
    )
    return c.select(F.inline(rows)).where(F.col("keep")).select("kind", "name", "value")
