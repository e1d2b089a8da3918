"""Global row positions without a single-task window.

Rows are range-partitioned on the sort keys; each partition numbers its own
rows, and partition offsets come from a small table of partition sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.session import materialize


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the given order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.select("*", *[o.alias(f"_k{i}") for i, o in enumerate(order)])
    keys = [F.col(f"_k{i}") for i in range(len(order))]
    # Range boundaries are sampled anew by every run of the shuffle, so the tagged rows are written once.
    ranged = materialize(keyed.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()))
    local = Window.partitionBy("_pid").orderBy(*keys)
    ranged = ranged.withColumn("_local", F.row_number().over(local) - 1)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    # One row per range partition: broadcast.
    out = ranged.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
    return out.drop("_pid", "_local", "_off", *[f"_k{i}" for i in range(len(order))])


def totals_below(df: DataFrame, by: Sequence[str], value: str, amounts: Sequence[str],
                 partitions: int | None = None) -> DataFrame:
    """Add, for each amount, ``<amount>_below``: its sum over the smaller values of the group,
    and ``<amount>_total``: its sum over the group.

    ``df`` holds one row per (by..., value). No task holds more than one range of values,
    wherever they crowd. Null group keys form groups of their own."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = F.struct(F.lit(0), *[F.col(f"`{b}`") for b in by])  # as a struct, null keys are equal to each other
    keyed = df.withColumn("_group", group).repartitionByRange(n, "_group", value)
    # Range boundaries are sampled anew by every run of the shuffle, so the tagged rows are written once.
    ranged = materialize(keyed.withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part", "_group").agg(*[F.sum(a).alias(a) for a in amounts]).select(
        "_part", "_group", *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"_{a}_before") for a in amounts],
        *[F.sum(a).over(Window.partitionBy("_group")).alias(f"{a}_total") for a in amounts])
    smaller = Window.partitionBy("_part", "_group").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inner = ranged.withColumns({f"_{a}_inner": F.coalesce(F.sum(a).over(smaller), F.lit(0)) for a in amounts})
    return inner.join(parts, ["_part", "_group"]).select(
        *[F.col(f"`{c}`") for c in df.columns], *[(F.col(f"_{a}_before") + F.col(f"_{a}_inner")).alias(f"{a}_below") for a in amounts],
        *[f"{a}_total" for a in amounts])
