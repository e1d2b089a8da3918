"""Contiguous shards of nearly equal byte size, from global prefix sums.

Rows are ordered by a key, their sizes summed up per range partition, and the
partition totals turned into global prefix sums. A row's shard is the equal-sized
slice of the total in which its middle byte lies, so shards are contiguous in the
key and differ by at most about one row. Only the key, the size and a checksum
are shuffled, never the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.store import saved


def byte_size(text: str) -> Column:
    """UTF-8 bytes of a text column plus one for its separator; a null text counts as empty."""
    return F.coalesce(F.octet_length(F.col(text).cast("binary")), F.lit(0)).cast("long") + 1


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: the key, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``slot`` counts the rows of a shard from 0 in key order; rows that share a key (nulls
    come first) follow their checksum and size. An empty table gives no rows. Other
    columns of ``df`` are ignored.
    """
    sized = df.select(F.col(key).alias("key"), byte_size(text).alias("size"),
                      F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"))
    # The range of each row is written down: offsets and ranks must see the same ranges.
    ranged = saved(sized.repartitionByRange("key", "text_crc32", "size")
                   .withColumn("part", F.spark_partition_id()), "shard-ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"))  # one row per partition
    offsets = totals.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                            F.sum("bytes").over(Window.partitionBy()).alias("bytes_total"))
    inside = Window.partitionBy("part").orderBy("key", "text_crc32", "size")
    middle = (F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
              - F.col("size") / 2)
    cut = saved(
        ranged.join(F.broadcast(offsets), "part")
        .withColumn("shard", F.least(F.floor(middle / (F.col("bytes_total") / n_shards)), F.lit(n_shards - 1)).cast("int"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("part", "shard").orderBy("key", "text_crc32", "size"))),
        "shard-cuts")
    in_shard = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy("shard", "part").agg(F.count("*").alias("rows"))  # partitions plus cuts
              .select("shard", "part", F.coalesce(F.sum("rows").over(in_shard), F.lit(0)).alias("rows_before")))
    return (cut.join(F.broadcast(starts), ["shard", "part"])
            .select(F.col("key").alias(key), "size", "text_crc32", "shard",
                    (F.col("rows_before") + F.col("rank") - 1).alias("slot")))


def write_shards(df: DataFrame, shards: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write the rows of ``df`` under ``path``, one folder per shard; ``key`` must be unique and filled."""
    placed = df.join(shards.select(key, "shard"), key)
    placed.repartition("shard", F.pmod(F.xxhash64(key), F.lit(16))).write.partitionBy("shard").parquet(path)
