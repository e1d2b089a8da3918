"""Exact duplicates found with counting quotient filters.

Every text is reduced to a digest of its normalised bytes. Each partition packs the
fingerprints it saw into counting quotient filters: the top bits name the filter, and
a filter holds its sorted remainders with their counts. Filters with the same quotient
merge without loss by merging their sorted remainders. Fingerprints counted once are
unique; only the others go on to verification, where the SHA-256 digest over all bytes
decides. Texts are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.store import ROW, saved, small_side, with_row_keys

WHITE_SPACE = b"\t\n\x0b\x0c\r "
HOT_SHARE = 1000  # a group with over 1 / HOT_SHARE of the rows is hot; there are fewer than HOT_SHARE of them
FILTER_ROWS = 500_000  # rows whose fingerprints one filter takes, on average
BROADCAST_IDS = 1_000_000  # keys to drop that are broadcast; more are joined by a shuffle


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        sums = [hashlib.sha256((t or b"").translate(None, WHITE_SPACE)).digest() for t in b.column("text").to_pylist()]
        prints = np.frombuffer(b"".join(s[:8] for s in sums), dtype=">i8").astype("i8")
        yield pa.RecordBatch.from_arrays([b.column("row"), b.column("id"), b.column("points"), pa.array(sums, pa.binary()), pa.array(prints)],
                                         ["row", "id", "points", "digest", "print"])


def _filters(quotient_bits: int):
    """Pack a partition's fingerprints into (quotient, remainders, counts) rows."""
    shift = np.uint64(64 - quotient_bits)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [b.column("print").to_numpy().view("u8") for b in batches]
        prints, counts = np.unique(np.concatenate([np.empty(0, "u8"), *seen]), return_counts=True)
        quotients = (prints >> shift) if quotient_bits else np.zeros(len(prints), "u8")
        heads, starts = np.unique(quotients, return_index=True)
        ends = np.append(starts[1:], len(prints))
        remainders = prints & np.uint64((1 << int(shift)) - 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(heads.astype("i8")), pa.array([remainders[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary()),
             pa.array([counts[i:j].astype("u4").tobytes() for i, j in zip(starts, ends)], pa.binary())],
            ["quotient", "remainders", "counts"])

    return pack


def _merge(quotient_bits: int):
    """Merge the filters of one quotient and give back the fingerprints counted more than once."""
    shift = 64 - quotient_bits

    def merge(key: tuple, filters: pa.Table) -> pa.Table:
        remainders = np.frombuffer(b"".join(filters["remainders"].to_pylist()), "u8")
        counts = np.frombuffer(b"".join(filters["counts"].to_pylist()), "u4")
        order = np.argsort(remainders, kind="stable")
        remainders = remainders[order]
        starts = np.flatnonzero(np.append(True, remainders[1:] != remainders[:-1]))
        repeated = starts[np.add.reduceat(counts[order].astype("i8"), starts) > 1]
        head = np.uint64(key[0].as_py() << shift if quotient_bits else 0)
        return pa.table({"print": (remainders[repeated] | head).view("i8")})

    return merge


def duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: the key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical without ASCII white space; null counts as empty.
    Of equal texts the one with the most code points stays, then the smallest key. Keys may
    be null or repeated: a filled key goes before a null one, and exactly one row of a group
    is ``kept``. An empty table gives no rows; other columns are ignored.
    """
    return _marked(df, F.monotonically_increasing_id(), key, text).drop(ROW)


def _marked(df: DataFrame, row: Column, key: str, text: str) -> DataFrame:
    """The columns of :func:`duplicate_groups` and ROW, a number that tells the rows of ``df`` apart."""
    rows = df.select(row.alias("row"), F.col(key).alias("id"), F.coalesce(F.char_length(text), F.lit(0)).cast("long").alias("points"),
                     F.col(text).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    digests = saved(rows.mapInArrow(_digests, f"row long, id {id_type}, points long, digest binary, print long"), "digests")
    total = digests.count()
    bits = max(0, (total // FILTER_ROWS).bit_length())
    repeated = (digests.select("print").mapInArrow(_filters(bits), "quotient long, remainders binary, counts binary")
                .groupBy("quotient").applyInArrow(_merge(bits), "print long"))
    candidates = digests.join(repeated, "print", "left_semi")
    # Verification: SHA-256 over all bytes; partial aggregation keeps a hot group small in the shuffle.
    groups = saved(
        candidates.groupBy("digest")
        .agg(F.min(F.struct((-F.col("points")).alias("fewer"), F.col("id").isNull().alias("unnamed"), "id", "row")).alias("keep"),
             F.count("*").alias("size")).where("size > 1").select("digest", F.struct("keep.id", "keep.row").alias("keep"), "size"), "copy-groups")
    hot = groups.where(F.col("size") > total / HOT_SHARE).select("digest", F.col("keep").alias("hot_keep"), F.col("size").alias("hot_size"))
    cold = groups.where(F.col("size") <= total / HOT_SHARE)
    marked = digests.select("row", "id", "digest").join(F.broadcast(hot), "digest", "left")  # under HOT_SHARE rows
    found = marked.where("hot_keep is not null").select("row", "id", "digest", F.col("hot_keep").alias("keep"), F.col("hot_size").alias("size"))
    rest = marked.where("hot_keep is null").select("row", "id", "digest").join(cold, "digest", "left").select("row", "id", "digest", "keep", "size")
    keep = F.coalesce("keep", F.struct("id", "row"))
    return found.unionByName(rest).select(
        F.col("row").alias(ROW), F.col("id").alias(key), keep["id"].alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (keep["row"] == F.col("row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` without the copies that :func:`duplicate_groups` marks; all columns stay."""
    rows = with_row_keys(df)
    dropped = saved(_marked(rows, F.col(ROW), key, text).where("not kept").select(ROW), "dropped-copies")
    return rows.join(small_side(dropped, BROADCAST_IDS), ROW, "left_anti").select(df.columns)
