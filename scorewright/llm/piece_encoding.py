"""Encoding texts into vocabulary pieces and back, through a relational lattice.

The lattice of a unit (see ``pieces``) is a relation: its bounded-length substrings are
exploded, joined to the piece table, grouped by unit, and folded into the most probable
path by Spark's ``aggregate``. This runs once for the corpus's most frequent units, whose
number is bounded; their encodings are then broadcast and looked up in every text. Units
beyond that bound are segmented by the same rule where they occur.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.pieces import PieceModel, best_path, units
from scorewright.llm.store import Shared, saved

LONGEST_UNIT = 48  # longer units do not enter the shared table
FREQUENT_UNITS = 262_144
UNIT_PARTS = 64  # partitions of the frequent units


def piece_table(spark, model: PieceModel) -> DataFrame:
    """The vocabulary as a table: piece, id, score."""
    return spark.createDataFrame([(p, i, model.scores[p]) for p, i in model.ids.items()], "piece string, id int, score double")


def encode_units(distinct: DataFrame, model: PieceModel) -> DataFrame:
    """Token ids of distinct units: column ``unit`` in, ``unit`` and ``ids`` out.

    A unit that no path of whole pieces covers (its odd characters need bytes) gets null
    ids, or no row if it holds no piece at all.
    """
    pieces = F.broadcast(piece_table(distinct.sparkSession, model))  # as large as the vocabulary
    spans = (distinct.select("unit", F.length("unit").alias("length"))
             .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
             .withColumn("size", F.explode(F.sequence(F.lit(1), F.least(F.lit(model.longest), F.col("length") - F.col("start")))))
             .withColumn("piece", F.substring(F.col("unit"), F.col("start") + 1, F.col("size"))))
    edges = spans.join(pieces, "piece").groupBy("unit").agg(
        F.max("length").alias("length"),
        F.sort_array(F.collect_list(F.struct((F.col("start") + F.col("size")).alias("end"), "start", "score", "id"))).alias("edges"))
    # Node 0 is the unit's start. An edge updates its end node if it betters it; the path of a node
    # is the ids so far. Edges come by end, then start, so the first of equal ones is the longest piece.
    nothing = F.lit(-1e300)
    node = lambda score, ids: F.struct(score.alias("score"), ids.alias("ids"))
    no_ids = F.array().cast("array<int>")
    start = F.concat(F.array(node(F.lit(0.0), no_ids)), F.transform(F.sequence(F.lit(1), F.col("length")), lambda _: node(nothing, no_ids)))

    def step(nodes, edge):
        source = F.element_at(nodes, edge["start"] + 1)
        score = source["score"] + edge["score"]
        better = score > F.element_at(nodes, edge["end"] + 1)["score"]
        changed = F.transform(nodes, lambda n, i: F.when(i == edge["end"], node(score, F.concat(source["ids"], F.array(edge["id"])))).otherwise(n))
        return F.when(better & (source["score"] > nothing), changed).otherwise(nodes)

    last = F.aggregate("edges", start, step, lambda nodes: F.element_at(nodes, -1))
    return edges.select("unit", last.alias("last")).select(
        "unit", F.when(F.col("last.score") > nothing, F.col("last.ids")).alias("ids"))


def frequent_units(texts: DataFrame, most: int = FREQUENT_UNITS) -> DataFrame:
    """The most frequent units of the column ``text``, counted over all rows: ``most`` at most, ties all in or all out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["unit", "n"])

        for b in batches:
            for t in b.column("text"):
                seen.update(units(t.as_py()))
            if len(seen) > 500_000:
                yield out()
                seen.clear()
        yield out()

    counts = saved(texts.select("text").mapInArrow(count, "unit string, n long").where(F.length("unit") <= LONGEST_UNIT)
                   .groupBy("unit").agg(F.sum("n").alias("n")), "unit-counts")
    band = F.floor(F.log2("n") * 32)  # counts in steps of about 2 %: a few hundred bands at any size
    least, total = None, 0
    for row in sorted(counts.groupBy(band.alias("band")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row.band
    return counts.where(band >= F.lit(least)).select("unit").repartition(UNIT_PARTS, "unit")


class _Encodings(dict):
    """Packed ids by unit; a unit that is not there is segmented and, for a while, remembered."""

    def __init__(self, shared: dict[str, bytes], model: PieceModel):
        super().__init__()
        self.shared, self.model = shared, model

    def __missing__(self, unit: str) -> bytes:
        ids = self.shared.get(unit)
        if ids is None:
            if len(self) > 200_000:
                self.clear()
            ids = self[unit] = array("i", best_path(unit, self.model)).tobytes()
        return ids


def encode(df: DataFrame, model: PieceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: the key and ``token_ids`` (array<int>) of the whole text.

    Null and empty texts give an empty array. Other columns are ignored.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    table = saved(encode_units(frequent_units(rows), model).where("ids is not null"), "encoded-units")
    shared = Shared(spark,  # at most FREQUENT_UNITS entries of LONGEST_UNIT characters
        {u: array("i", ids).tobytes() for u, ids in table.toLocalIterator()})
    pieces = Shared(spark, model)

    def encode_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Encodings(shared.value, pieces.value)
        for b in batches:
            packed = [b"".join(map(lookup.__getitem__, units(t.as_py()))) for t in b.column("text")]
            offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype("i4")
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), "i4")))
            yield pa.RecordBatch.from_arrays([b.column("id"), ids], ["id", "token_ids"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode_batch, f"id {kind}, token_ids array<int>").withColumnRenamed("id", key)


def decode(df: DataFrame, model: PieceModel, key: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """The inverse of :func:`encode`: the key and ``text``. A null array gives a null text."""
    names = {i: p.encode() for p, i in model.ids.items()} | {i: bytes([b]) for b, i in enumerate(model.byte_ids)}
    shared = Shared(df.sparkSession, names)

    def decode_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [None if x is None else b"".join(map(shared.value.__getitem__, x))[1:].decode() for x in b.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    rows = df.select(F.col(key).alias("id"), F.col(ids).alias("ids"))
    return rows.mapInArrow(decode_batch, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", key)
