"""Mix sources to target weights by repeating and sampling whole documents.

Words are summed up per source. The weights share out the words of the mix; a source gets at
most ``most`` times its own words, and what it leaves over goes to the others by weight. Target
divided by size is a source's repetition rate. Every document is emitted floor(rate) times, and
once more with a probability equal to the rate's fraction, by a draw seeded with hashes.

The draws of documents of a source are linked along their order of size: after any number of
documents the copies differ by less than one from the expected number. So the words taken from a
source miss its target by about one document at most, where independent draws would miss it by
many, and any document still has the same chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.ranks import global_position
from scorewright.llm.store import ROW, saved, small_side, with_row_keys

BROADCAST_SOURCES = 10_000  # more are joined by a shuffle
SEED = 42


def word_count(text: str) -> Column:
    """Words of a text column between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(df: DataFrame, weights: list[float], source: str = "source") -> DataFrame:
    """Give the sources of ``df`` the ``weights`` in turn, by code point, a null source last."""
    sources = global_position(df.select(source).distinct(), [F.col(source).isNull(), F.col(source)])
    return sources.select(source, F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int")).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: float, source: str = "source") -> DataFrame:
    """``source``, ``source_size``, ``weight`` and ``target`` of every source.

    ``sizes`` has a ``size`` per document. The targets add up to ``share`` times all sizes, if no more
    than ``most`` times each source's size allows it. Sources without a weight get none.
    """
    totals = sizes.groupBy(source).agg(F.sum("size").alias("source_size")).alias("t")
    weighted = totals.join(weights.alias("w"), F.col(f"t.{source}").eqNullSafe(F.col(f"w.{source}")), "left")
    totals = saved(weighted.select(f"t.{source}", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")), "sources")
    budget = share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    limit = F.col("source_size") * most
    level, full = 0.0, -1  # words per weight; sources that reach their limit there
    while True:
        free = limit > F.col("weight") * level
        now = totals.where("weight > 0").agg(F.count_if(~free), F.sum(F.when(~free, limit)), F.sum(F.when(free, F.col("weight")))).first()
        if now[0] == full or not now[2]:
            break
        full, level = now[0], (budget - (now[1] or 0)) / now[2]
    target = F.least(limit, F.col("weight") * level) if now[2] else F.when(F.col("weight") > 0, limit).otherwise(0)
    return totals.withColumn("target", target.cast("double"))


def count_copies(df: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0, key: str = "doc_id", source: str = "source",
                 text: str = "text", seed: int = SEED) -> DataFrame:
    """One row per row of ``df``: the key, ``size`` in words, ``source_size``, the source's ``target``, and ``copies`` in the mix.

    The result depends on the rows and the seed alone. Keys may be null or repeated; documents without
    words follow the same rule; a source without words is not taken. An empty table gives no rows.
    Other columns are ignored, but for ROW, which stays if there is one.
    """
    row = [ROW] if ROW in df.columns else []
    sized = saved(df.select(*row, F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"),
                            F.xxhash64(F.lit(seed), key, text).alias("draw")), "sizes")
    targets = small_side(source_targets(sized, weights.withColumnRenamed(source, "source"), share, most), BROADCAST_SOURCES)
    placed = global_position(sized, [F.col("source"), F.col("size"), F.col("draw"), F.col("key")]).alias("d")
    rated = (placed.join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
             .select(*row, "key", "size", "source_size", "target", "position", F.col("d.source").alias("source"),
                     F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0)).alias("rate")))
    chance = F.col("rate") - F.floor("rate")
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / float(1 << 30)
    extra = F.floor(chance * (F.col("position") + 1) + start) - F.floor(chance * F.col("position") + start)
    return rated.select(*row, F.col("key").alias(key), "size", "source_size", "target", (F.floor("rate") + extra).cast("long").alias("copies"))


def mix(df: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as :func:`count_copies` says, with its number in column ``copy``."""
    rows = with_row_keys(df)
    copies = count_copies(rows, weights, **options).where("copies > 0").select(ROW, "copies")
    return rows.join(copies, ROW).select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
