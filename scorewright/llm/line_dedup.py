"""Boilerplate lines of a site: lines that stand on too large a share of its pages.

Pages that hold a line are counted per host and divided by the host's pages. The lines
over the limit are few: a host has at most (mean lines per page / limit) of them. They are
gathered into one array per host, and each page then filters its own lines, so page texts
are read twice but not exploded into a shuffle. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.store import saved, small_side

MAX_SHARE = 0.01  # text written for one page hardly recurs on one page in a hundred; adverts and notices that rotate do
BROADCAST_HOSTS = 20_000


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def boilerplate_lines(df: DataFrame, host: str = "source", text: str = "text",
                      max_share: float = MAX_SHARE, min_pages: int = 5) -> DataFrame:
    """Per host: ``lines``, the hashes of lines on more than ``max_share`` of its pages and on
    at least ``min_pages`` pages. Blank lines do not count; a line counts once per page."""
    pages = df.select(F.col(host).alias("host"), text)
    filled = F.filter(_lines(text), lambda x: F.btrim(x, F.lit(" \t\r")) != "")
    counts = (pages.select("host", F.explode(F.array_distinct(F.transform(filled, _line_key))).alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    totals = pages.groupBy("host").agg(F.count("*").alias("pages")).withColumnRenamed("host", "total_host")
    return (counts.join(totals, F.col("host").eqNullSafe(F.col("total_host")))
            .where(F.col("n") > max_share * F.col("pages"))
            .groupBy("host").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(df: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text",
                     max_share: float = MAX_SHARE, min_pages: int = 5) -> DataFrame:
    """One row per row of ``df``: key, host, ``text`` without boilerplate lines, ``n_lines``, ``n_dropped``.

    Pages without a host form a group of their own. A null text stays null and has no lines.
    Repeated rows count as pages of their own; other columns are ignored.
    """
    found = saved(boilerplate_lines(df, host, text, max_share, min_pages), "boilerplate").withColumnRenamed("host", "line_host")
    pages = df.select(F.col(key).alias("key"), F.col(host).alias("host"), F.col(text).alias("text"))
    kept = F.filter(_lines("text"), lambda x: ~F.array_contains("lines", _line_key(x)))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines("text")))
    return (pages.join(small_side(found, BROADCAST_HOSTS), F.col("host").eqNullSafe(F.col("line_host")), "left")
            .withColumn("kept", F.when(F.col("lines").isNotNull() & F.col("text").isNotNull(), kept))
            .select(F.col("key").alias(key), F.col("host").alias(host),
                    F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias(text),
                    n_lines.cast("long").alias("n_lines"),
                    F.coalesce(n_lines - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped")))
