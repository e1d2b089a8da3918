"""Exact and approximate quantiles of many columns in one pass.

Exact quantiles interpolate linearly between neighbours (the position of
probability p among n sorted values is p x (n - 1)), skip nulls and count
infinities as values.

Counts per distinct value are range-partitioned; each partition ranks its own
slice, starting from the number of values in the partitions before it, and only
the values at the wanted ranks are kept. No task holds more than one range
partition, however many distinct values a column has.

For whole columns a sketch first tells where each quantile lies to a few values in
ten thousand. Only values near one are counted one by one; those between count together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.expr import col, nan_to_null
from scorewright.functions.ranks import totals_below
from scorewright.session import materialize

ACCURACY = 10_000  # a sketch misses a rank by at most one in so many values


def long_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows (by..., column, value) with non-null double values; NaN is dropped."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), nan_to_null(col(c).cast("double")).alias("value")) for c in columns
    ])
    out = df.select(*[col(b) for b in by], F.inline(pairs))
    return out.where(F.col("value").isNotNull())


def _brackets(df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int) -> dict[str, list[tuple[float, float]]]:
    """For each column disjoint ranges of values, in order, that should hold its quantiles at ``probs``."""
    around = [min(max(p + side * 3 / accuracy, 0.0), 1.0) for p in probs for side in (-1, 1)]
    found = df.agg(*[F.percentile_approx(nan_to_null(col(c).cast("double")), around, accuracy).alias(f"q{i}") for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        ranges: list[tuple[float, float]] = []
        for low, high in sorted(zip((found[i] or [])[::2], (found[i] or [])[1::2])):
            if ranges and low <= ranges[-1][1]:
                low, high = ranges[-1][0], max(high, ranges.pop()[1])
            ranges.append((low, high))
        out[c] = ranges
    return out


def _near(value: Column, ranges: Sequence[tuple[float, float]]) -> Column:
    """(value, between): a value inside one of the ranges as it is; others as the end of the range below, marked."""
    def mark(v: Column | float, between: bool) -> Column:
        return F.struct((v if isinstance(v, Column) else F.lit(v)).alias("value"), F.lit(between).alias("between"))

    out = F.when(value.isNull(), F.lit(None))
    for low, high in reversed(ranges):
        out = out.when(value > high, mark(high, True)).when(value >= low, mark(value, False))
    return out.otherwise(mark(float("-inf"), True))


def quantile_table(df: DataFrame, columns: Sequence[str], probs: Sequence[float], by: Sequence[str] = (),
                   partitions: int | None = None) -> DataFrame:
    """One row per (by..., column): ``n`` non-null values and ``q``, the exact
    quantiles at ``probs`` in order (NULL when n = 0).

    Without ``by``, columns with no non-null value still get a row.
    """
    keys = [*by, "column"]
    counts = long_values(df, columns, by).groupBy(*[col(k) for k in keys], "value").agg(F.count(F.lit(1)).alias("rows"))
    out = _at_ranks(_near_ranks(counts, keys, probs, partitions), keys, probs)
    return out if by else _every_column(out, columns)


def _every_column(found: DataFrame, columns: Sequence[str]) -> DataFrame:
    names = found.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(found, "column", "left").select("column", F.coalesce("n", F.lit(0)).alias("n"), "q")


def _near_ranks(counts: DataFrame, keys: Sequence[str], probs: Sequence[float], partitions: int | None = None) -> DataFrame:
    """The rows of ``counts`` next to the wanted positions, at most two for each, with ``rows_below`` and the group's size ``n``."""
    ranked = totals_below(counts, keys, "value", ["rows"], partitions).withColumnRenamed("rows_total", "n")
    first, last = F.col("rows_below"), F.col("n") - 1
    wanted = F.array(*[F.lit(float(p)) for p in probs])
    return ranked.where(F.exists(wanted, lambda p: (p * last > first - 1) & (p * last < first + F.col("rows"))))


def _at_ranks(near: DataFrame, keys: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Quantiles from the values next to the wanted positions."""
    wanted, last = F.array(*[F.lit(float(p)) for p in probs]), F.col("n") - 1
    found = near.groupBy(*[col(k) for k in keys], "n").agg(F.collect_list(F.struct("rows_below", "rows", "value")).alias("near"))

    def value_at(rank):
        return F.filter("near", lambda v: (rank >= v["rows_below"]) & (rank < v["rows_below"] + v["rows"]))[0]["value"]

    def quantile(p):
        lo, hi = value_at(F.floor(p * last)), value_at(F.ceil(p * last))
        return F.when(lo == hi, lo).otherwise((F.ceil(p * last) - p * last) * lo + (p * last - F.floor(p * last)) * hi)

    return found.select(*[col(k) for k in keys], "n", F.transform(wanted, quantile).alias("q"))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = ACCURACY) -> dict[str, list[float | None]]:
    """Exact quantiles collected to the driver: ``{column: [q at each p]}``.

    The result is model-sized (columns x probabilities numbers). ``accuracy`` only decides how many values are
    counted one by one.
    """
    if not columns or not probs:
        return {c: [] for c in columns}
    ranges = _brackets(df, columns, probs, accuracy)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), _near(nan_to_null(col(c).cast("double")), ranges[c]).alias("at")) for c in columns])
    counts = df.select(F.inline(pairs)).where(F.col("at").isNotNull()).groupBy("column", F.col("at").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    near = materialize(_near_ranks(counts, ["column"], probs))
    if near.where("value.between").limit(1).count():  # a quantile lies outside its range: count every value
        found = quantile_table(df, columns, probs)
    else:
        found = _every_column(_at_ranks(near.withColumn("value", F.col("value.value")), ["column"], probs), columns)
    return {r["column"]: list(r["q"]) if r["q"] is not None else [None] * len(probs) for r in found.collect()}


def approx_quantile_table(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                          by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch, rank error about
    n / accuracy); each result is one of the column's values."""
    keys = list(by) + ["column"]
    long = long_values(df, columns, by)
    return long.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", list(probs), accuracy).alias("q"),
    )
