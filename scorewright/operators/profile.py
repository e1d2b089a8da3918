"""Profiling aggregates: summary statistics, missing values, frequent values,
value counts and approximate profiles. Every report is a single pass (or one
pass plus one quantile job) over the rows, whatever the number of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.functions.expr import col, is_missing, level_text, nan_to_null
from scorewright.functions.quantiles import approx_quantile_table, long_values, quantile_table

_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
_FLOATING = (T.DoubleType, T.FloatType)


def _dtype(dt: T.DataType) -> str:
    if isinstance(dt, T.LongType):
        return "bigint"
    if isinstance(dt, T.IntegerType):
        return "int"
    if isinstance(dt, _FLOATING):
        return "double"
    return dt.simpleString()


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _INTEGRAL + _FLOATING)]


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: dtype, n, mean, sample std, min, quartiles, max.
    NaN counts as null; infinities are values.

    Mean and deviation are taken on values shifted by the column minimum
    (subtracted in the column's own type), so large integer codes such as
    16-digit keys keep their precision; the shift comes from one cheap
    aggregate pass."""
    columns = list(columns or numeric_columns(df))
    spark = df.sparkSession
    fields = {f.name: f.dataType for f in df.schema.fields}

    def clean(c):
        return nan_to_null(col(c)) if isinstance(fields[c], _FLOATING) else col(c)

    mins = df.agg(*[F.min(clean(c)).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    shifted = []
    for i, c in enumerate(columns):
        m = mins[f"m{i}"]
        finite = m is not None and not (isinstance(m, float) and m in (float("inf"), float("-inf")))
        shift = m if finite else 0
        shifted.append(F.struct(F.lit(c).alias("column"), (clean(c) - F.lit(shift)).cast("double").alias("d"),
                                F.lit(shift).cast("double").alias("s")))
    long = df.select(F.inline(F.array(*shifted))).where(F.col("d").isNotNull())
    stats = long.groupBy("column").agg(
        F.count("d").alias("n"), (F.first("s") + F.avg("d")).alias("mean"), F.stddev_samp("d").alias("std"))
    ends = long_values(df, columns).groupBy("column").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    qs = quantile_table(df, columns, [0.25, 0.5, 0.75])
    types = spark.createDataFrame([(c, _dtype(fields[c])) for c in columns], "column string, dtype string")
    out = types.join(stats, "column", "left").join(ends, "column", "left").join(qs.drop("n"), "column", "left")
    return out.select(
        "column", "dtype", F.coalesce("n", F.lit(0)).alias("n"), "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"), "max")


def missing_report(df: DataFrame) -> DataFrame:
    """Null count and share of every column (NaN counts in floating columns),
    largest first; ``complete`` flags columns with no missing value."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_n"), *[
        F.count_if(is_missing(f.name, isinstance(f.dataType, _FLOATING))).alias(f"m{i}")
        for i, f in enumerate(fields)])
    recs = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f"m{i}").alias("n_null"))
                     for i, f in enumerate(fields)])
    out = counts.select("_n", F.inline(recs))
    out = out.select("column", "n_null",
                     F.bround(F.try_divide(F.col("n_null") * 100.0, F.col("_n")), 2).alias("pct_null"),
                     (F.col("n_null") == 0).alias("complete"))
    return out.orderBy(F.col("n_null").desc(), F.col("column").asc())


def column_profile(df: DataFrame, columns: Sequence[str], top: int = 5) -> DataFrame:
    """Per column: the ``top`` most frequent non-missing values (ties by value
    text), their counts, the missing percentage, and min / max / mean of
    numeric columns repeated on each row.

    The rank filter runs as a window group limit, so each task keeps only its
    local top values before the shuffle."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    numeric = {c for c in columns if isinstance(fields[c], _INTEGRAL + _FLOATING)}
    recs = F.array(*[F.struct(
        F.lit(c).alias("column"),
        F.when(~is_missing(c, isinstance(fields[c], _FLOATING)), level_text(c, isinstance(fields[c], _FLOATING))).alias("value"),
        (nan_to_null(col(c).cast("double")) if c in numeric else F.lit(None).cast("double")).alias("num"),
    ) for c in columns])
    long = df.select(F.inline(recs))
    per_col = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("value").isNull()).alias("_missing"),
        F.min("num").alias("min"), F.max("num").alias("max"), F.avg("num").alias("mean"))
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    out = ranked.join(per_col, "column")
    return out.select("column", F.col("rank").cast("int"), "value", "count",
                      (F.col("_missing") * 100.0 / F.col("_rows")).alias("pct_missing"), "min", "max", "mean")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Counts and shares of each combination of the columns; rows with a null
    in any of them are dropped."""
    kept = df.select(*[col(c) for c in columns]).dropna()
    counts = kept.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def approx_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact row and null counts and a HyperLogLog estimate of the
    distinct non-null values (NaN counts as null).

    Values are unpivoted to (column, text) so that one sketch per column is
    merged across tasks by a single small shuffle, however wide the table."""
    fields = df.schema.fields
    recs = F.array(*[F.struct(
        F.lit(f.name).alias("column"),
        (nan_to_null(col(f.name)) if isinstance(f.dataType, _FLOATING) else col(f.name)).cast("string").alias("v"))
        for f in fields])
    long = df.select(F.inline(recs))
    agg = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("v").isNull()).alias("n_null"),
        F.approx_count_distinct("v", rsd).alias("n_distinct_approx"))
    names = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(fields)], "i int, column string")
    return names.join(agg, "column").orderBy("i").select("column", "n_rows", "n_null", "n_distinct_approx")


def approx_fences(df: DataFrame, columns: Sequence[str], factor: float = 2.0, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and interquartile fences for very large columns."""
    spark = df.sparkSession
    qs = approx_quantile_table(df, columns, [0.25, 0.5, 0.75], accuracy=accuracy)
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    out = names.join(qs, "column", "left")
    q1, med, q3 = F.col("q")[0], F.col("q")[1], F.col("q")[2]
    return out.select(
        "column", F.coalesce("n", F.lit(0)).alias("n"), q1.alias("q1"), med.alias("median"), q3.alias("q3"),
        (q1 - factor * (q3 - q1)).alias("lower"), (q3 + factor * (q3 - q1)).alias("upper"))
