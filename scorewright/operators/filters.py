"""Row filters and data checks: eligibility rules, period windows, label and
weight checks, duplicate keys."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from scorewright import presets as P
from scorewright.functions.expr import col, nan_to_null, text_date, text_in_years

# Eligibility rules in order: (name, column, predicate). Nulls pass the two
# "is not" rules and fail the two others.
ELIGIBILITY_RULES = [
    ("flag_finance", "Flag_Finance", lambda c: c == 1),
    ("fraud", "Fraudeur", lambda c: ~c.eqNullSafe(1)),
    ("active", "Flag_Actif", lambda c: ~c.eqNullSafe(0)),
    ("horizon", "Horizon_Activ", lambda c: c <= 4),
]


def rule_predicates(df: DataFrame | None = None) -> list[tuple[str, Column]]:
    """The eligibility predicates (NULL-safe booleans); a rule whose column is
    absent from ``df`` is skipped."""
    out = []
    for name, c, pred in ELIGIBILITY_RULES:
        if df is not None and c not in df.columns:
            continue
        out.append((name, F.coalesce(pred(col(c)), F.lit(False))))
    return out


def eligible(df: DataFrame | None = None) -> Column:
    """True when a row passes every eligibility rule."""
    cond = F.lit(True)
    for _, p in rule_predicates(df):
        cond = cond & p
    return cond


def eligibility_filter(df: DataFrame) -> DataFrame:
    """Keep financed, non-fraudulent, active applications activated within 4 months."""
    return df.where(eligible(df))


def as_date(value: str | dt.date | None, fmt: str = "%Y-%m-%d") -> dt.date | None:
    """Parse a bound; a bound that does not parse is an error, not an empty result."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.datetime.strptime(value, fmt).date()


def period_filter(df: DataFrame, date_col: str | None, start=None, end=None, fmt: str | None = None) -> DataFrame:
    """Keep rows whose date lies within the optional inclusive bounds.

    The column holds dates, or texts in the format ``fmt`` of DD, MM and YYYY (see
    ``functions.expr.text_date``). No date column means no filter; an unknown column is an
    error. Rows whose date is NULL or unreadable drop out once a bound is set.
    """
    if date_col is None:
        return df
    if date_col not in df.columns:
        raise ValueError(f"unknown date column {date_col!r}")
    start, end = as_date(start), as_date(end)
    date = col(date_col) if fmt is None else text_date(date_col, fmt)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (date >= F.lit(start))
    if end is not None:
        cond = cond & (date <= F.lit(end))
    if fmt and start and end:
        cond = text_in_years(date_col, fmt, start.year, end.year) & cond
    return df.where(cond)


def window_split(df: DataFrame, date_col: str, windows: Sequence[tuple[str, object, object]]) -> DataFrame:
    """Tag each row with every named window holding its date (windows may
    overlap, so a row can appear once per window); column ``window``."""
    tags = [F.when(col(date_col).between(F.lit(as_date(s)), F.lit(as_date(e))), F.lit(name))
            for name, s, e in windows]
    return df.withColumn("window", F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())))


def target_domain_report(df: DataFrame, column: str) -> DataFrame:
    """One row: n_rows, n_null, n_binary, n_unit and ``valid``.

    Valid when every value is null, 0 or 1, or when no value is null and all
    lie in [0, 1]. NaN counts as null.
    """
    is_fp = isinstance(df.schema[column].dataType, (DoubleType, FloatType))
    v = nan_to_null(col(column).cast("double")) if is_fp else col(column).cast("double")
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull()).alias("n_null"),
        F.count_if(v.isin(0.0, 1.0)).alias("n_binary"),
        F.count_if(v.between(0.0, 1.0)).alias("n_unit"),
    )
    valid = ((F.col("n_null") + F.col("n_binary")) == F.col("n_rows")) | (
        (F.col("n_null") == 0) & (F.col("n_unit") == F.col("n_rows")))
    return agg.select(F.lit(column).alias("column"), "n_rows", "n_null", "n_binary", "n_unit",
                      valid.alias("valid"))


def check_target_classes(df: DataFrame, target: str) -> None:
    """Raise unless ``target`` exists and holds at least two distinct non-null values."""
    if target not in df.columns:
        raise ValueError(f"target column {target!r} is missing")
    n = df.agg(F.count_distinct(col(target))).first()[0]
    if n < 2:
        raise ValueError(f"target column {target!r} holds {n} class(es); two are needed")


#: Rules of a checked write: when a value of the column breaks the rule.
RULES = {
    "not_null": lambda c, is_fp: c.isNull() | (F.isnan(c) if is_fp else F.lit(False)),
    "positive_weight": lambda c, is_fp: ~F.coalesce((nan_to_null(c.cast("double")) if is_fp else c) > 0, F.lit(False)),
}


class BrokenRules(ValueError):
    """A table broke the rules it was checked for; the message names each of them."""


def checked_write(df: DataFrame, path: str, rules: Sequence[tuple[str, str]], strict: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and count on the way how many rows break each (rule, column).

    One row per rule and column: ``n_rows``, ``n_broken`` and ``valid``. A missing value is NULL or NaN; a weight must
    be above zero. The table is written whole. If ``strict``, :class:`BrokenRules` is raised after the write.
    """
    missing = sorted({c for _, c in rules} - set(df.columns))
    if missing:
        raise ValueError(f"missing columns: {missing}")
    fp = {f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))}
    counts = [F.count_if(RULES[rule](col(c), c in fp)).alias(f"b{i}") for i, (rule, c) in enumerate(rules)]
    # An observation stays with its session, and forests fitted there later could no longer be sent to tasks. So it gets its own.
    spark, view, seen = df.sparkSession, f"checked_{uuid.uuid4().hex}", Observation("checked write")
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    df.createGlobalTempView(view)
    try:
        own.table(f"global_temp.{view}").observe(seen, F.count(F.lit(1)).alias("n"), *counts).write.parquet(path)
    finally:
        spark.catalog.dropGlobalTempView(view)
    found = seen.get
    rows = [(rule, c, found["n"], found[f"b{i}"], found[f"b{i}"] == 0) for i, (rule, c) in enumerate(rules)]
    broken = [f"{rule} of {c} ({n} rows)" for rule, c, _, n, valid in rows if not valid]
    if strict and broken:
        raise BrokenRules(f"{len(broken)} rules are broken: {', '.join(broken)}")
    return spark.createDataFrame(rows, "rule string, column string, n_rows bigint, n_broken bigint, valid boolean")


def duplicate_keys(df: DataFrame, key: Sequence[str] = tuple(P.KEY)) -> DataFrame:
    """Keys held by two or more rows, with the number of rows and of distinct
    whole rows among them. Null key parts compare equal; so do NaN values."""
    key = list(key)
    per_row = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy(*key)
            .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .where(F.col("n_rows") > 1))
