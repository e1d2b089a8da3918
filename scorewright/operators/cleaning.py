"""Cleaning, winsorising, rare-level merging and one-hot encoding.

Learned state (medians, fences, rare levels, dummy columns) is small and is
collected to the driver as literals, then applied as one projection: no join
back to the rows, no per-batch recomputation. Quantiles are exact (see
``functions.quantiles``).
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import presets as P
from scorewright.functions.expr import col, nan_to_null
from scorewright.functions.quantiles import exact_quantiles
from scorewright.operators.filters import eligible


def _num(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)


# ---------------------------------------------------------------- business cleaning

@dataclass
class CleaningState:
    """Medians of the business cleaning: ``before`` are taken on the raw
    values of the out-of-range rules, ``after`` once those rules are applied."""

    before: dict = field(default_factory=dict)
    after: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> CleaningState:
        return cls(**json.loads(text))


# Out-of-range rules: (column, predicate on the value, replacement). A
# replacement of None means "the column's median before replacement".
def _range_rules():
    lo, hi = P.AGE_RANGE
    return [
        ("Age_Tit", lambda c: (c < lo) | (c > hi), None),
        ("Ancien_Prof_Tit", lambda c: c > P.JOB_SENIORITY_MAX, P.SENIORITY_SENTINEL),
        ("ZCOM_SR_CL_MIMPOTS", lambda c: c > P.TAX_MAX, None),
        ("Mrev_Tit", lambda c: c > P.INCOME_MAX, None),
    ]


def _apply_range_rules(df: DataFrame, before: dict) -> DataFrame:
    for c, pred, repl in _range_rules():
        v = nan_to_null(col(c))
        value = F.lit(repl if repl is not None else before.get(c)).cast("double")
        df = df.withColumn(c, F.when(F.coalesce(pred(v), F.lit(False)), value).otherwise(v))
    return df


def fit_business_cleaning(df: DataFrame) -> CleaningState:
    """Two aggregate passes: medians before the range rules, then medians of
    the imputed columns after them."""
    before_cols = [c for c, _, r in _range_rules() if r is None]
    before = {c: q[0] for c, q in exact_quantiles(df, before_cols, [0.5]).items()}
    ranged = _apply_range_rules(df, before)
    after = {c: q[0] for c, q in exact_quantiles(ranged, P.MEDIAN_FILL, [0.5]).items()}
    return CleaningState(before=before, after=after)


def apply_business_cleaning(df: DataFrame, state: CleaningState) -> DataFrame:
    """Out-of-range values to medians, the seniority sentinel, median and
    constant imputation. Tax nulls stay null."""
    df = _apply_range_rules(df, state.before)
    fills = {c: F.coalesce(nan_to_null(col(c)), F.lit(state.after.get(c)).cast("double")) for c in P.MEDIAN_FILL}
    df = df.withColumns(fills)
    cats = {c: F.coalesce(col(c).cast("string"), F.lit(P.MISSING_LEVEL)) for c in P.CATEGORICAL if c in df.columns}
    return df.withColumns(cats)


# ---------------------------------------------------------------- fences and medians

def iqr_fences(q1, q3, factor: float = P.IQR_FACTOR):
    """Lower and upper fences; NULL when they are undefined (an infinite IQR
    minus infinity), which disables clipping."""
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    lo, hi = q1 - factor * iqr, q3 + factor * iqr
    return _num(lo), _num(hi)


def fence_table(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Per column: q1, median, q3, lower, upper (exact, non-null values)."""
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    out = {}
    for c in columns:
        q1, med, q3 = (qs.get(c) or [None] * 3)
        lo, hi = iqr_fences(q1, q3)
        out[c] = dict(q1=_num(q1), median=_num(med), q3=_num(q3), lower=lo, upper=hi)
    return out


def outside(c, lo, hi):
    """Strictly outside the fences (NULL fences never match)."""
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    return F.coalesce(cond, F.lit(False))


def winsorize(df: DataFrame, fences: dict[str, dict]) -> DataFrame:
    """Clamp to the fences; nulls stay null."""
    exprs = {}
    for c, f in fences.items():
        if c not in df.columns:
            continue
        v = nan_to_null(col(c).cast("double"))
        e = F.when(v.isNull(), v)
        if f["lower"] is not None:
            e = e.when(v < F.lit(f["lower"]), F.lit(f["lower"]))
        if f["upper"] is not None:
            e = e.when(v > F.lit(f["upper"]), F.lit(f["upper"]))
        exprs[c] = e.otherwise(v)
    return df.withColumns(exprs)


def outliers_to_median(df: DataFrame, fences: dict[str, dict]) -> DataFrame:
    """Values strictly outside the fences become the column's median."""
    exprs = {}
    for c, f in fences.items():
        v = nan_to_null(col(c).cast("double"))
        exprs[c] = F.when(outside(v, f["lower"], f["upper"]), F.lit(f["median"]).cast("double")).otherwise(v)
    return df.withColumns(exprs)


# ---------------------------------------------------------------- rare levels and dummies

def level_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, level, n, share) with NULL read as ``Missing``; one shuffle for
    all columns (partial aggregation keeps it to levels per task)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"),
                               F.coalesce(col(c).cast("string"), F.lit(P.MISSING_LEVEL)).alias("level"))
                      for c in columns])
    long = df.select(F.inline(pairs))
    counts = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("column")))


def dummy_name(column: str, level: str) -> str:
    return f"{column}_{level}"


@dataclass
class PreprocessorState:
    """Everything the encoder learns: business-cleaning medians, fences and
    medians of the numeric columns, rare and kept levels, dummy columns."""

    cleaning: dict
    numeric: dict
    levels: dict          # column -> list of (level, share, rare)
    kept: dict            # column -> kept levels (others included), code-point order
    rare_threshold: float = P.RARE_THRESHOLD

    def dummies(self) -> list[tuple[str, str, str]]:
        """(column, level, dummy name) for every kept level but the first."""
        out = []
        for c, levels in self.kept.items():
            for lv in levels[1:]:
                out.append((c, lv, dummy_name(c, lv)))
        return out

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> PreprocessorState:
        return cls(**json.loads(text))

    def rows(self, spark: SparkSession) -> DataFrame:
        """The state as a table: one row per numeric column, one per level."""
        recs = []
        for c, f in self.numeric.items():
            recs.append((c, None, f["q1"], f["median"], f["q3"], f["lower"], f["upper"], None, None, None))
        for c, levels in self.levels.items():
            kept = self.kept[c]
            first = kept[0] if kept else None
            for lv, share, rare in levels:
                d = None if (rare or lv == first) else dummy_name(c, lv)
                recs.append((c, lv, None, None, None, None, None, float(share), bool(rare), d))
            if P.OTHERS_LEVEL in kept and P.OTHERS_LEVEL not in [lv for lv, _, _ in levels]:
                share = sum(s for _, s, r in levels if r)
                d = None if first == P.OTHERS_LEVEL else dummy_name(c, P.OTHERS_LEVEL)
                recs.append((c, P.OTHERS_LEVEL, None, None, None, None, None, float(share), False, d))
        schema = ("column string, level string, q1 double, median double, q3 double, lower double, "
                  "upper double, share double, rare boolean, dummy string")
        return spark.createDataFrame(recs, schema)


class Preprocessor:
    """Learn cleaning medians on all rows, then fences, medians, rare levels and
    dummies on the eligible rows of ``df`` (the modelling window)."""

    def __init__(self, numeric=tuple(P.MODEL_NUMERIC), categorical=tuple(P.CATEGORICAL),
                 rare_threshold: float = P.RARE_THRESHOLD):
        self.numeric = list(numeric)
        self.categorical = list(categorical)
        self.rare_threshold = rare_threshold

    def fit(self, df: DataFrame, cleaning: CleaningState | None = None) -> PreprocessorModel:
        cleaning = cleaning or fit_business_cleaning(df)
        rows = apply_business_cleaning(df, cleaning).where(eligible(df))
        rows = rows.select(*[col(c) for c in self.numeric + self.categorical]).persist()
        try:
            numeric = fence_table(rows, self.numeric)
            shares = level_shares(rows, self.categorical).collect()
        finally:
            rows.unpersist()
        levels, kept = {}, {}
        for c in self.categorical:
            mine = sorted([(r["level"], r["share"]) for r in shares if r["column"] == c])
            lv = [(name, share, share < self.rare_threshold) for name, share in mine]
            levels[c] = lv
            keep = {name for name, _, rare in lv if not rare}
            if any(rare for _, _, rare in lv):
                keep.add(P.OTHERS_LEVEL)
            kept[c] = sorted(keep)
        state = PreprocessorState(cleaning=asdict(cleaning), numeric=numeric, levels=levels, kept=kept,
                                  rare_threshold=self.rare_threshold)
        return PreprocessorModel(state)


class PreprocessorModel:
    """Apply stored state: cleaning with frozen medians, eligibility (rows drop
    unless ``flag_only``), winsorising, stored rare sets, one-hot dummies.

    An unseen level encodes as all zeros; an absent categorical column reads
    as ``Missing``.
    """

    def __init__(self, state: PreprocessorState):
        self.state = state

    def encode(self, df: DataFrame) -> DataFrame:
        s = self.state
        for c in s.kept:
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast("string"))
        df = apply_business_cleaning(df, CleaningState(**s.cleaning))
        df = winsorize(df, s.numeric)
        merged = {}
        for c, levels in s.levels.items():
            rare = [lv for lv, _, r in levels if r]
            v = F.coalesce(col(c).cast("string"), F.lit(P.MISSING_LEVEL))
            merged[c] = F.when(v.isin(rare), F.lit(P.OTHERS_LEVEL)).otherwise(v) if rare else v
        df = df.withColumns(merged)
        dummies = {name: col(c).eqNullSafe(lv).cast("double") for c, lv, name in s.dummies()}
        return df.withColumns(dummies)

    def transform(self, df: DataFrame, flag_only: bool = False) -> DataFrame:
        ok = eligible(df)
        if flag_only:
            return self.encode(df.withColumn("eligible", ok))
        return self.encode(df.where(ok))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.state.to_json(),)], "state string").coalesce(1) \
            .write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PreprocessorModel:
        text = spark.read.json(path).first()["state"]
        return cls(PreprocessorState.from_json(text))
