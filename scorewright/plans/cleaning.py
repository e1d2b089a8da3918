"""Jobs of the cleaning stage: cleaned applications, eligibility, model and
monitoring windows, preprocessing state and its reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import presets as P
from scorewright.functions.expr import col, may_fall_in_months, nan_to_null
from scorewright.operators import cleaning as C
from scorewright.operators.filters import ELIGIBILITY_RULES, checked_write, eligible, rule_predicates, window_split
from scorewright.plans.common import data_key, engineered, output_path
from scorewright.sources.tables import write_table

_STATE: dict[tuple, object] = {}


def _memo(spark: SparkSession, data_dir: str, name: str, make):
    """Fitted state is model-sized; keep it once per session and data folder."""
    k = (spark.sparkContext.applicationId, data_key(data_dir), name)
    if k not in _STATE:
        _STATE[k] = make()
    return _STATE[k]


def modelling_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application with the engineered columns that cleaning, preprocessing and models learn from.

    Written once per session: each of them passes over these columns several times, and deriving
    them costs far more than reading them."""
    def write() -> str:
        path = output_path(spark, data_dir, f"modelling_columns-{uuid.uuid4().hex}")
        write_table(engineered(spark, data_dir).select(*P.KEY, P.APPLICATION_DATE, "BP", *P.MODEL_DATES, *P.MODEL_NUMERIC, *P.CATEGORICAL), path)
        return path

    return spark.read.parquet(_memo(spark, data_dir, "modelling_columns", write))


def cleaning_state(spark: SparkSession, data_dir: str) -> C.CleaningState:
    return _memo(spark, data_dir, "cleaning", lambda: C.fit_business_cleaning(modelling_columns(spark, data_dir)))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every engineered application row after business cleaning (lazy)."""
    return C.apply_business_cleaning(engineered(spark, data_dir), cleaning_state(spark, data_dir))


def windows() -> list[tuple[str, object, object]]:
    return [("model", *P.MODEL_WINDOW), ("monitoring", *P.MONITORING_WINDOW)]


def model_rows(spark: SparkSession, data_dir: str, window: str = "model") -> DataFrame:
    """Eligible cleaned rows of one window (bounds inclusive on Gen_Demande)."""
    return _in_window(cleaned(spark, data_dir), window)


def _in_window(df: DataFrame, window: str) -> DataFrame:
    lo, hi = dict((n, (s, e)) for n, s, e in windows())[window]
    df = df.where(may_fall_in_months(P.APPLICATION_DATE, lo, hi))
    return df.where(eligible(df) & col("Gen_Demande").between(F.lit(lo), F.lit(hi)))


def modelling_rows(spark: SparkSession, data_dir: str, window: str = "model") -> DataFrame:
    """The rows of :func:`model_rows` with the modelling columns only."""
    return _in_window(C.apply_business_cleaning(modelling_columns(spark, data_dir), cleaning_state(spark, data_dir)), window)


def preprocessor(spark: SparkSession, data_dir: str) -> C.PreprocessorModel:
    return _memo(spark, data_dir, "preprocessor", lambda: C.Preprocessor().fit(
        modelling_rows(spark, data_dir), cleaning=cleaning_state(spark, data_dir)))


def encoded(spark: SparkSession, data_dir: str, window: str = "model") -> DataFrame:
    """Encoded rows of a window: stored preprocessing applied to its eligible
    rows; key, label, dates, numeric modelling columns and dummies only."""
    return spark.read.parquet(_memo(spark, data_dir, f"encoded_{window}", lambda: _write_encoded(
        spark, data_dir, window)))


def _write_encoded(spark: SparkSession, data_dir: str, window: str) -> str:
    """Write the encoded window once per session to the shared folder: the
    model jobs read it many times, and the written table cuts a long lineage
    (features, cleaning, encoding) that would otherwise be re-planned and
    recomputed by every fit and scoring pass."""
    pre = preprocessor(spark, data_dir)
    rows = modelling_rows(spark, data_dir, window).select(
        *P.KEY, "BP", *P.MODEL_DATES, *P.MODEL_NUMERIC, *P.CATEGORICAL)
    out = pre.transform(rows).select(*P.KEY, "BP", *P.MODEL_DATES, *P.MODEL_NUMERIC,
                                     *[col(d) for _, _, d in pre.state.dummies()])
    path = output_path(spark, data_dir, f"encoded_{window}")
    write_table(out, path)
    return path


# ---------------------------------------------------------------- registered jobs

def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business cleaning of every engineered row; writes the whole cleaned
    table and returns the cleaned columns with the key."""
    path = output_path(spark, data_dir, "cleaned")
    write_table(cleaned(spark, data_dir), path)
    return spark.read.parquet(path).select(
        *P.KEY, "Age_Tit", "Ancien_Prof_Tit", "ZCOM_SR_CL_MIMPOTS", "Mrev_Tit", "Ancien_Banc_Tit",
        "Ratio_Ress_RAV", "MCLFCHAB1", "MCLFCSITFAM", "CSP_Tit")


def build_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible cleaned rows split into the model and monitoring windows; writes
    one table per window and returns (window, key, Gen_Demande, BP)."""
    df = cleaned(spark, data_dir)
    tagged = window_split(df.where(eligible(df)), "Gen_Demande", windows())
    path = output_path(spark, data_dir, "model_tables")
    write_table(tagged, path, partition_by=["window"])
    out = spark.read.parquet(path)
    return out.select("window", *P.KEY, "Gen_Demande", "BP")


def check_model_table(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Write the model-window rows with all their columns, and check on the way that no modelling column misses a
    value and that the overdraft can serve as row weight. One row per rule and column; ``strict`` raises an error."""
    columns = [*P.MODEL_NUMERIC, "Gen_Active", *P.CATEGORICAL, "BP", "Gen_Demande"]
    path = output_path(spark, data_dir, f"checked_model_table-{uuid.uuid4().hex}")
    return checked_write(model_rows(spark, data_dir), path, [*(("not_null", c) for c in columns), ("positive_weight", "Mdecouvert")], strict)


def exclusion_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and removed by each eligibility rule, applied in order; one
    aggregate pass counts every cumulative rule at once."""
    df = engineered(spark, data_dir)
    preds = rule_predicates(df)
    aggs = [F.count(F.lit(1)).alias("n0")]
    cum = F.lit(True)
    for i, (_, p) in enumerate(preds, start=1):
        cum = cum & p
        aggs.append(F.count_if(cum).alias(f"n{i}"))
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i).alias("rule_order"), F.lit(name).alias("rule"),
                 F.col(f"n{i - 1}").alias("rows_before"), F.col(f"n{i}").alias("rows_after"))
        for i, (name, _) in enumerate(preds, start=1)
    ])
    out = counts.select(F.inline(rows))
    return out.withColumn("removed", F.col("rows_before") - F.col("rows_after"))


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and store the preprocessing state on the model window; returns it
    as a table (one row per numeric column and per categorical level)."""
    model = preprocessor(spark, data_dir)
    model.save(spark, output_path(spark, data_dir, "preprocessor"))
    return model.state.rows(spark)


def apply_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded model window: key, label, dates, numeric columns and dummies."""
    state = preprocessor(spark, data_dir).state
    dummies = [name for _, _, name in state.dummies()]
    return encoded(spark, data_dir).select(
        *P.KEY, "BP", *P.MODEL_DATES, *[col(c) for c in P.MODEL_NUMERIC], *[col(d) for d in dummies])


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences and outlier counts of the numeric modelling columns,
    plus the number of rows with any outlier."""
    rows = model_rows(spark, data_dir)
    fences = C.fence_table(rows, P.MODEL_NUMERIC)
    aggs = [F.count(F.lit(1)).alias("_n")]
    any_out = F.lit(False)
    for i, c in enumerate(P.MODEL_NUMERIC):
        f = fences[c]
        o = C.outside(nan_to_null(col(c).cast("double")), f["lower"], f["upper"])
        aggs.append(F.count_if(o).alias(f"o{i}"))
        any_out = any_out | o
    aggs.append(F.count_if(any_out).alias("o_any"))
    counts = rows.agg(*aggs)
    recs = []
    for i, c in enumerate(P.MODEL_NUMERIC):
        f = fences[c]
        iqr = None if f["q1"] is None or f["q3"] is None else f["q3"] - f["q1"]
        recs.append(F.struct(F.lit(c).alias("column"), F.lit(f["q1"]).cast("double").alias("q1"),
                             F.lit(f["q3"]).cast("double").alias("q3"), F.lit(iqr).cast("double").alias("iqr"),
                             F.lit(f["lower"]).cast("double").alias("lower"),
                             F.lit(f["upper"]).cast("double").alias("upper"),
                             F.col(f"o{i}").alias("n_outliers")))
    null_d = F.lit(None).cast("double")
    recs.append(F.struct(F.lit("__any__").alias("column"), null_d.alias("q1"), null_d.alias("q3"),
                         null_d.alias("iqr"), null_d.alias("lower"), null_d.alias("upper"),
                         F.col("o_any").alias("n_outliers")))
    out = counts.select("_n", F.inline(F.array(*recs)))
    return out.select("column", "q1", "q3", "iqr", "lower", "upper", "n_outliers",
                      (F.lit(100.0) * F.col("n_outliers") / F.col("_n")).alias("pct_outliers"))


def outliers_to_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-window rows with values outside the fences replaced by medians."""
    rows = model_rows(spark, data_dir)
    fences = C.fence_table(rows, P.MODEL_NUMERIC)
    return C.outliers_to_median(rows, fences).select(*P.KEY, *[col(c) for c in P.MODEL_NUMERIC])


def rare_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct levels before and after merging rare ones, and which merged."""
    shares = C.level_shares(model_rows(spark, data_dir), P.CATEGORICAL)
    rare = F.col("share") < P.RARE_THRESHOLD
    out = shares.groupBy("column").agg(
        F.count(F.lit(1)).alias("levels_before"),
        F.count_if(~rare & (F.col("level") != P.OTHERS_LEVEL)).alias("_kept"),
        F.max(F.when(F.col("level") == P.OTHERS_LEVEL, 1).otherwise(0)).alias("_has_others"),
        F.sort_array(F.collect_list(F.when(rare, F.col("level")))).alias("merged"),
    )
    has_others = (F.size("merged") > 0) | (F.col("_has_others") == 1)
    return out.select(
        "column", "levels_before",
        (F.col("_kept") + F.when(has_others, 1).otherwise(0)).cast("bigint").alias("levels_after"),
        "merged")
