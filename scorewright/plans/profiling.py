"""Profiling jobs over the raw and engineered applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import presets as P
from scorewright.operators import profile
from scorewright.operators.filters import duplicate_keys, target_domain_report
from scorewright.plans.common import applications, engineered
from scorewright.sources.tables import read_table

PROFILED = ["TDPRCPOSA", "MCLFCHAB1", "MCLFCSITFAM", "MCLFBENF", "ZCOM_SE_NSOC", "MCLICCSP__1",
            "MCLIMRESS__1", "ZCOM_SR_CL_MIMPOTS"]


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric column of the raw applications."""
    return profile.describe(applications(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every raw column, largest first."""
    return profile.missing_report(applications(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent values and missing share of chosen raw columns."""
    return profile.column_profile(applications(spark, data_dir), PROFILED)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of each (company code, final decision) pair."""
    return profile.value_counts(engineered(spark, data_dir), ["ZCOM_SE_NSOC", "Decision_Finale"])


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application keys held by several rows: row count and distinct rows."""
    return duplicate_keys(applications(spark, data_dir), P.KEY)


def target_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain check of the good-payer label and of the logged scores."""
    bp = target_domain_report(engineered(spark, data_dir), "BP")
    score = target_domain_report(read_table(spark, data_dir, "score_log"), "score")
    return bp.unionByName(score)


def approx_quantile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and fences of the numeric model features."""
    return profile.approx_fences(engineered(spark, data_dir), P.NUMERIC_FEATURES)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row and null counts with approximate distinct counts per raw column."""
    return profile.approx_profile(applications(spark, data_dir))


def value_counts_of(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Value counts of any engineered columns."""
    return profile.value_counts(engineered(spark, data_dir), columns).orderBy(F.col("n").desc())
