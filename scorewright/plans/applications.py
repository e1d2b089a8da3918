"""Jobs over raw applications: engineered features and their per-topic views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import presets as P
from scorewright.functions.expr import col, month_from_yyyymmdd, text_date
from scorewright.operators import features
from scorewright.operators.filters import period_filter
from scorewright.plans.common import engineered, output_path
from scorewright.session import materialize
from scorewright.sources.tables import APPLICATIONS, read_csv, read_table, table_path, write_table


def import_applications_csv(spark: SparkSession, csv_path: str, data_dir: str) -> DataFrame:
    """Import exported CSV files of applications as the typed applications table of ``data_dir``;
    returns the written table. Fails if that table exists, or if the header lacks a column."""
    read_csv(spark, csv_path, APPLICATIONS).write.parquet(table_path(data_dir, "applications"))
    return read_table(spark, data_dir, "applications")


def latest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one row per application key, the one with the longest repayment history, and write
    these rows as an applications table.

    Returns key, ``NB_MOIS_OBS``, ``n_rows`` (rows that hold the key) and ``conflict`` (differing rows
    tie for the longest history; the largest of them, column by column, is kept). Null key parts
    equal each other. A key's rows are reduced before the shuffle, so one key may hold many."""
    df = read_table(spark, data_dir, "applications")
    row = F.struct(*[col(c) for c in df.columns])
    months = F.coalesce(col("NB_MOIS_OBS").cast("long"), F.lit(-2**40))  # null counts as smallest
    # The largest and the smallest of the rows with the longest history: any difference is a conflict.
    found = materialize(df.groupBy(*P.KEY).agg(
        F.max(F.struct(months.alias("months"), row.alias("row")))["row"].alias("current"),
        F.min(F.struct((-months).alias("months"), row.alias("row")))["row"].alias("other"), F.count(F.lit(1)).alias("n_rows")))
    write_table(found.select("current.*"), table_path(output_path(spark, data_dir, "latest_extracts"), "applications"))
    return found.select(*P.KEY, "current.NB_MOIS_OBS", "n_rows", (~F.col("current").eqNullSafe(F.col("other"))).alias("conflict"))


def applications_in_period(spark: SparkSession, data_dir: str, date_column: str = "DATRANS", fmt: str = "DD/MM/YYYY",
                           start: str | dt.date | None = dt.date(2015, 1, 1), end: str | dt.date | None = dt.date(2016, 12, 31)) -> DataFrame:
    """Raw applications whose date, held as text, lies in a period; by default those that went to litigation in 2015 or 2016.

    Returns the key, the date column as stored and ``date_value``. Without a bound every row stays, readable or not."""
    rows = period_filter(read_table(spark, data_dir, "applications"), date_column, start, end, fmt)
    return rows.select(*P.KEY, col(date_column), text_date(date_column, fmt).alias("date_value"))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive every engineered column of the raw applications and write the
    engineered table (Parquet, partitioned by application month so that
    period filters prune files); returns the written table.

    A writer sorts its rows by month. The raw rows are therefore dealt out by month first, in parts
    of even size, so that no task sorts more than one part, and a month has few files."""
    path = output_path(spark, data_dir, "engineered")
    raw = read_table(spark, data_dir, "applications").withColumn("Gen_Demande", month_from_yyyymmdd(P.APPLICATION_DATE))
    write_table(features.engineer_features(raw.hint("rebalance", "Gen_Demande")), path, partition_by=["Gen_Demande"])
    return spark.read.parquet(path)


def application_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort months, activation horizon, decision, fraud, activity and
    litigation flags, and the good-payer label of every application row."""
    return engineered(spark, data_dir).select(
        *P.KEY, "Gen_Demande", "Gen_Active", "Horizon_Activ", "Decision_Finale", "Flag_Finance",
        "Fraudeur", "Flag_Actif", "Flag_CTX", "BP")


def application_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active incomes, resources, charges, RAV, ratios and amounts in units."""
    return engineered(spark, data_dir).select(
        *P.KEY, "Mrev_Tit", "Mrev_Cj", "Ressource", "Charge", "RAV", "Ratio_Ress_RAV", "Tx_Edt",
        "RAV_Rev", "DMA", "Mdecouvert")


def occupation_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation class of holder and partner."""
    return engineered(spark, data_dir).select(*P.KEY, "CSP_Tit", "CSP_Cj")


def application_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages, seniorities, years at address and number of children."""
    return engineered(spark, data_dir).select(
        *P.KEY, "Age_Tit", "Age_Cj", "Ancien_Prof_Tit", "Ancien_Prof_Cj", "Ancbanc_Tit",
        "Ancien_Banc_Tit", "Ancien_Banc_Cj", "Ancien_Habit", "Nb_Enf")
