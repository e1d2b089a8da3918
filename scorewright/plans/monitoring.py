"""Monitoring jobs over the logged scores: discrimination, ROC, cut-off
quality, stability, leaderboard and the monthly report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright import presets as P
from scorewright.functions.bins import bin_of_array
from scorewright.functions.expr import col, nan_to_null
from scorewright.functions.quantiles import quantile_table
from scorewright.operators import evaluation as E
from scorewright.plans.common import engineered
from scorewright.session import materialize
from scorewright.sources.tables import read_table

EARLY = (dt.datetime(2016, 1, 1), dt.datetime(2016, 4, 1))
LATE = (dt.datetime(2016, 10, 1), dt.datetime(2017, 1, 1))
BASELINE_VERSION = "1.0.0"
PSI_VERSION = "1.2.0"
CHAMPION = ("1.2.0", "online")  # model version and channel
CHALLENGER = ("1.10.0", "shadow")
SCORE_BANDS = 10


def observed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per scored application (contract, number): good = 0 when any
    matching application row is a bad payer, else 1."""
    return engineered(spark, data_dir).groupBy("TDPRNCONT", "TDPRNDT").agg(F.min("BP").alias("good"))


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged scores with a non-null score joined to their observed label;
    scores of unknown applications drop out."""
    log = read_table(spark, data_dir, "score_log").where(col("score").isNotNull())
    return log.join(observed_labels(spark, data_dir), ["TDPRNCONT", "TDPRNDT"])


def auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC and Gini of each model version's logged scores."""
    t = E.auc_table(labelled_scores(spark, data_dir), "score", "good", by=["model_version"])
    return t.select("model_version", F.col("n_pos").alias("n_good"), F.col("n_neg").alias("n_bad"), "auc", "gini")


def approx_auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram AUC and Gini of each model version (no ranking of rows)."""
    t = E.approx_auc_table(labelled_scores(spark, data_dir), "score", "good", by=["model_version"])
    return t.select("model_version", F.col("n_pos").alias("n_good"), F.col("n_neg").alias("n_bad"), "auc", "gini")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each model version at every distinct score."""
    return E.roc_curve(labelled_scores(spark, data_dir), "score", "good", by=["model_version"])


def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix and decision quality at the evaluation and serving cut-offs."""
    return E.threshold_report(labelled_scores(spark, data_dir), "score", "good",
                              [P.EVAL_THRESHOLD, P.SERVING_THRESHOLD], by=["model_version"])


def _between(c, span):
    return (col(c) >= F.lit(span[0])) & (col(c) < F.lit(span[1]))


def _early_late(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    return log.where(_between("scored_at", EARLY)), log.where(_between("scored_at", LATE))


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of the online scores of one version, early against late 2016."""
    log = read_table(spark, data_dir, "score_log").where(
        (col("model_version") == PSI_VERSION) & (col("channel") == "online") & col("score").isNotNull())
    early, late = _early_late(log)
    return E.psi_table(early, late, "score").select("n_expected", "n_actual", "n_bins", "psi")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions by Gini, gain over the baseline version and score stability."""
    g = auc_gini(spark, data_dir).where(col("gini").isNotNull()).select("model_version", "gini")
    log = read_table(spark, data_dir, "score_log").where(
        col("channel").isin("online", "shadow") & col("score").isNotNull())
    early, late = _early_late(log)
    psi = E.psi_table(early, late, "score", by=["model_version"]).select("model_version", "psi")
    # The baseline's Gini is one number: read it once and apply it as a literal.
    base_row = g.where(col("model_version") == BASELINE_VERSION).select("gini").first()
    base = F.lit(base_row["gini"] if base_row else None).cast("double")
    out = g.join(psi, "model_version", "left")
    gain = F.when(base.isNotNull() & (base != 0), 100.0 * (F.col("gini") - base) / F.abs(base))
    return out.select("model_version", "gini", gain.alias("gain_pct"), "psi").orderBy(
        F.col("gini").desc(), F.col("model_version"))


def monthly_monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version and month of production scoring: volume, mean score,
    approval share, labelled AUC and PSI against the version's first month."""
    log = read_table(spark, data_dir, "score_log").where(col("channel").isin("online", "shadow"))
    log = log.withColumn("month", F.trunc("scored_at", "month").cast("date"))
    scored = col("score").isNotNull()
    basic = log.groupBy("model_version", "month").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(scored).alias("n_scored"), F.avg("score").alias("mean_score"),
        F.try_divide(F.count_if(scored & (col("score") >= col("threshold"))).cast("double"),
                     F.count_if(scored).cast("double")).alias("approval_share"))
    labelled = log.where(scored).join(observed_labels(spark, data_dir), ["TDPRNCONT", "TDPRNDT"])
    auc = E.auc_table(labelled, "score", "good", by=["model_version", "month"]).select(
        "model_version", "month", (F.col("n_pos") + F.col("n_neg")).alias("n_labelled"), "auc")
    first = log.where(scored).groupBy("model_version").agg(F.min("month").alias("first_month"))
    with_first = log.where(scored).join(F.broadcast(first), "model_version")
    expected = with_first.where(col("month") == col("first_month"))
    psi = E.psi_table(expected, log.where(scored), "score", by=["model_version", "month"],
                      expected_by=["model_version"]).select("model_version", "month", "psi")
    out = basic.join(auc, ["model_version", "month"], "left").join(psi, ["model_version", "month"], "left")
    return out.select("model_version", "month", "n", "n_scored", "mean_score", "approval_share",
                      F.coalesce("n_labelled", F.lit(0)).cast("bigint").alias("n_labelled"), "auc", "psi")


def financed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Financed applications, one row per (contract, number); ``bad`` is 1 if any of its rows is a bad payer, else 0."""
    financed = engineered(spark, data_dir).where(col("Flag_Finance") == 1)
    return financed.groupBy("TDPRNCONT", "TDPRNDT").agg(F.max(F.when(col("BP") == 0, 1).otherwise(0)).alias("bad"))


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions of the production model and its shadow challenger on the applications that both
    scored, with the repayment of the loans behind each of the four combinations.

    A model's latest score of an application counts. Loans are counted once per application."""
    log = read_table(spark, data_dir, "score_log").where(nan_to_null("score").isNotNull())

    def decision(model):
        chosen = (col("model_version") == model[0]) & (col("channel") == model[1])
        return F.max_by(col("score") >= col("threshold"), F.when(chosen, F.struct("scored_at", "score_id")))

    both = log.groupBy("TDPRNCONT", "TDPRNDT").agg(decision(CHAMPION).alias("champion_approves"),
                                                   decision(CHALLENGER).alias("challenger_approves")).dropna()
    counts = (both.join(financed_loans(spark, data_dir), ["TDPRNCONT", "TDPRNDT"], "left")
              .groupBy("champion_approves", "challenger_approves")
              .agg(F.count(F.lit(1)).alias("n"), F.count("bad").alias("n_financed"), F.sum("bad").alias("n_bad")))
    answers = [(a, b) for a in (True, False) for b in (True, False)]
    grid = spark.createDataFrame(answers, "champion_approves boolean, challenger_approves boolean")
    return grid.join(counts, grid.columns, "left").fillna(0).withColumn("bad_rate", F.try_divide("n_bad", "n_financed"))


def choose_cutoff(spark: SparkSession, data_dir: str, risk_limit: float = P.RISK_LIMIT) -> DataFrame:
    """Decision threshold of each model version: the lowest that keeps bad payers among approved loans within the limit."""
    log = read_table(spark, data_dir, "score_log").where(nan_to_null("score").isNotNull())
    rows = log.join(financed_loans(spark, data_dir), ["TDPRNCONT", "TDPRNDT"])
    return E.lowest_cutoff(rows, "score", "bad", risk_limit, by=["model_version"])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed repayment of financed loans in ten equal-frequency score bands
    per model version, and the share of bad payers found in each band and those below it."""
    log = read_table(spark, data_dir, "score_log").where(nan_to_null("score").isNotNull())
    # Read twice, for the edges and for the bands.
    rows = materialize(log.join(financed_loans(spark, data_dir), ["TDPRNCONT", "TDPRNDT"]).select("model_version", "score", "bad"))
    edges = quantile_table(rows, ["score"], [i / SCORE_BANDS for i in range(SCORE_BANDS + 1)], by=["model_version"]).select(
        "model_version", F.array_distinct("q").alias("edges"))
    bands = rows.join(F.broadcast(edges), "model_version")  # one row per model version
    bands = bands.groupBy("model_version", "edges", bin_of_array("score", "edges").alias("band_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("bad").alias("n_bad"), F.avg("score").alias("mean_score"),
        F.avg(1 - col("bad")).alias("good_rate"))
    version = Window.partitionBy("model_version")  # at most SCORE_BANDS rows
    lo = F.get("edges", F.col("band_id"))
    return bands.select(
        "model_version", "band_id", lo.alias("lo"), F.coalesce(F.get("edges", F.col("band_id") + 1), lo).alias("hi"), "n", "n_bad",
        "mean_score", "good_rate", (F.col("mean_score") - F.col("good_rate")).alias("gap"),
        F.try_divide(F.sum("n_bad").over(version.orderBy("band_id")), F.sum("n_bad").over(version)).alias("bad_captured"))
