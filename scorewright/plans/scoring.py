"""Scoring jobs: validated requests, raw applications, versioned models, the
review queue, readable snapshot rows and feature drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import presets as P
from scorewright.functions.expr import col, finite_or_null, may_fall_in_months, nan_to_null
from scorewright.functions.ranks import global_position
from scorewright.operators import evaluation as E
from scorewright.operators import modelling as M
from scorewright.plans import models as MD
from scorewright.plans.common import applications
from scorewright.sources.requests import absent_features, validate_score_requests
from scorewright.sources.tables import SNAPSHOT_FEATURES, read_table

SNAPSHOT_VERSION = "1.2.0"
RAW_SCORING_FROM = dt.date(2016, 1, 1)


def accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records of the scoring requests (first delivery per id)."""
    accepted, _ = validate_score_requests(read_table(spark, data_dir, "score_requests"))
    return accepted


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose body is null, malformed, not an array of records, or empty."""
    _, rejected = validate_score_requests(read_table(spark, data_dir, "score_requests"))
    return rejected.select("request_id", "received_at", "channel", "reason")


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every accepted request record with the stored bundle."""
    bundle = MD.scoring_bundle(spark, data_dir)
    return bundle.score(accepted_records(spark, data_dir), keep=["request_id", "record_index"])


def score_raw_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw applications from 2016 on, end to end by the stored pipeline: features, cleaning and
    encoding (never refitted on this batch), model; ineligible rows are flagged."""
    scored = MD.scoring_bundle(spark, data_dir).pipeline().transform(
        applications(spark, data_dir).where(may_fall_in_months(P.APPLICATION_DATE, RAW_SCORING_FROM)))
    return scored.where(col("Gen_Demande") >= F.lit(RAW_SCORING_FROM)).select(
        *P.KEY, "eligible", "probability_good_payer", "prediction", "threshold", "model_version")


def model_registry(spark: SparkSession, data_dir: str) -> list[dict]:
    """The registered model versions (a handful of rows)."""
    return [r.asDict(recursive=True) for r in read_table(spark, data_dir, "model_versions").collect()]


def resolve_version(registry: list[dict], version: str | None = None) -> dict:
    """The named version, or the latest comparing dot-separated parts as numbers."""
    by_name = {r["model_version"]: r for r in registry}
    if version is None:
        version = M.latest_version(list(by_name))
    if version not in by_name:
        raise ValueError(f"unknown model version {version!r}")
    return by_name[version]


def score_with_version(spark: SparkSession, requests: DataFrame, registered: dict, bundle_folder: str) -> DataFrame:
    """Score the accepted records of ``requests`` with a registered version: its stored bundle,
    threshold (0.5 when it has none) and features.

    FileNotFoundError when the folder holds no bundle; ValueError when a feature is in no record."""
    bundle = M.Bundle.load(spark, bundle_folder)
    missing = absent_features(requests, registered["var_model"])
    if missing:
        raise ValueError(f"input lacks the features of version {registered['model_version']}: {missing}")
    accepted, _ = validate_score_requests(requests, registered["var_model"])
    threshold = registered["threshold"] if registered["threshold"] is not None else P.EVAL_THRESHOLD
    return bundle.score(accepted, threshold=threshold, keep=["request_id", "record_index"])


def versioned_model_scoring(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Score accepted records with a registered model version.

    A named version must have a stored bundle. Without a name, the latest version is used, and
    trained first if this data folder has no bundle of it yet."""
    registered = resolve_version(model_registry(spark, data_dir), version)
    if version is None:
        MD.scoring_bundle(spark, data_dir, registered["model_version"], registered["var_model"])
    return score_with_version(spark, read_table(spark, data_dir, "score_requests"), registered,
                              MD.bundle_path(spark, data_dir, registered["model_version"]))


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reference_snapshot").where(col("model_version") == SNAPSHOT_VERSION)


def review_queue(spark: SparkSession, data_dir: str, threshold: float = P.SERVING_THRESHOLD) -> DataFrame:
    """Snapshot rows in review order: the first two predicted bad first (when
    there are two), then the rest by snapshot position."""
    snap = _snapshot(spark, data_dir).select("snapshot_row", "score")
    snap = snap.withColumn("pred", (col("score") >= threshold).cast("int"))
    bad = global_position(snap.where(col("pred") == 0).select("snapshot_row"), [col("snapshot_row")], "_bad_rank")
    first_two = bad.where(col("_bad_rank") < 2)
    n_moved = first_two.count()
    if n_moved < 2:
        first_two = first_two.limit(0)
    # At most two rows: broadcast.
    flagged = snap.join(F.broadcast(first_two), "snapshot_row", "left")
    moved = col("_bad_rank").isNotNull()
    ordered = global_position(flagged, [F.when(moved, 0).otherwise(1), col("snapshot_row")], "position")
    total = snap.count()
    return ordered.select("position", "snapshot_row", "score", "pred",
                          (col("position") < F.lit(total - 1)).alias("has_more"),
                          F.lit(total).cast("bigint").alias("n_rows"))


def decode_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable housing, family and occupation labels of snapshot rows, with
    display-safe numbers and the outcome label."""
    snap = read_table(spark, data_dir, "reference_snapshot")

    def first_match(pairs):
        e = None
        for c, label in pairs:
            cond = col(c.replace(" ", "_")) == 1
            e = F.when(cond, label) if e is None else e.when(cond, label)
        return e.otherwise(P.OTHER_LABEL)

    return snap.select(
        "snapshot_row", first_match(P.HOUSING_LABELS).alias("housing"), first_match(P.FAMILY_LABELS).alias("family"),
        first_match(P.OCCUPATION_LABELS).alias("occupation"),
        *[nan_to_null(c).alias(c) for c in P.NUMERIC_FEATURES],
        F.when(col("score") >= P.SERVING_THRESHOLD, P.GOOD_OUTCOME).otherwise(P.BAD_OUTCOME).alias("outcome"))


def _long_features(df: DataFrame, names: list[str], keys: list[str]) -> DataFrame:
    """(keys..., feature, value) with nulls and infinities left out."""
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), finite_or_null(col(c)).alias("value")) for f, c in names])
    return df.select(*[col(k) for k in keys], F.inline(arr)).where(col("value").isNotNull())


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability index of every model feature in incoming requests, per month
    of receipt, against the stored snapshot."""
    expected = _long_features(_snapshot(spark, data_dir), list(zip(P.VAR_MODEL, SNAPSHOT_FEATURES)), [])
    rec = accepted_records(spark, data_dir).withColumn("month", F.trunc("received_at", "month").cast("date"))
    actual = _long_features(rec, [(f, f) for f in P.VAR_MODEL], ["month"])
    return E.psi_table(expected, actual, "value", by=["feature", "month"], expected_by=["feature"], clip=False)
