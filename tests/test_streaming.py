"""The streaming jobs give the batch result, whatever the arrival order, and survive a restart."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from scorewright import presets as P
from scorewright.operators import evaluation
from scorewright.plans import scoring
from scorewright.sources.requests import validate_score_requests
from scorewright.sources.tables import SCORE_REQUESTS
from scorewright.streaming import drift_stream, score_stream

FEATURES = f"request_id bigint, {score_stream.DELIVERY}, " + ", ".join(f"`{f}` double" for f in P.VAR_MODEL)


def test_stream_equals_batch_and_restart_adds_nothing(spark, small_dir):
    batch = scoring.batch_score(spark, small_dir)
    first = score_stream.stream_score(spark, small_dir)
    cols = ["request_id", "record_index", "probability_good_payer", "prediction", "threshold", "model_version"]
    b = sorted(tuple(r) for r in batch.select(*cols).collect())
    s = sorted(tuple(r) for r in first.select(*cols).collect())
    assert b == s
    again = score_stream.stream_score(spark, small_dir)
    assert again.count() == first.count()
    assert again.groupBy("request_id", "record_index").count().where(F.col("count") > 1).count() == 0


def test_arrival_order_does_not_matter(spark):
    # Made-up requests: (id, day received, age); an age of None stands for an unreadable body.
    files = [[(1, 9, None), (2, 9, 20), (3, 9, 30), (3, 9, 30)],
             [(1, 10, 11), (2, 5, 22), (3, 9, 30), (4, 9, 40), (None, 9, 50)],
             [(5, 1, 55), (4, 8, None), (2, 12, 23), (None, 8, 51)]]
    folder = tempfile.mkdtemp(prefix="requests-")
    source, log = os.path.join(folder, "score_requests.parquet"), os.path.join(folder, "log")
    found = []
    for rows in files:  # each file is followed by a run of its own, so two restarts lie between
        sent = [(i, dt.datetime(2016, 1, day), dt.datetime(2016, 1, day), "online",
                 "[{" if age is None else json.dumps([{"Age_Tit": age}])) for i, day, age in rows]
        spark.createDataFrame(sent, SCORE_REQUESTS).coalesce(1).write.mode("append").parquet(source)
        got = score_stream.follow_requests(score_stream.request_stream(spark, folder), log, FEATURES,
                                           lambda records: records.drop("record_index"))
        found.append(sorted((r.request_id or 0, r.Age_Tit) for r in got.collect()))
    assert found[0] == [(2, 20.0), (3, 30.0)]
    assert found[2] == [(0, 51.0), (2, 22.0), (3, 30.0), (5, 55.0)]
    batch, _ = validate_score_requests(spark.read.parquet(source))
    assert found[2] == sorted((r.request_id or 0, r.Age_Tit) for r in batch.collect())


def test_drift_over_all_requests_counts_the_accepted_values(spark, small_dir):
    got = {r.feature: r.n_actual for r in drift_stream.stream_request_drift(spark, small_dir).collect()}
    values = scoring._long_features(scoring.accepted_records(spark, small_dir), [(f, f) for f in P.VAR_MODEL], [])
    assert got == {r.feature: r["count"] for r in values.groupBy("feature").count().collect()}


def test_requests_share_the_states_of_the_drift_stream(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(drift_stream, "STATES", 4)
    reference = evaluation.reference_bins(spark.createDataFrame([("Age_Tit", float(a)) for a in range(20, 70)], "feature string, value double"), "value", ["feature"])
    drift_stream.follow_drift(score_stream.request_stream(spark, small_dir), str(tmp_path), reference)
    progress, = tmp_path.glob("*/progress")
    assert spark.read.format("statestore").load(str(progress)).count() == 4


def test_late_deliveries_correct_the_drift_counts(spark, tmp_path):
    # Made-up requests: (id, day received, ages of its records); None stands for an unreadable body.
    files = [[(1, 9, None), (2, 9, [20, 41]), (3, 9, [30]), (3, 9, [30]), (6, 3, ["n/a", 38, None])],
             [(1, 10, [11]), (2, 5, [62]), (3, 9, [30]), (4, 9, [40, 40]), (None, 9, [50]), (7, None, [33]), (7, 1, [66])],
             [(5, 1, [55]), (4, 8, None), (2, 12, [23]), (None, 8, [51]), (6, 4, [70]), (8, 2, ["Infinity", 25])]]
    snapshot = spark.createDataFrame([("Age_Tit", float(a)) for a in range(20, 70, 3)] + [("Mrev_Tit", 5.0)] * 4, "feature string, value double")
    reference = evaluation.reference_bins(snapshot, "value", ["feature"], 4)
    source = f"{tmp_path}/score_requests.parquet"
    for rows in files:  # each file is followed by a run of its own, so two restarts lie between
        sent = [(i, None if day is None else dt.datetime(2016, 1, day), dt.datetime(2016, 1, 20), "online",
                 "[{" if ages is None else json.dumps([{"Age_Tit": a, "Mrev_Tit": 7} for a in ages])) for i, day, ages in rows]
        spark.createDataFrame(sent, SCORE_REQUESTS).coalesce(1).write.mode("append").parquet(source)
        got = drift_stream.follow_drift(score_stream.request_stream(spark, str(tmp_path)), f"{tmp_path}/drift", reference)
        accepted, _ = validate_score_requests(spark.read.parquet(source))
        values = scoring._long_features(accepted, [(f, f) for f in ("Age_Tit", "Mrev_Tit")], [])
        batch = evaluation.psi_table(snapshot, values, "value", ["feature"], n_bins=4, clip=False)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
    assert {r.feature: r.n_actual for r in got.collect()} == {"Age_Tit": 7, "Mrev_Tit": 10}


def test_versions_need_a_bundle_and_their_features(spark, small_dir):
    registry = [{"model_version": v} for v in ("1.9.0", "1.10.0", "1.2.0")]
    assert scoring.resolve_version(registry)["model_version"] == "1.10.0"
    with pytest.raises(ValueError, match="unknown model version"):
        scoring.resolve_version(registry, "7")
    with pytest.raises(FileNotFoundError):
        scoring.versioned_model_scoring(spark, small_dir, "1.2.0")
    scoring.batch_score(spark, small_dir)  # trains the bundle of version 1.0.0
    request = [(1, None, None, "online", '[{"Age_Tit": 40}]')]  # made up for the test
    registered = {"model_version": "1.0.0", "threshold": None, "var_model": P.VAR_MODEL}
    with pytest.raises(ValueError, match="Ratio_Ress_RAV"):
        scoring.score_with_version(spark, spark.createDataFrame(request, SCORE_REQUESTS), registered,
                                   scoring.MD.bundle_path(spark, small_dir))
