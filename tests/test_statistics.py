"""Quantiles, scorecard, association, AUC and PSI against brute-force values."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewright.functions import quantiles
from scorewright.functions.quantiles import exact_quantiles
from scorewright.operators import evaluation as E
from scorewright.operators import sampling as S
from scorewright.operators import scorecard as R
from scorewright.operators.cleaning import iqr_fences


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(7)
    vals = [float(rnd.randint(0, 50)) for _ in range(501)] + [float("inf")]
    df = spark.createDataFrame([(v, None if i % 7 == 0 else v * 2) for i, v in enumerate(vals)], "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.0, 0.25, 0.5, 0.75, 0.9])
    for c, arr in (("a", vals), ("b", [v * 2 for i, v in enumerate(vals) if i % 7 != 0])):
        want = np.quantile(np.array(arr), [0.0, 0.25, 0.5, 0.75, 0.9])
        assert np.allclose(got[c], want)


def test_quantiles_between_infinities(spark):
    inf = math.inf
    df = spark.createDataFrame([(v, -v) for v in (1.0, 2.0, inf, inf, inf)], "up double, down double")
    got = exact_quantiles(df, ["up", "down"], [0.3, 0.8])  # numpy gives NaN between a number and infinity
    assert got == {"up": [inf, inf], "down": [-inf, pytest.approx(-1.8)]}


def test_quantiles_of_many_distinct_values(spark):
    df = spark.range(2_100_000).select((F.col("id") * 7_919 % 2_100_000).cast("double").alias("x"))
    assert exact_quantiles(df, ["x"], [0.0, 0.1, 0.5, 1.0])["x"] == pytest.approx([0, 209_999.9, 1_049_999.5, 2_099_999])


def test_quantiles_count_only_values_near_them(spark, monkeypatch):
    counted = []
    totals_below = quantiles.totals_below
    monkeypatch.setattr(quantiles, "totals_below", lambda df, *args: counted.append(df.count()) or totals_below(df, *args))
    df = spark.range(100_000).select((F.col("id") * 7_919 % 100_003).cast("double").alias("x"))
    want = np.quantile(np.array([r.x for r in df.collect()]), [0.25, 0.5])
    assert exact_quantiles(df, ["x"], [0.25, 0.5])["x"] == pytest.approx(want)
    assert len(counted) == 1 and counted[0] < 1_000


def test_quantiles_stay_exact_if_the_sketch_misses_them(spark, monkeypatch):
    df = spark.range(1_000).select(F.col("id").cast("double").alias("x"))
    monkeypatch.setattr(quantiles, "_brackets", lambda *args: {"x": [(100.0, 200.0)]})
    assert exact_quantiles(df, ["x"], [0.05, 0.15, 0.5])["x"] == pytest.approx([49.95, 149.85, 499.5])


def test_auc_of_crowded_and_unbounded_scores(spark):
    rnd = random.Random(11)
    data = [(5 + rnd.random() * 1e-9 if i % 2 else -rnd.random(), int(rnd.random() < 0.5)) for i in range(300)]
    got = E.auc_table(spark.createDataFrame(data, "s double, y int"), "s", "y").first()["auc"]
    assert got == pytest.approx(_brute_auc(*zip(*data)), abs=1e-12)


def test_fences_worked_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    q1, med, q3 = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"]
    assert (q1, med, q3) == (1.75, 3.0, 5.5)
    assert iqr_fences(q1, q3) == (-5.75, 13.0)


def test_scorecard_worked_example(spark):
    rows = [(1, 1)] * 10 + [(1, 0)] * 10 + [(2, 1)] * 30 + [(2, 0)] * 5 + [(3, 1)] * 60
    df = spark.createDataFrame(rows, "level int, y int")
    t = {r["level"]: r for r in R.marginal_analysis(df, ["level"], "y").collect()}
    assert t["1"]["ODDS"] == 1.0 and t["3"]["ODDS"] == math.inf
    assert round(t["1"]["WOE"], 6) == -1.869318 and round(t["3"]["WOE"], 6) == 2.926473
    assert round(t["1"]["IV"], 6) == 1.059280
    assert round(t["2"]["P_GINI"], 6) == 0.388889 and round(t["2"]["GINI"], 6) == 0.766667
    assert round(t["TOTAL"]["P_GINI"], 6) == 0.766667
    assert t["TOTAL"]["RISK_RATE"] == 15 / 115


def test_cramers_v_yates_example(spark):
    rows = [("a", "x")] * 10 + [("a", "y")] * 20 + [("b", "x")] * 30 + [("b", "y")] * 5
    df = spark.createDataFrame(rows, "u string, v string")
    r = R.cramers_v(df, [("u", "v")]).first()
    assert round(r["chi2"], 6) == 16.578482 and round(r["v"], 6) == 0.493183
    const = spark.createDataFrame([("a", "x"), ("a", "y")], "u string, v string")
    assert R.cramers_v(const, [("u", "v")]).first()["v"] is None


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_exact_auc_matches_pairwise_count(spark):
    rnd = random.Random(3)
    data = [(round(rnd.random(), 2), int(rnd.random() < 0.7), i % 3) for i in range(400)]
    df = spark.createDataFrame(data, "s double, y int, g int")
    got = {r["g"]: r["auc"] for r in E.auc_table(df, "s", "y", by=["g"], partitions=8).collect()}
    for g in range(3):
        sub = [(s, y) for s, y, gg in data if gg == g]
        assert got[g] == pytest.approx(_brute_auc([s for s, _ in sub], [y for _, y in sub]), abs=1e-12)
    approx = {r["g"]: r["auc"] for r in E.approx_auc_table(df, "s", "y", by=["g"]).collect()}
    for g in range(3):
        assert abs(approx[g] - got[g]) < 0.002


def test_roc_is_monotone(spark):
    rnd = random.Random(5)
    df = spark.createDataFrame([(round(rnd.random(), 1), int(rnd.random() < 0.5)) for _ in range(200)], "s double, y int")
    pts = sorted(E.roc_curve(df, "s", "y").collect(), key=lambda r: -r["threshold"])
    tprs = [p["tpr"] for p in pts]
    assert tprs == sorted(tprs) and pts[-1]["tpr"] == 1.0 and pts[-1]["fpr"] == 1.0


def test_psi_examples(spark):
    same = spark.createDataFrame([(x / 10,) for x in range(10)], "v double")
    assert E.psi_table(same, same, "v").first()["psi"] == pytest.approx(0.0)
    e = spark.createDataFrame([(0.0,), (1.0,)], "v double")
    a = spark.createDataFrame([(0.0,), (1.0,), (1.0,), (1.0,)], "v double")
    r = E.psi_table(e, a, "v").first()
    assert (r["n_bins"], r["psi"]) == (2, pytest.approx(0.274653, abs=1e-6))


def test_split_quota_and_determinism(spark):
    rows = [(i, int(i % 10 != 0)) for i in range(1003)]
    df = spark.createDataFrame(rows, "id long, BP int")
    a = S.stratified_split(df, "BP", 0.3, 42, ["id", "BP"])
    b = S.stratified_split(df.repartition(5), "BP", 0.3, 42, ["id", "BP"])
    counts = {(r["BP"], r["split"]): r["count"] for r in a.groupBy("BP", "split").count().collect()}
    assert counts[(1, "test")] == round(0.3 * 902) and counts[(0, "test")] == round(0.3 * 101)
    assert sorted(a.where("split = 'test'").select("id").collect()) == sorted(b.where("split = 'test'").select("id").collect())
    folds = S.stratified_folds(df, 5, "BP", 42, ["id", "BP"]).groupBy("BP", "fold").count().collect()
    for cls in (0, 1):
        sizes = [r["count"] for r in folds if r["BP"] == cls]
        assert max(sizes) - min(sizes) <= 1


def test_threshold_report_edge(spark):
    df = spark.createDataFrame([(0.5, 1), (0.4, 0)], "s double, y int")
    r = E.threshold_report(df, "s", "y", [0.5]).first()
    assert (r["tp"], r["tn"], r["fp"], r["fn"]) == (1, 1, 0, 0)
    assert F is not None


def test_global_positions_are_gapless(spark):
    from pyspark.sql import functions as F

    from scorewright.functions.ranks import global_position

    df = spark.range(1_000_000).select((F.xxhash64("id") % 500_000).alias("k"), "id")
    r = global_position(df, [F.col("k"), F.col("id")]).agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(r) == (1_000_000, 0, 999_999)
