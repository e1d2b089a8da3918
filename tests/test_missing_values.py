"""Reports on columns and samples that hold odd numbers or nothing, on rows built here."""

import pytest
from pyspark.sql import functions as F

from scorewright.functions.expr import plain_number_text
from scorewright.operators import evaluation, profile, scorecard


def test_numbers_as_plain_text(spark):
    numbers = {1500.5: "1500.5", 20000.0: "20000", -0.25: "-0.25", 0.0: "0", -0.0: "0", 1e27: "1" + "0" * 27, -1.5e7: "-15000000", 12345678.9: "12345678.9",
               1.25e-5: "0.0000125", -3e-4: "-0.0003", 1e-20: "0." + "0" * 19 + "1", 0.1234567890123456: "0.1234567890123456", float("inf"): "Infinity",
               2.5e300: "25" + "0" * 299, 100.0: "100", 1e7: "10000000", 123456789.0: "123456789"}
    df = spark.createDataFrame([(x,) for x in numbers], "x double")
    assert [r.t for r in df.select(plain_number_text("x").alias("t")).collect()] == [numbers[r.x] for r in df.collect()]
    assert df.select(plain_number_text(F.lit(None).cast("double")).alias("t")).first().t is None


def test_infinite_and_huge_numbers_are_values(spark):
    df = spark.createDataFrame([(float("inf"),), (1e27,), (1.0,), (None,)], "x double")
    rows = profile.column_profile(df, ["x"]).orderBy("rank").collect()
    assert [(r.value, r["count"], r.pct_missing) for r in rows] == [("1", 1, 25.0), ("1" + "0" * 27, 1, 25.0), ("Infinity", 1, 25.0)]


def test_stability_of_empty_samples(spark):
    df = spark.createDataFrame([(i / 100,) for i in range(100)], "score double")
    none = df.where("false")
    assert tuple(evaluation.psi_table(df, df, "score").first()) == (100, 100, 10, pytest.approx(0))
    for expected, actual, sizes in ((df, none, (100, 0)), (none, df, (0, 100)), (none, none, (0, 0))):
        assert [tuple(r) for r in evaluation.psi_table(expected, actual, "score").collect()] == [(*sizes, 0, None)]


def test_candidates_without_values_stay_in_the_ranking(spark):
    df = spark.createDataFrame([(float(i % 7), None, "ab"[i % 2], None, int(i % 7 > 2)) for i in range(70)], "n double, m double, t string, u string, BP int")
    rows = {r.variable: r for r in scorecard.information_value_ranking(df, ["n", "m"], ["t", "u"], "BP").collect()}
    assert set(rows) == {"n", "m", "t", "u"} and sorted(r["rank"] for r in rows.values()) == [1, 2, 3, 4]
    assert (rows["m"].n_levels, rows["m"].iv, rows["m"].kind, rows["u"].n_levels, rows["u"].kind) == (0, None, "numeric", 0, "text")
