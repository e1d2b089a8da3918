"""Row-level features on small rows built here, including odd ones."""

import math

from pyspark.sql import functions as F

from scorewright.functions.bins import bin_of, explicit_edges
from scorewright.functions.expr import full_year, month_from_yyyymmdd, months_apart, plain_number_text, signed_ratio
from scorewright.operators import features


def test_cohort_months_and_horizon(spark):
    df = spark.createDataFrame([(20141215, 20150301), (20141215, 99999999), (20141315, 20150101), (None, 20150101)],
                               "TDPRDCREAT bigint, ACTIVITE_DATE_min bigint")
    rows = features.cohort_months(df).collect()
    assert rows[0]["Horizon_Activ"] == 3
    assert rows[1]["Gen_Active"] is None and rows[1]["Horizon_Activ"] is None
    assert rows[2]["Gen_Demande"] is None
    assert rows[3]["Gen_Demande"] is None


def test_two_digit_years_and_tolerant_numbers(spark):
    df = spark.createDataFrame([("23",), ("24",), ("**",), ("2.0",), (None,)], "v string")
    out = df.select(full_year(F.col("v").try_cast("double"), 23).alias("y")).collect()
    assert [r["y"] for r in out] == [2023.0, 1924.0, None, 2002.0, None]


def test_ratios_follow_sign_and_zero_rules(spark):
    df = spark.createDataFrame([(500.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (None, 1.0), (3.0, 2.0)], "n double, d double")
    out = [r[0] for r in df.select(signed_ratio("n", "d")).collect()]
    assert out[0] == math.inf and out[1] == -math.inf and out[2] is None and out[3] is None and out[4] == 1.5


def test_label_and_status_flags(spark):
    # Made-up arrears histories for the test: stage-3 month 0, 12, 13, null.
    df = spark.createDataFrame(
        [(0.0, None, "CG1", 99999999, None), (12.0, None, None, None, "01/02/2016"), (13.0, None, "XX", 20150101, None),
         (None, None, None, 20150101, None)],
        "HMIN_R3_min double, HMIN_CTX_min double, MOUCH_ATENA_FRAUDCODE string, ACTIVITE_DATE_min bigint, DATRANS string")
    out = features.status_flags(features.default_label(df)).collect()
    assert [r["BP"] for r in out] == [1, 0, 1, 1]
    assert [r["Fraudeur"] for r in out] == [1, 0, 0, 0]
    assert [r["Flag_Actif"] for r in out] == [0, 1, 1, 1]
    assert [r["Flag_CTX"] for r in out] == [0, 1, 0, 0]


def test_decision_is_exact_match(spark):
    df = spark.createDataFrame([("SAN",), ("san",), (" SS",), ("RAG",), (None,)], "TDPRCPOSA string")
    out = [r["Decision_Finale"] for r in features.decision(df).collect()]
    assert out == ["ACP", None, None, "REF", None]


def test_occupation_classes(spark):
    df = spark.createDataFrame([(28, 0), (99, None), (5, 77), (None, 50)], "MCLICCSP__1 int, MCLICCSP__2 int")
    out = features.occupation_classes(df).collect()
    assert [r["CSP_Tit"] for r in out] == ["Managerial position", "Executive", None, None]
    assert [r["CSP_Cj"] for r in out] == [None, "Else", "Else", "Employee"]


def test_birth_year_parsing(spark):
    df = spark.createDataFrame([("06.13.1951", 20150101), ("1951-06-15", 20150101), ("00.00.0000", 20150101)],
                               "MCLIDNAIS__1 string, TDPRDCREAT bigint")
    df = df.withColumns({c: F.lit(None).cast(t) for c, t in [
        ("MCLIDNAIS__2", "string"), ("MCLICANCPROF__1", "string"), ("MCLICANCPROF__2", "int"),
        ("MBQRBOUVCPTE__1", "int"), ("MBQRBOUVCPTE__2", "int"), ("MCLFCANCHAB1", "int"), ("MCLFBENF", "string"),
        ("ACTIVITE_DATE_min", "bigint")]})
    out = [r["Age_Tit"] for r in features.ages(df).collect()]
    assert out == [64.0, None, None]


def test_explicit_bins_are_right_closed(spark):
    edges = explicit_edges([1], 0, 2)
    assert edges == [0.0, 1.0, 2.0]
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (None,)], "x double")
    assert [r[0] for r in df.select(bin_of("x", edges)).collect()] == [0, 0, 1, None]


def test_plain_number_text(spark):
    df = spark.createDataFrame([(1500.5,), (20000.0,), (-0.25,), (20140512.0,)], "x double")
    assert [r[0] for r in df.select(plain_number_text("x")).collect()] == ["1500.5", "20000", "-0.25", "20140512"]


def test_months_apart_negative(spark):
    df = spark.createDataFrame([("2015-03-01", "2015-05-01")], "a string, b string").select(
        F.to_date("a").alias("a"), F.to_date("b").alias("b"))
    assert df.select(months_apart("a", "b")).first()[0] == -2
    assert df.select(month_from_yyyymmdd(F.lit(20151301))).first()[0] is None
