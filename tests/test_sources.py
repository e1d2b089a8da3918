"""CSV round trip, request validation and grouped quantiles on rows built here."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewright.functions.quantiles import quantile_table
from scorewright.session import METHOD_BYTES
from scorewright.sources.requests import records, validate_score_requests
from scorewright.sources.tables import read_csv, read_table, write_csv


def test_csv_round_trip_maps_missing_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "raw.csv")
    with open(path, "w") as f:
        f.write("code,name,amount\n1,NA,2.5\n2,,NaN\nnull,x,3\n")
    df = read_csv(spark, path, schema="code int, name string, amount double")
    rows = sorted(df.collect(), key=lambda r: (r["code"] is None, r["code"] or 0))
    assert rows[0]["name"] is None and rows[1]["name"] is None and rows[2]["code"] is None
    out = os.path.join(folder, "out")
    write_csv(df, out)
    back = read_csv(spark, out, schema="code int, name string, amount double")
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_csv_keeps_odd_values(spark):
    schema = "id long, name string, amount double"
    # Texts made up to be awkward in CSV, and numbers at the edge of their types.
    names = ["05", " a ", "x,y", 'say "hi"', "two\nlines", "back\\slash", "naïve 中", "Na", '"', "a\\\"b", "#c", "'q'"]
    rows = [(9990000000374997 + i, n, float("inf") if i % 2 else -0.1 - i) for i, n in enumerate(names)]
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(spark.createDataFrame([*rows, (None, None, None), (1, "", float("nan"))], schema).repartition(3), folder)
    back = [tuple(r) for r in read_csv(spark, folder, schema).collect()]
    assert sorted(map(str, back)) == sorted(map(str, [*rows, (None, None, None), (1, None, None)]))


def test_csv_names_missing_columns_and_reads_by_name(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "raw.csv")
    with open(path, "w") as f:
        f.write("b,extra,a\nx,1,5.0\n")
    assert read_csv(spark, path, "a int, b string").collect() == [(5, "x")]
    with pytest.raises(ValueError, match="'c', 'd'"):
        read_csv(spark, path, "a int, c string, d int")


def test_request_validation(spark):
    # Made-up scoring requests for the test: a retry, an empty body, a bare
    # object, a truncated body and records with text, "n/a" and "Infinity".
    req = spark.createDataFrame([
        (1, "2016-01-01 10:00:00", '[{"Age_Tit": "40", "Charge": "n/a"}, {"Age_Tit": 50.0, "Charge": "Infinity"}]'),
        (1, "2016-01-01 11:00:00", '[{"Age_Tit": 99}]'),
        (2, "2016-01-01 10:00:00", "[]"),
        (3, "2016-01-01 10:00:00", '{"Age_Tit": 1}'),
        (4, "2016-01-01 10:00:00", '[{"Age_Tit": 1'),
        (5, "2016-01-01 10:00:00", None),
    ], "request_id long, received_at string, body string").withColumns({
        "received_at": F.to_timestamp("received_at"), "sent_at": F.to_timestamp("received_at")})
    accepted, rejected = validate_score_requests(req, ["Age_Tit", "Charge"])
    acc = sorted(accepted.collect(), key=lambda r: r["record_index"])
    assert [(r["request_id"], r["record_index"], r["Age_Tit"]) for r in acc] == [(1, 0, 40.0), (1, 1, 50.0)]
    assert acc[0]["Charge"] is None and acc[1]["Charge"] == float("inf")
    reasons = {r["request_id"]: r["reason"] for r in rejected.collect()}
    assert reasons == {2: "empty", 3: "not_an_array_of_records", 4: "malformed_json", 5: "null_body"}


def test_grouped_quantiles(spark):
    rng = np.random.default_rng(1)
    data = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 300), rng.normal(size=300))]
    df = spark.createDataFrame(data, "g int, x double")
    got = {r["g"]: r["q"] for r in quantile_table(df, ["x"], [0.1, 0.5, 0.9], by=["g"]).collect()}
    for g in range(3):
        want = np.quantile([v for gg, v in data if gg == g], [0.1, 0.5, 0.9])
        assert np.allclose(got[g], want)


def test_request_records_become_rows_of_numbers(spark, capsys):
    # Bodies made up for the test.
    bodies = ['[{"Age_Tit": 41, "Ressource": "n/a", "CSP_Tit_Managerial position": "1"}, null, {"Age_Tit": "-Infinity"}]', '[{"other": 1}]', "null"]
    found = records(spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string"))
    found.explain()
    assert "posexplode(transform(from_json(" in capsys.readouterr().out  # maps are not copied into rows
    rows = found.select("request_id", "record_index", "Age_Tit", "Ressource", "`CSP_Tit_Managerial position`").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == [
        (0, 0, 41.0, None, 1.0), (0, 1, None, None, None), (0, 2, float("-inf"), None, None), (1, 0, None, None, None)]


def test_tables_are_read_with_methods_that_the_jvm_compiles(spark, tmp_path):
    name = "spark.sql.codegen.hugeMethodLimit"
    spark.range(1).write.parquet(f"{tmp_path}/numbers.parquet")
    spark.conf.unset(name)
    assert read_table(spark, str(tmp_path), "numbers").count() == 1
    assert int(spark.conf.get(name)) == METHOD_BYTES
