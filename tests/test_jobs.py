"""Named jobs on the smallest data folder: schemas, laws and DuckDB oracles."""

import math

import duckdb
import pytest

from scorewright.plans import applications, cleaning, models, monitoring
from scorewright.plans.common import output_path
from scorewright.plans.oracles import ORACLES
from scorewright.sources.tables import APPLICATIONS, read_table


def _duck(small_dir):
    con = duckdb.connect()
    for t in ["applications", "score_log", "score_requests", "reference_snapshot", "model_versions"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = "nan" if math.isnan(x) else ("inf" if math.isinf(x) else f"{x:.6g}")
        out.append((x is None, str(x)))
    return tuple(out)


def test_waterfall_chains(spark, small_dir):
    rows = sorted(cleaning.exclusion_waterfall(spark, small_dir).collect(), key=lambda r: r["rule_order"])
    for a, b in zip(rows, rows[1:]):
        assert a["rows_after"] == b["rows_before"]
    assert all(r["removed"] == r["rows_before"] - r["rows_after"] for r in rows)


def test_auc_range(spark, small_dir):
    for r in monitoring.auc_gini(spark, small_dir).collect():
        assert r["auc"] is None or 0 <= r["auc"] <= 1


def test_latest_extracts_of_repeated_and_conflicting_rows(spark, tmp_path):
    names = APPLICATIONS.names
    nan = float("nan")

    def row(contract, months, resources=None):
        return tuple({"TDPRNCONT": contract, "NB_MOIS_OBS": months, "MCLIMRESS__1": resources}.get(c) for c in names)

    rows = [row(1, 3, 10.0), row(1, 9, 20.0), row(1, 9, 20.0),  # a repeated delivery
            row(2, 5, 1.0), row(2, 5, None),  # two rows differ
            row(None, None, nan), row(None, None, nan), row(3, -1), row(3, None)]
    spark.createDataFrame(rows, APPLICATIONS).write.parquet(f"{tmp_path}/applications.parquet")
    found = {r.TDPRNCONT: (r.NB_MOIS_OBS, r.n_rows, r.conflict) for r in applications.latest_extracts(spark, str(tmp_path)).collect()}
    assert found == {1: (9, 3, False), 2: (5, 2, True), None: (None, 2, False), 3: (-1, 2, False)}
    written = output_path(spark, str(tmp_path), "latest_extracts")
    once = sorted(map(str, read_table(spark, written, "applications").collect()))
    assert not applications.latest_extracts(spark, written).where("conflict or n_rows > 1").count()
    again = read_table(spark, output_path(spark, written, "latest_extracts"), "applications")
    assert len(once) == 4 and sorted(map(str, again.collect())) == once


def test_out_of_time_months_sum_to_the_total(spark, small_dir):
    rows = models.out_of_time_validation(spark, small_dir).collect()
    months, (total,) = [r for r in rows if r.month], [r for r in rows if not r.month]
    scored = models.scoring_bundle(spark, small_dir).score(cleaning.encoded(spark, small_dir, "monitoring"), keep=["BP"]).collect()
    good = [r.probability_good_payer for r in scored if r.BP == 1]
    bad = [r.probability_good_payer for r in scored if r.BP == 0]
    assert total.n == len(scored) == sum(r.n for r in months) and total.n_bad == len(bad) == sum(r.n_bad for r in months)
    if good and bad:
        wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
        assert math.isclose(total.auc, wins / len(good) / len(bad))
    assert total.passed == (total.auc is not None and total.auc >= 0.7 and total.psi is not None and total.psi < 0.2)
    assert all(r.passed is None for r in months)


def test_engineered_months_are_written_by_few_tasks(spark, small_dir):
    table = applications.engineer_features(spark, small_dir)
    assert table.count() == read_table(spark, small_dir, "applications").count()
    assert len(table.inputFiles()) == table.select("Gen_Demande").distinct().count()
