"""Period filters and checked writes, on rows built here."""

import datetime as dt
import uuid

import pytest

from scorewright.operators.filters import BrokenRules, checked_write, period_filter
from scorewright.plans import applications, cleaning
from scorewright.session import work_path


def test_text_dates_are_read_tolerantly(spark):
    texts = ["01/01/2015", "1/2/2015", "31/12/2016", "31/02/2015", "29/02/2016", " 01/01/2015", "01/01/2015\n", "01-01-2015", "1/1/15", "01/13/2015",
             "", None, "31/12/2014", "01/01/2017", "01/01/12015"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    kept = [r.d for r in period_filter(df, "d", "2015-01-01", dt.date(2016, 12, 31), "DD/MM/YYYY").collect()]
    assert kept == ["01/01/2015", "1/2/2015", "31/12/2016", "29/02/2016"]
    assert [r.d for r in period_filter(df, "d", None, "2014-12-31", "DD/MM/YYYY").collect()] == ["31/12/2014"]
    assert period_filter(df, "d", fmt="DD/MM/YYYY").count() == len(texts)
    with pytest.raises(ValueError, match="unknown date column"):
        period_filter(df, "e", "2015-01-01")


def test_adjoining_periods_join(spark, small_dir):
    """Two periods give the rows of the joined one, repeats included, and the scan gets the years to look for."""
    first, second, both = (applications.applications_in_period(spark, small_dir, start=s, end=e) for s, e in (
        ("2015-01-01", "2015-06-30"), ("2015-07-01", "2016-12-31"), ("2015-01-01", "2016-12-31")))
    assert both.count() > 0 and both.where("date_value not between '2015-01-01' and '2016-12-31'").count() == 0
    assert sorted(map(str, first.unionAll(second).collect())) == sorted(map(str, both.collect()))
    assert "StringEndsWith(DATRANS,/2016)" in both._jdf.queryExecution().toString() or "StringEndsWith(DATRANS,2016)" in both._jdf.queryExecution().toString()


def test_checked_write_counts_broken_rows(spark):
    rows = [(1.0, 2.0, "x"), (float("nan"), 0.0, ""), (None, float("nan"), None), (float("inf"), -1.0, "Missing")]
    df = spark.createDataFrame(rows, "a double, w double, t string")
    rules = [("not_null", "a"), ("not_null", "t"), ("positive_weight", "w")]
    path = work_path(spark, "tests", uuid.uuid4().hex)
    assert [tuple(r) for r in checked_write(df, path, rules).collect()] == [
        ("not_null", "a", 4, 2, False), ("not_null", "t", 4, 1, False), ("positive_weight", "w", 4, 3, False)]
    assert spark.read.parquet(path).count() == 4
    with pytest.raises(BrokenRules, match=r"3 rules are broken: not_null of a \(2 rows\), not_null of t \(1 rows\), positive_weight of w"):
        checked_write(df, path + "-strict", rules, strict=True)
    assert [tuple(r)[2:] for r in checked_write(df.where("a = 7"), path + "-empty", rules, strict=True).collect()] == [(0, 0, True)] * 3


def test_model_table_is_checked_while_written(spark, small_dir):
    found = cleaning.check_model_table(spark, small_dir).collect()
    assert len(found) == 20 and {r.n_rows for r in found} == {cleaning.model_rows(spark, small_dir).count()}
    assert [r.rule for r in found].count("positive_weight") == 1


def test_models_learn_from_stored_columns_of_the_same_rows(spark, small_dir):
    from scorewright import presets as P
    from scorewright.plans import cleaning

    columns = [*P.KEY, "BP", *P.MODEL_DATES, *P.MODEL_NUMERIC, *P.CATEGORICAL]
    stored, derived = (rows(spark, small_dir).select(columns) for rows in (cleaning.modelling_rows, cleaning.model_rows))
    assert stored.count() > 0 and stored.exceptAll(derived).count() == derived.exceptAll(stored).count() == 0
    assert all("modelling_columns-" in f for f in stored.inputFiles())
