"""Explanation laws with a fixed closed-form scorer on rows built here."""

import math
import random

from pyspark.sql import functions as F


def _scorer(df, keep):
    # A fixed scorer that only looks at feature a.
    return df.select(*[F.col(c) for c in keep], (1 / (1 + F.exp(-F.col("a")))).alias("probability_good_payer"))


def _rows(spark, n=300):
    rnd = random.Random(11)
    rows = []
    for i in range(n):
        a = rnd.gauss(0, 1)
        y = int(rnd.random() < 1 / (1 + math.exp(-2 * a)))
        rows.append((i, "s1" if i % 2 else "s2", a, rnd.gauss(0, 1), y))
    return spark.createDataFrame(rows, "id long, set string, a double, b double, y int")


def test_packed_scores_give_the_auc_of_counted_ones(spark):
    """Groups with a null key, a single class and tied, missing and unlabelled scores, compared in ranges."""
    from scorewright.operators import evaluation as E

    rnd = random.Random(5)
    rows = [(g, i % 3, rnd.choice([None, float("nan"), 0.5, *[rnd.gauss(0, 1) for _ in range(5)]]), rnd.choice([0, 1, 1, None]))
            for g in ("a", None, "b") for i in range(200)] + [("one class", 0, 0.3, 1)]
    df = spark.createDataFrame(rows, "g string, rep int, s double, y int")
    expected = {(r.g, r.rep): r.auc for r in E.auc_table(df, "s", "y", by=["g", "rep"]).collect()}
    for edges in ([], [-0.4, 0.5, 0.9]):
        assert {(r.g, r.rep): r.auc for r in E.auc_of_groups(df, "s", "y", ["g", "rep"], edges).collect()} == expected
    assert len(expected) == 10 and expected["one class", 0] is None
