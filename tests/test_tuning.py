"""Model selection: stored trials, search, stacking and feature elimination, on small budgets."""

import uuid

import pytest

from scorewright.operators import modelling as M

BUDGET = dict(n_iter=2, k=3, min_trees=3, max_trees=5)


def test_early_stop_reports_the_largest_auc():
    from scorewright.plans.models import best_prefix

    aucs = {1: 0.7, 2: 0.8, 3: 0.8004, 4: 0.8002, 5: 0.79}
    assert best_prefix(aucs, 5, patience=3, tol=0.001) == (3, 0.8004, 5)
    assert best_prefix(aucs, 3, patience=3, tol=0.001) == (3, 0.8004, None)


def test_learners_get_even_parts_that_fit_a_task(spark):
    one = spark.range(1000).coalesce(1)
    parts = M.in_even_parts(one, 1000, part_rows=100)
    assert parts.rdd.getNumPartitions() == 10 and max(parts.rdd.glom().map(len).collect()) <= 110
    assert M.in_even_parts(spark.range(1000).repartition(200), 1000).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert M.in_even_parts(one, 1000, part_rows=10_000).rdd.getNumPartitions() == 1


def test_first_trees_score_like_a_model_of_their_own(spark):
    from scorewright.operators import evaluation as E
    from scorewright.plans import models

    rows = spark.range(400).selectExpr("cast(id % 7 > 2 or id % 5 = 0 as int) as BP", "double(id % 7) as a", "double(id % 5) as b", "double(id % 11) as c")
    fit = lambda n: M.boosted_trees(["a", "b", "c"], maxIter=n, maxDepth=2, minInstancesPerNode=1, minInfoGain=0.0)
    inputs = M.model_inputs(rows, ["a", "b", "c"], dict.fromkeys("abc", 0.0)).persist()
    found = models._prefix_aucs(inputs, fit(6).fit(inputs), [2, 4])
    own = {n: E.auc_table(M.probability_good(inputs, fit(n).fit(inputs)), "probability_good_payer", "BP").first().auc for n in (2, 4)}
    assert found == pytest.approx(own)
