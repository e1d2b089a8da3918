"""The lowest cut-off within a risk limit, held against trying every score."""

import random

import pytest

from scorewright.operators.evaluation import lowest_cutoff
from scorewright.plans import monitoring


def by_trying(rows, limit):
    n_bad = sum(b for _, b in rows)
    for t in [*sorted({s for s, _ in rows}), None]:
        kept = [b for s, b in rows if t is not None and s >= t]
        if t is None or sum(kept) / len(kept) <= limit:
            good, bad = len(rows) - n_bad, sum(kept)
            return (len(rows), n_bad, t, len(kept), bad / len(kept) if kept else None,
                    (good - len(kept) + bad) / good if good else None, (n_bad - bad) / n_bad if n_bad else None)


def test_cutoffs_match_trying_every_score(spark):
    rng = random.Random(2)
    groups = {f"v{i}": [(rng.randrange(30) / 30, int(rng.random() < 0.1)) for _ in range(150)] for i in range(6)}
    groups |= {"exact": [(0.5, int(i < 3)) for i in range(100)], "all bad": [(0.5, 1)] * 3, "all good": [(0.1, 0), (0.9, 0)]}
    df = spark.createDataFrame([(g, *r) for g, rows in groups.items() for r in rows] + [("v0", None, 1)], "g string, s double, bad int")
    found = {r.g: tuple(r)[1:] for r in lowest_cutoff(df, "s", "bad", 0.03, ["g"]).collect()}
    assert found == {g: pytest.approx(by_trying(rows, 0.03)) for g, rows in groups.items()}


def test_a_higher_limit_never_raises_the_cutoff(spark, small_dir):
    low, high = ({r.model_version: r for r in monitoring.choose_cutoff(spark, small_dir, x).collect()} for x in (0.03, 0.06))
    assert low.keys() == high.keys() and low
    assert all(low[v].cutoff is None or high[v].cutoff <= low[v].cutoff for v in low)
