"""Reports and learned tables against plain Python over the same rows."""

import datetime as dt
import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from scorewright import presets as P
from scorewright.plans import cleaning, models, monitoring, profiling, scorecards, scoring
from scorewright.plans.common import engineered
from scorewright.sources.tables import SNAPSHOT_FEATURES, read_table

KEY = P.KEY


def plain(value):
    """Missing numbers as None, so that rows compare."""
    return None if value is None or isinstance(value, float) and math.isnan(value) else value


def same_rows(found, wanted):
    """Rows in any order, numbers up to rounding."""
    def ordered(rows):
        return sorted((tuple(map(plain, r)) for r in rows),
                      key=lambda r: [(x is not None, f"{x:.7g}" if isinstance(x, float) else str(x)) for x in r])

    found, wanted = ordered(found), ordered(wanted)
    assert len(found) == len(wanted)
    for f, w in zip(found, wanted):
        assert all(a == b or None not in (a, b) and not isinstance(a, (str, dt.date)) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                   for a, b in zip(f, w, strict=True)), (f, w)


def quantile(values, p):
    v = sorted(values)
    at = p * (len(v) - 1)
    low, high = v[math.floor(at)], v[math.ceil(at)]
    return low if low == high else (math.ceil(at) - at) * low + (at - math.floor(at)) * high


def bins(values, q):
    """Merged equal-frequency edges, and the right-closed bin of each value."""
    edges = sorted({quantile(values, i / q) for i in range(q + 1)})
    return edges, [sum(e < v for e in edges[1:-1]) for v in values]


def stability(expected, actual):
    edges, inside = bins(expected, min(P.PSI_BINS, max(2, len(set(expected)))))
    if len(edges) <= 2:
        return 0.0
    total = 0.0
    there = [sum(e < v for e in edges[1:-1]) for v in actual]
    for b in range(len(edges) - 1):
        e, a = (x.count(b) / len(x) or P.PSI_EPS for x in (inside, there))
        total += (e - a) * math.log(e / a)
    return total


def auc(scores, good):
    g, b = ([s for s, y in zip(scores, good) if y == k] for k in (1, 0))
    return np.mean([(x > y) + (x == y) / 2 for x in g for y in b]) if g and b else None


@pytest.fixture(scope="module")
def cleaned(spark, small_dir):
    return cleaning.cleaned(spark, small_dir).toPandas()


@pytest.fixture(scope="module")
def eligible(cleaned):
    c = cleaned
    return c[(c.Flag_Finance == 1) & (c.Fraudeur != 1) & (c.Flag_Actif != 0) & (c.Horizon_Activ <= 4) & c.Gen_Demande.notna()]


@pytest.fixture(scope="module")
def window(eligible):
    return eligible[eligible.Gen_Demande.between(*P.MODEL_WINDOW)]


def test_windows_hold_the_eligible_rows(spark, small_dir, eligible):
    wanted = [(name, *r) for name, span in (("model", P.MODEL_WINDOW), ("monitoring", P.MONITORING_WINDOW))
              for r in eligible[eligible.Gen_Demande.between(*span)][[*KEY, "Gen_Demande", "BP"]].itertuples(index=False)]
    assert wanted
    same_rows(cleaning.build_model_tables(spark, small_dir).collect(), wanted)


def fences(values):
    q1, median, q3 = (quantile(values, p) for p in (0.25, 0.5, 0.75))
    return q1, median, q3, q1 - 2 * (q3 - q1), q3 + 2 * (q3 - q1)


def test_learned_state_and_what_it_does_to_the_rows(spark, small_dir, window):
    state, numbers = [], {}
    for c in P.MODEL_NUMERIC:
        f = fences(window[c].dropna().astype(float))
        numbers[c] = f
        state.append((c, None, *f, None, None, None))
    dummies = {}
    for c in P.CATEGORICAL:
        share = window[c].fillna("Missing").value_counts(normalize=True).to_dict()
        rare = {lv for lv, s in share.items() if s < 0.05}
        kept = sorted((share.keys() - rare) | ({"others"} if rare else set()))
        rows = {**{lv: (s, lv in rare) for lv, s in share.items()}, **({"others": (sum(share[x] for x in rare), False)} if rare else {})}
        state += [(c, lv, *[None] * 5, s, r, None if r or lv == kept[0] else f"{c}_{lv}") for lv, (s, r) in rows.items()]
        level = window[c].fillna("Missing").map(lambda x: "others" if x in rare else x)
        dummies |= {f"{c}_{lv}": (level == lv).astype(float) for lv in kept[1:]}
    same_rows(cleaning.fit_preprocessor(spark, small_dir).collect(), state)

    values = window[P.MODEL_NUMERIC].astype(float)
    encoded = pd.concat([window[[*KEY, "BP", *P.MODEL_DATES]], values.apply(lambda v: v.clip(*numbers[v.name][3:])), pd.DataFrame(dummies)], axis=1)
    found = cleaning.apply_preprocessor(spark, small_dir)
    same_rows(found.collect(), encoded[found.columns].astype(object).where(encoded.notna(), None).itertuples(index=False))

    to_median = values.apply(lambda v: v.mask((v < numbers[v.name][3]) | (v > numbers[v.name][4]), numbers[v.name][1]))
    same_rows(cleaning.outliers_to_median(spark, small_dir).collect(), pd.concat([window[KEY], to_median], axis=1).itertuples(index=False))


def test_information_value_of_every_candidate(spark, small_dir, window):
    wanted = []
    for v in scorecards.IV_NUMERIC + scorecards.IV_TEXT:
        rows = window[window[v].notna()]
        numeric = v in scorecards.IV_NUMERIC
        level = bins(rows[v].astype(float).tolist(), 10)[1] if numeric and len(rows) else rows[v].tolist()
        good, bad = (rows.BP == 1).tolist(), (rows.BP == 0).tolist()
        n_good, n_bad, iv, parts, cg, cb = sum(good), sum(bad), 0.0, [], 0.0, 0.0
        for b in sorted(set(level)):
            g, d = (sum(y for x, y in zip(level, of) if x == b) for of in (good, bad))
            iv += (g / n_good - d / n_bad) * math.log((g + 0.5) / (n_good + 0.5) / ((d + 0.5) / (n_bad + 0.5)))
            parts.append((2 * cb + d / n_bad - 2 * cg - g / n_good) * d / n_bad)
            cg, cb = cg + g / n_good, cb + d / n_bad
        wanted.append((v, "numeric" if numeric else "text", len(set(level)), iv if level else None, abs(sum(parts)) if numeric and level else None))
    wanted.sort(key=lambda r: (r[3] is None, -(r[3] or 0), r[0]))
    same_rows(scorecards.information_value_ranking(spark, small_dir).collect(), [(*r, i + 1) for i, r in enumerate(wanted)])


def test_risk_of_each_cut(spark, small_dir, cleaned):
    wanted = []
    for v, q in (("Ressource", 5), ("Age_Tit", 7), ("CSP_Tit", 0)):
        # Cleaning names missing levels, so no occupation is null.
        rows = cleaned[cleaned[v].notna()]
        edges, level = bins(rows[v].astype(float).tolist(), q) if q else (None, rows[v].tolist())
        bad = (1 - rows.BP).tolist()
        for i, b in enumerate(range(len(edges) - 1) if q else sorted(set(level))):
            mine = [y for x, y in zip(level, bad) if x == b]
            wanted.append((v, i, *(edges[i: i + 2] if q else (None, None)), len(mine), len(mine) / len(rows),
                           round(sum(mine) / len(mine), 3) if mine else None, sum(bad) / len(rows)))
    same_rows(scorecards.risk_by_cut(spark, small_dir).drop("label").collect(), wanted)


def test_weights_balance_the_classes(spark, small_dir):
    train = [r.BP for r in models.stratified_split(spark, small_dir).where("split = 'train'").collect()]
    pos, neg = train.count(1), train.count(0)
    assert pos and neg
    same_rows(models.class_weights(spark, small_dir).collect(), [
        ("positive_weight", "one", 1.0), ("positive_weight", "ratio", round(neg / pos, 2)), ("positive_weight", "sqrt_ratio", round(math.sqrt(neg / pos), 2)),
        ("balanced", "class_0", len(train) / 2 / neg), ("balanced", "class_1", len(train) / 2 / pos)])


def test_monitoring_of_logged_scores(spark, small_dir):
    labels = engineered(spark, small_dir).select("TDPRNCONT", "TDPRNDT", "BP").toPandas().dropna().groupby(["TDPRNCONT", "TDPRNDT"]).BP.min()
    log = read_table(spark, small_dir, "score_log").toPandas()
    log["good"] = [labels.get((a, b)) for a, b in zip(log.TDPRNCONT, log.TDPRNDT)]
    log["month"] = [t.date().replace(day=1) for t in log.scored_at]
    known = log[log.score.notna() & log.good.notna()]
    live = log[log.channel.isin(["online", "shadow"])]
    report, first = [], {}
    for (version, month), g in live.groupby(["model_version", "month"]):
        s = g[g.score.notna()]
        k = s[s.good.notna()]
        clipped = s.score.clip(0, 1).tolist()
        if clipped:
            first.setdefault(version, clipped)
        report.append((version, month, len(g), len(s), s.score.mean(), (s.score >= s.threshold).mean(), len(k), auc(k.score, k.good),
                       stability(first[version], clipped) if clipped else None))
    same_rows(monitoring.monthly_monitoring_report(spark, small_dir).collect(), report)

    gini = {v: 2 * a - 1 for v, g in known.groupby("model_version") if (a := auc(g.score, g.good)) is not None}
    base, board = gini.get("1.0.0"), []
    for v, value in gini.items():
        s = live[(live.model_version == v) & live.score.notna()]
        early, late = (s[(s.scored_at >= a) & (s.scored_at < b)].score.clip(0, 1).tolist() for a, b in (monitoring.EARLY, monitoring.LATE))
        board.append((v, value, 100 * (value - base) / abs(base) if base else None, stability(early, late) if early and late else None))
    found = monitoring.model_leaderboard(spark, small_dir).collect()
    same_rows(found, board)
    assert [r.model_version for r in found] == sorted(gini, key=lambda v: (-gini[v], v))


def test_feature_drift_by_month(spark, small_dir):
    snapshot = scoring._snapshot(spark, small_dir).toPandas()
    records = scoring.accepted_records(spark, small_dir).toPandas()
    records["month"] = [t.date().replace(day=1) for t in records.received_at]
    wanted = []
    for f, stored in zip(P.VAR_MODEL, SNAPSHOT_FEATURES):
        expected = [float(x) for x in snapshot[stored] if np.isfinite(x)]
        edges, _ = bins(expected, min(10, max(2, len(set(expected)))))
        for month, g in records.groupby("month"):
            actual = [x for x in g[f] if np.isfinite(x)]
            if actual:
                wanted.append((f, month, len(expected), len(actual), max(len(edges) - 1, 1), stability(expected, actual)))
    same_rows(scoring.drift_report(spark, small_dir).collect(), wanted)


def test_trained_model_reports_what_its_scores_give(spark, small_dir):
    (row,) = models.train_scoring_model(spark, small_dir).collect()
    bundle = models.scoring_bundle(spark, small_dir)
    train, test = (bundle.score(rows(spark, small_dir), keep=["BP"]).toPandas() for rows in (models.train_rows, models.test_rows))
    assert (row.n_train, row.n_test) == (len(train), len(test))
    assert row.n_test == sum(round(0.3 * n) for n in pd.concat([train, test]).BP.value_counts())
    said = test[test.probability_good_payer >= 0.5]
    same_rows([row[3:8]], [(
        (a := auc(test.probability_good_payer, test.BP)), 2 * a - 1, said.BP.mean() if len(said) else 0.0, said.BP.sum() / test.BP.sum(),
        stability(train.probability_good_payer.tolist(), test.probability_good_payer.tolist()))])


def test_approximate_profiles_stay_within_their_error(spark, small_dir):
    rows = engineered(spark, small_dir).select(P.NUMERIC_FEATURES).toPandas()
    for r in profiling.approx_quantile_fences(spark, small_dir).collect():
        values = sorted(rows[r.column].dropna())
        assert r.n == len(values) and (r.lower, r.upper) == pytest.approx((r.q1 - 2 * (r.q3 - r.q1), r.q3 + 2 * (r.q3 - r.q1)))
        for found, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            first, last = np.searchsorted(values, found, "left") + 1, np.searchsorted(values, found, "right")  # ranks of the value
            slack = max(1, 0.001 * len(values))
            assert first <= last and first - slack <= p * len(values) <= last + slack, (r.column, p)
    raw = read_table(spark, small_dir, "applications").toArrow().to_pydict()  # pandas would round long card numbers
    held = {c: [x for x in values if plain(x) is not None] for c, values in raw.items()}
    found = profiling.approx_column_profile(spark, small_dir).collect()
    assert {r.column: (r.n_rows, r.n_null) for r in found} == {c: (len(v), len(v) - len(held[c])) for c, v in raw.items()}
    for r in found:
        distinct = len(set(held[r.column]))
        assert abs(r.n_distinct_approx - distinct) <= (1 if distinct < 20 else 0.05 * distinct), r
