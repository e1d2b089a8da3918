"""Review queue and decoded snapshot rows on a small snapshot written here."""

import os
import tempfile

from scorewright.plans import scoring
from scorewright.sources.tables import REFERENCE_SNAPSHOT, SNAPSHOT_FEATURES


def _snapshot_dir(spark, scores, version="1.2.0"):
    folder = tempfile.mkdtemp(prefix="snapshot-")
    rows = []
    for i, s in enumerate(scores):
        feats = [0.0] * len(SNAPSHOT_FEATURES)
        feats[SNAPSHOT_FEATURES.index("MCLFCHAB1_P")] = 1.0 if i % 2 else 0.0
        feats[SNAPSHOT_FEATURES.index("CSP_Tit_Managerial_position")] = 1.0
        feats[SNAPSHOT_FEATURES.index("Age_Tit")] = float("nan") if i == 0 else 30.0 + i
        rows.append((100 - i, version, *feats, s))
    spark.createDataFrame(rows, REFERENCE_SNAPSHOT).write.parquet(os.path.join(folder, "reference_snapshot.parquet"))
    return folder


def test_review_queue_moves_two_bad_rows_first(spark):
    d = _snapshot_dir(spark, [0.99, 0.2, 0.95, 0.3, 0.1])
    out = sorted(scoring.review_queue(spark, d).collect(), key=lambda r: r["position"])
    # snapshot_row runs 100, 99, ..., 96; bad rows (score < 0.915) are 99, 97, 96.
    assert [r["snapshot_row"] for r in out] == [96, 97, 98, 99, 100]
    assert [r["pred"] for r in out] == [0, 0, 1, 0, 1]
    assert [r["has_more"] for r in out] == [True, True, True, True, False]
    assert all(r["n_rows"] == 5 for r in out)


def test_review_queue_keeps_order_with_one_bad_row(spark):
    d = _snapshot_dir(spark, [0.99, 0.2, 0.95])
    out = sorted(scoring.review_queue(spark, d).collect(), key=lambda r: r["position"])
    assert [r["snapshot_row"] for r in out] == [98, 99, 100]


def test_decode_labels(spark):
    d = _snapshot_dir(spark, [0.99, 0.2])
    out = {r["snapshot_row"]: r for r in scoring.decode_one_hot(spark, d).collect()}
    assert out[100]["housing"] == "Autre" and out[99]["housing"] == "Propriétaire"
    assert out[100]["occupation"] == "Position managériale"
    assert out[100]["Age_Tit"] is None
    assert out[100]["outcome"] == "Potentiel bon payeur" and out[99]["outcome"] == "Potentiel mauvais payeur"
