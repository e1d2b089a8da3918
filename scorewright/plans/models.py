"""Model jobs: splits and folds, the scoring-model training pipeline and its
bundle, baseline forests, early-stopped boosting and importances."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import presets as P
from scorewright.functions.expr import col
from scorewright.operators import evaluation as E
from scorewright.operators import modelling as M
from scorewright.operators import sampling as S
from scorewright.operators.filters import check_target_classes
from scorewright.plans import cleaning as PC
from scorewright.plans.common import data_key, output_path
from scorewright.session import materialize
from scorewright.sources.tables import require_columns

VERSION = "1.0.0"
_BUNDLES: dict[tuple, M.Bundle] = {}


def bundle_path(spark: SparkSession, data_dir: str, version: str = VERSION) -> str:
    return output_path(spark, data_dir, "bundles", f"model_v{version}")


def _hash_columns() -> list[str]:
    return [*P.KEY, "BP", *P.VAR_MODEL]


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded model window with the seeded 70 / 30 ``split`` column.

    Written once per session: hashing and ranking every row costs far more than reading it, and the model jobs
    pass over these rows many times."""
    return spark.read.parquet(PC._memo(spark, data_dir, "split_rows", lambda: _write_split(spark, data_dir)))


def _write_split(spark: SparkSession, data_dir: str) -> str:
    enc = PC.encoded(spark, data_dir)
    require_columns(enc, [*P.VAR_MODEL, "BP"])
    path = output_path(spark, data_dir, f"split_rows-{uuid.uuid4().hex}")
    S.stratified_split(enc, "BP", P.TEST_SHARE, P.SEED, _hash_columns()).write.parquet(path)
    return path


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).where(col("split") == "train")


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).where(col("split") == "test")


def fold_rows(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return S.stratified_folds(train_rows(spark, data_dir), k, "BP", P.SEED, _hash_columns())


def training_matrix(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Labelled rows of the split as model input, written once per session: key, ``BP``, ``split``, ``row``,
    ``fold`` (null for test rows), ``weight`` (classes balanced over the training rows) and the vector ``features``.

    ``row`` numbers the rows of each split and class in the order of a content hash. (split, BP, row)
    therefore names a row even where application keys repeat or are null, in this session and the next.
    """
    return spark.read.parquet(PC._memo(spark, data_dir, f"matrix_{k}", lambda: _write_matrix(spark, data_dir, k)))


def _write_matrix(spark: SparkSession, data_dir: str, k: int) -> str:
    split = split_rows(spark, data_dir).where("BP is not null")
    rows = S.hash_rank(S.row_hash(split, P.SEED, _hash_columns(), "fold"), ["split", "BP"], "_h")
    is_train = col("split") == "train"
    train = split.where(is_train)
    assembled = M.assembler(P.VAR_MODEL).transform(M.model_inputs(rows, P.VAR_MODEL, M.fill_values(train, P.VAR_MODEL)))
    path = output_path(spark, data_dir, f"training_matrix-{uuid.uuid4().hex}")
    assembled.select(*P.KEY, col("BP").cast("int"), "split", F.col("_rank").cast("bigint").alias("row"),
                     F.when(is_train, F.col("_rank") % k).cast("int").alias("fold"),
                     (F.lit(train.count() / 2) / F.col("_size")).alias("weight"), "features").write.parquet(path)
    return path


# ---------------------------------------------------------------- registered jobs

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, class-preserving 70 / 30 split of the encoded model window."""
    return split_rows(spark, data_dir).select(*P.KEY, "BP", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced folds of the training rows."""
    return fold_rows(spark, data_dir).select(*P.KEY, "BP", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good-class weight candidates and balanced weights from the train labels."""
    return S.class_weights(train_rows(spark, data_dir), "BP")


def _fit_scoring_model(spark: SparkSession, data_dir: str, version: str = VERSION,
                       features: list[str] | None = None, **params) -> M.Bundle:
    features = list(features or P.VAR_MODEL)
    enc = PC.encoded(spark, data_dir)
    require_columns(enc, [*features, "BP"])
    check_target_classes(enc, "BP")
    split = split_rows(spark, data_dir).select(*P.KEY, "BP", *[col(f) for f in P.VAR_MODEL], "split").persist()
    try:
        n = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
        train = split.where(col("split") == "train")
        test = split.where(col("split") == "test")
        fills = M.fill_values(train, features)
        model = M.boosted_trees(features, "BP", **params).fit(
            M.in_even_parts(M.learner_inputs(train, features, fills), n.get("train", 0)))
        meta = M.BundleMeta(model_version=version, model_type="spark_gbt", var_model=features,
                            dtypes={f: "float" for f in features}, threshold=P.EVAL_THRESHOLD, fills=fills)
        bundle = M.Bundle(meta, model, PC.preprocessor(spark, data_dir))
        # Scored once; the evaluations below each read the scores several times.
        scores = materialize(bundle.score(split, keep=["BP", "split"]).select("BP", "split", "probability_good_payer"))
        s_test, s_train = (scores.where(col("split") == side) for side in ("test", "train"))
        auc = E.auc_table(s_test, "probability_good_payer", "BP").first()
        q = E.threshold_report(s_test, "probability_good_payer", "BP", [P.EVAL_THRESHOLD]).first()
        psi = E.psi_table(s_train, s_test, "probability_good_payer").first()
        meta.metrics = dict(n_train=n.get("train", 0), n_test=n.get("test", 0), auc=auc["auc"], gini=auc["gini"],
                            precision=q["precision"], recall=q["recall"], psi=psi["psi"] if psi else None,
                            threshold=P.EVAL_THRESHOLD)
        path = bundle_path(spark, data_dir, version)
        bundle.save(spark, path)
        # The scored snapshot: monitoring-window features plus score, or the
        # test split when that window is empty.
        mon = PC.encoded(spark, data_dir, "monitoring")
        snap_src = mon if mon.limit(1).count() > 0 else test
        snap = bundle.score(snap_src, keep=[*P.KEY, *features]).withColumnRenamed("probability_good_payer", "score")
        snap.drop("prediction", "threshold", "model_version").write.mode("overwrite").parquet(f"{path}/snapshot")
        return bundle
    finally:
        split.unpersist()


def scoring_bundle(spark: SparkSession, data_dir: str, version: str = VERSION,
                   features: list[str] | None = None) -> M.Bundle:
    """The stored bundle of a version for this data folder, trained once (on
    the given ordered features) if absent."""
    k = (spark.sparkContext.applicationId, data_key(data_dir), version)
    if k in _BUNDLES:
        return _BUNDLES[k]
    try:
        b = M.Bundle.load(spark, bundle_path(spark, data_dir, version))
    except FileNotFoundError:
        b = _fit_scoring_model(spark, data_dir, version, features)
    _BUNDLES[k] = b
    return b


def train_scoring_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the scoring model end to end and write its versioned bundle and
    scored snapshot; returns the evaluation row."""
    b = _fit_scoring_model(spark, data_dir, VERSION)
    _BUNDLES[(spark.sparkContext.applicationId, data_key(data_dir), VERSION)] = b
    m = b.meta.metrics
    return spark.createDataFrame(
        [(VERSION, m["n_train"], m["n_test"], m["auc"], m["gini"], m["precision"], m["recall"], m["psi"],
          m["threshold"])],
        "model_version string, n_train bigint, n_test bigint, auc double, gini double, precision double, "
        "recall double, psi double, threshold double")


def out_of_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored model on the monitoring window: one row per application month and a
    total row (month null) that says whether the model passes the release limits.

    Stability compares with the model's scores of its training rows."""
    bundle = scoring_bundle(spark, data_dir)
    score = F.col("probability_good_payer").alias("score")
    # Scored once; the evaluations below each read the scores.
    scored = materialize(bundle.score(PC.encoded(spark, data_dir, "monitoring"), keep=["Gen_Demande", "BP"]).select(
        F.col("Gen_Demande").cast("string").alias("period"), "BP", score))
    expected = bundle.score(train_rows(spark, data_dir)).select(score)
    counts = [F.count(F.lit(1)).alias("n"), F.count_if(col("BP") == 0).alias("n_bad"),
              F.avg((col("BP") == 1).cast("int")).alias("good_rate"), F.avg("score").alias("mean_score")]
    total = F.lit("total").alias("period")
    basic = scored.groupBy("period").agg(*counts).unionByName(scored.agg(*counts).select(total, "*"))
    rows = scored.unionByName(scored.withColumn("period", total))
    auc = E.auc_table(rows, "score", "BP", by=["period"]).select("period", "auc", "gini")
    quality = E.threshold_report(rows, "score", "BP", [P.EVAL_THRESHOLD], by=["period"]).select("period", "precision", "recall")
    psi = E.psi_table(expected, rows, "score", by=["period"], expected_by=[]).select("period", "psi")
    out = basic.join(auc, "period", "left").join(quality, "period", "left").join(psi, "period", "left")
    passes = F.coalesce((F.col("auc") >= P.RELEASE_AUC) & (F.col("psi") < P.RELEASE_PSI), F.lit(False))
    is_total = F.col("period") == "total"
    return out.select(F.when(~is_total, F.col("period")).cast("date").alias("month"), "n", "n_bad", "good_rate", "mean_score",
                      "auc", "gini", "precision", "recall", "psi", F.when(is_total, passes).alias("passed"))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline forest on the training rows; train and test AUC and Gini."""
    split = split_rows(spark, data_dir).persist()
    try:
        train = split.where(col("split") == "train")
        fills = M.fill_values(train, P.VAR_MODEL)
        model = M.random_forest(P.VAR_MODEL, "BP").fit(M.in_even_parts(M.learner_inputs(train, P.VAR_MODEL, fills), train.count()))
        scored = M.probability_good(M.model_inputs(split, P.VAR_MODEL, fills), model)
        auc = E.auc_table(scored, "probability_good_payer", "BP", by=["split"]).collect()
        a = {r["split"]: r["auc"] for r in auc}
    finally:
        split.unpersist()
    tr, te = a.get("train"), a.get("test")
    return spark.createDataFrame(
        [("rf_baseline", tr, None if tr is None else 2 * tr - 1, te, None if te is None else 2 * te - 1)],
        "model string, train_auc double, train_gini double, test_auc double, test_gini double")


def _gbt(n_trees: int):
    return M.boosted_trees(P.VAR_MODEL, "BP", maxIter=n_trees, stepSize=0.1, maxDepth=3, subsamplingRate=0.8,
                           featureSubsetStrategy="all", minInstancesPerNode=1, minInfoGain=0.0)


def _prefix_aucs(rows: DataFrame, model, sizes: Sequence[int]) -> dict[int, float | None]:
    """AUC of the first n trees of the fitted ensemble for each n in ``sizes``, from one pass: each tree scores
    the rows once and the weighted predictions are summed up. AUC is rank-based, so these margins order rows
    exactly as the probabilities would."""
    gbt, last = model.stages[-1], max(sizes)
    rows = model.stages[0].transform(rows).select("BP", "features")
    for i, t in enumerate(gbt.trees[:last]):
        rows = t.setPredictionCol(f"_t{i}").transform(rows)

    @F.pandas_udf("array<double>")
    def running_sums(values: pd.Series) -> pd.Series:
        return values.map(np.cumsum)

    sums = rows.select("BP", running_sums(F.array(*[F.col(f"_t{i}") * float(w) for i, w in enumerate(gbt.treeWeights[:last])])).alias("_sums"))
    long = sums.withColumn("_trees", F.explode(F.array(*map(F.lit, sizes)))).select("BP", "_trees", F.element_at("_sums", F.col("_trees")).alias("_margin"))
    return {r["_trees"]: r["auc"] for r in E.auc_of_groups(long, "_margin", "BP", ["_trees"]).collect()}


def best_prefix(aucs: dict[int, float], budget: int, patience: int, tol: float) -> tuple[int, float, int | None]:
    """The tree count with the largest AUC, that AUC, and where training stops (None: not yet).

    Only a gain above ``tol`` renews the patience; smaller gains still count as the best."""
    best_n, best_auc, gain_n, gain_auc = 0, -1.0, 0, -1.0
    for n in range(1, budget + 1):
        a = aucs.get(n)
        if a is not None and a > best_auc:
            best_n, best_auc = n, a
        if a is not None and a > gain_auc + tol:
            gain_n, gain_auc = n, a
        if n - gain_n >= patience:
            return best_n, best_auc, n
    return best_n, best_auc, None


def train_boosted_early_stop(spark: SparkSession, data_dir: str, max_trees: int = 1000, patience: int = 10,
                             tol: float = 1e-4) -> DataFrame:
    """Boosting on 80% row subsamples that stops once validation AUC has not
    improved by more than ``tol`` for ``patience`` trees, keeping the trees up
    to the best one.

    A stratified 15% slice of the train rows is held out for validation; the
    test rows are never used for stopping. The ensemble is refitted with a
    doubling tree budget. A seeded fit reproduces its first trees, so each pass
    over the validation rows reads the AUC of the new ones only, and the kept
    trees are the first ones of the last fit."""
    split = split_rows(spark, data_dir)
    train = split.where(col("split") == "train").drop("split")
    test = split.where(col("split") == "test")
    tv = S.stratified_split(train, "BP", 0.15, P.SEED, _hash_columns())
    fits = tv.where(col("split") == "train")
    fills = M.fill_values(fits, P.VAR_MODEL)
    fit_in = M.in_even_parts(M.learner_inputs(fits, P.VAR_MODEL, fills), fits.count()).persist()
    valid_in = M.model_inputs(tv.where(col("split") == "test"), P.VAR_MODEL, fills).persist()
    try:
        budget, aucs = patience, {}
        while True:
            model = _gbt(budget).fit(fit_in)
            aucs |= _prefix_aucs(valid_in, model, range(len(aucs) + 1, budget + 1))
            best_n, best_auc, stop = best_prefix(aucs, budget, patience, tol)
            if stop is not None or budget >= max_trees:
                break
            budget = min(max_trees, budget * 2)
        best_n = max(best_n, 1)
        test_auc = _prefix_aucs(M.model_inputs(test, P.VAR_MODEL, fills), model, [best_n]).get(best_n)
    finally:
        fit_in.unpersist()
        valid_in.unpersist()
    return spark.createDataFrame([(best_n, float(best_auc), test_auc, None if test_auc is None else 2 * test_auc - 1)],
                                 "n_trees int, valid_auc double, test_auc double, test_gini double")


def impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest importances (mean impurity decrease share) on all encoded
    modelling rows, ranked."""
    enc = PC.encoded(spark, data_dir)
    fills = M.fill_values(enc, P.VAR_MODEL)
    model = M.random_forest(P.VAR_MODEL, "BP").fit(M.in_even_parts(M.learner_inputs(enc, P.VAR_MODEL, fills), enc.count()))
    imp = model.stages[-1].featureImportances.toArray().tolist()
    rows = sorted(zip(P.VAR_MODEL, imp), key=lambda x: (-x[1], x[0]))
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")
