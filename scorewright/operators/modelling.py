"""Tree models on Spark ML, the versioned model bundle, and scoring.

A bundle is a folder holding one fitted ``PipelineModel``, from the raw application
to the decision, and a one-row metadata table: ordered features, input types, fill
values, threshold and metrics. Scoring is one shuffle-free projection: fill,
assemble, predict, threshold.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright import presets as P
from scorewright.functions.expr import col, finite_or_null
from scorewright.functions.quantiles import exact_quantiles
from scorewright.operators.cleaning import PreprocessorModel, PreprocessorState
from scorewright.operators.stages import (DecideCredit, EncodeApplicationsModel, EngineerFeatures, FillFeatures, model_inputs,
                                          probability_good, safe_name)

PART_ROWS = 100_000  # a forest keeps about a KB per row


def fill_values(train: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Median of the finite training values of each feature (0 when none):
    the value a null or infinite input takes before the trees see it."""
    finite = train.select(*[finite_or_null(col(f).cast("double")).alias(safe_name(f)) for f in features])
    qs = exact_quantiles(finite, [safe_name(f) for f in features], [0.5])
    return {f: (qs[safe_name(f)][0] if qs[safe_name(f)][0] is not None else 0.0) for f in features}


def learner_inputs(df: DataFrame, features: Sequence[str], fills: dict[str, float], label: str = P.LABEL) -> DataFrame:
    """The columns of :func:`model_inputs` that a learner reads, and the label."""
    return model_inputs(df, features, fills).select(label, *[safe_name(f) for f in features])


def in_even_parts(df: DataFrame, rows: int, part_rows: int = PART_ROWS) -> DataFrame:
    """``df``, which holds about ``rows`` rows, dealt out evenly for a learner that passes over it hundreds of times.

    Each pass has a fixed cost per partition, and its shuffle one per pair of partitions, so there are no more than the
    rows need and the cluster runs at once. None holds much more than ``part_rows`` rows. Partitions that fit stay."""
    slots, now = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    wanted = max(slots, math.ceil(rows / part_rows))
    return df if now <= 2 * wanted and rows <= part_rows / 10 * now else df.repartition(wanted)


def assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=[safe_name(f) for f in features], outputCol="features", handleInvalid="error")


def boosted_trees(features: Sequence[str], label: str = P.LABEL, **params) -> Pipeline:
    """Logistic boosted trees; defaults are the scoring model's settings."""
    return Pipeline(stages=[assembler(features), boosted_classifier(label, **params)])


def boosted_classifier(label: str = P.LABEL, **params) -> GBTClassifier:
    """The learner of :func:`boosted_trees`, for rows that hold the vector ``features`` already."""
    return GBTClassifier(**{"featuresCol": "features", "labelCol": label, "lossType": "logistic", **P.BOOSTING, **params})


def random_forest(features: Sequence[str], label: str = P.LABEL, **params) -> Pipeline:
    return Pipeline(stages=[assembler(features), forest_classifier(label, **params)])


def forest_classifier(label: str = P.LABEL, **params) -> RandomForestClassifier:
    """The learner of :func:`random_forest`, for rows that hold the vector ``features`` already."""
    return RandomForestClassifier(**{"featuresCol": "features", "labelCol": label, **P.FOREST, **params})


def split_values(model: PipelineModel, features: Sequence[str]) -> dict[str, list[float]]:
    """The values at which the trees of a fitted pipeline split each feature; rows with x <= value go left."""
    found = set(re.findall(r"feature (\d+) <= ([^\s)]+)", model.stages[-1].toDebugString))
    return {f: sorted(float(v) for k, v in found if int(k) == i) for i, f in enumerate(features)}


@dataclass
class BundleMeta:
    model_version: str
    model_type: str
    var_model: list
    dtypes: dict
    threshold: float
    fills: dict
    metrics: dict = field(default_factory=dict)
    has_preprocessor: bool = True
    created_at: str = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat())


class Bundle:
    """A stored model version: pipeline, preprocessing state and metadata."""

    def __init__(self, meta: BundleMeta, model: PipelineModel, preprocessor: PreprocessorModel | None):
        self.meta, self.model, self.preprocessor = meta, model, preprocessor

    @property
    def features(self) -> list[str]:
        return list(self.meta.var_model)

    def pipeline(self) -> PipelineModel:
        """All stages from the raw application to the decision; without a preprocessor, from the encoded one."""
        prepare = [EngineerFeatures(), EncodeApplicationsModel(self.preprocessor.state.to_json())] if self.preprocessor else []
        fills = {f: self.meta.fills[f] for f in self.features}
        return PipelineModel([*prepare, FillFeatures(fills), *self.model.stages, DecideCredit(float(self.meta.threshold), self.meta.model_version)])

    def save(self, spark: SparkSession, path: str) -> None:
        self.meta.has_preprocessor = self.preprocessor is not None
        self.pipeline().write().overwrite().save(f"{path}/pipeline")
        spark.createDataFrame([(json.dumps(asdict(self.meta)),)], "meta string").coalesce(1) \
            .write.mode("overwrite").json(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Bundle:
        """Read a stored bundle; FileNotFoundError when the folder holds none."""
        try:
            meta = BundleMeta(**json.loads(spark.read.json(f"{path}/meta").first()["meta"]))  # written last
            stages = PipelineModel.load(f"{path}/pipeline").stages
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            raise FileNotFoundError(f"no model bundle at {path}") from e
        pre = stages[1].preprocessor() if meta.has_preprocessor else None
        return cls(meta, PipelineModel(stages[3 if pre else 1:-1]), pre)

    def score(self, df: DataFrame, threshold: float | None = None, keep: Sequence[str] = ()) -> DataFrame:
        """Probability of a good payer, the decision at the threshold (score >=
        threshold gives 1) and the model version. Every feature must be a
        column; null or infinite values take the stored fill."""
        missing = [f for f in self.features if f not in df.columns]
        if missing:
            raise ValueError(f"input lacks model features: {missing}")
        t = float(self.meta.threshold if threshold is None else threshold)
        scored = probability_good(model_inputs(df, self.features, self.meta.fills), self.model)
        p = F.col("probability_good_payer")
        return scored.select(*[col(k) for k in keep], p, (p >= F.lit(t)).cast("int").alias("prediction"),
                             F.lit(t).alias("threshold"), F.lit(self.meta.model_version).alias("model_version"))


def version_key(v: str) -> tuple:
    """Dot-separated parts compared as numbers: 1.10.0 comes after 1.9.0."""
    parts = []
    for p in str(v).split("."):
        parts.append((0, int(p)) if p.isdigit() else (1, p))
    return tuple(parts)


def latest_version(versions: Sequence[str]) -> str:
    return max(versions, key=version_key)


def preprocessor_from(state_json: str) -> PreprocessorModel:
    return PreprocessorModel(PreprocessorState.from_json(state_json))


def is_finite(x) -> bool:
    return x is not None and not (isinstance(x, float) and (math.isnan(x) or math.isinf(x)))
