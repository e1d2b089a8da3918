"""The way from a raw application to a credit decision as Spark ML stages.

The stages keep all they learned as parameters, so one ``PipelineModel`` saved with them
scores raw applications wherever it is loaded. Each stage appends columns and keeps all rows.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright import presets as P
from scorewright.functions.expr import col, finite_or_null
from scorewright.operators.cleaning import (CleaningState, Preprocessor, PreprocessorModel, PreprocessorState, apply_business_cleaning,
                                            fit_business_cleaning)
from scorewright.operators.features import engineer_features


def safe_name(feature: str) -> str:
    """Internal column name of a feature (Spark ML vector slots need plain names)."""
    return "f_" + "".join(ch if ch.isalnum() or ch == "_" else "_" for ch in feature)


def model_inputs(df: DataFrame, features: Sequence[str], fills: dict[str, float]) -> DataFrame:
    """Append the filled, internally named feature columns."""
    return df.withColumns({
        safe_name(f): F.coalesce(finite_or_null(col(f).cast("double")), F.lit(float(fills[f]))) for f in features})


def probability_good(df: DataFrame, model: PipelineModel, out: str = "probability_good_payer") -> DataFrame:
    """Apply a fitted pipeline; P(label = 1) as a double column."""
    return good_payer_column(model.transform(df), out)


def good_payer_column(scored: DataFrame, out: str = "probability_good_payer") -> DataFrame:
    """P(label = 1) as a double column in place of the columns that a classifier appends."""
    return scored.withColumn(out, vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


class _Stored(DefaultParamsReadable, DefaultParamsWritable):
    """A stage that is saved with its parameters."""

    def _keep(self, **values) -> None:
        """Set the parameters that have a value; a stage being loaded gets them afterwards."""
        self._set(**{name: v for name, v in values.items() if v is not None})

    def _param(self, name: str):
        return self.getOrDefault(self.getParam(name))


class EngineerFeatures(Transformer, _Stored):
    """Raw application columns to all engineered ones; nothing is learned."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return engineer_features(dataset)


class EncodeApplications(Estimator, _Stored):
    """Learn medians on all engineered applications, and fences, rare levels and dummies on the eligible ones
    between ``first`` and ``last`` (ISO dates, inclusive)."""

    first = Param(Params._dummy(), "first", "first application date to learn from", TypeConverters.toString)
    last = Param(Params._dummy(), "last", "last application date to learn from", TypeConverters.toString)
    rareThreshold = Param(Params._dummy(), "rareThreshold", "levels with a smaller share are merged", TypeConverters.toFloat)

    def __init__(self, first: str | None = None, last: str | None = None, rareThreshold: float | None = None) -> None:
        super().__init__()
        start, end = P.MODEL_WINDOW
        self._setDefault(first=str(start), last=str(end), rareThreshold=P.RARE_THRESHOLD)
        self._keep(first=first, last=last, rareThreshold=rareThreshold)

    def _fit(self, dataset: DataFrame) -> EncodeApplicationsModel:
        medians = fit_business_cleaning(dataset)
        first, last = (F.lit(dt.date.fromisoformat(self._param(name))) for name in ("first", "last"))
        rows = apply_business_cleaning(dataset, medians).where(col("Gen_Demande").between(first, last))
        fitted = Preprocessor(rare_threshold=self._param("rareThreshold")).fit(rows, cleaning=medians)
        return EncodeApplicationsModel(fitted.state.to_json())


class EncodeApplicationsModel(Model, _Stored):
    """Engineered applications cleaned and encoded with the stored medians, fences and levels; ``eligible``
    says whether the lending rules admit a row."""

    state = Param(Params._dummy(), "state", "what was learned, as JSON", TypeConverters.toString)

    def __init__(self, state: str | None = None) -> None:
        super().__init__()
        self._keep(state=state)

    def preprocessor(self) -> PreprocessorModel:
        return PreprocessorModel(PreprocessorState.from_json(self._param("state")))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stored = self.preprocessor()
        return stored.transform(apply_business_cleaning(dataset, CleaningState(**stored.state.cleaning)), flag_only=True)


class FillFeatures(Transformer, _Stored):
    """Model features as trees take them: null and infinite values replaced by stored ones."""

    fills = Param(Params._dummy(), "fills", "value of each feature that replaces missing ones, as JSON", TypeConverters.toString)

    def __init__(self, fills: dict[str, float] | None = None) -> None:
        super().__init__()
        self._keep(fills=None if fills is None else json.dumps(fills))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = json.loads(self._param("fills"))
        return model_inputs(dataset, list(fills), fills)


class DecideCredit(Transformer, _Stored):
    """Probability of a good payer from a classifier's columns, and the decision at the threshold."""

    threshold = Param(Params._dummy(), "threshold", "lowest probability that is approved", TypeConverters.toFloat)
    version = Param(Params._dummy(), "version", "name of the model version", TypeConverters.toString)

    def __init__(self, threshold: float | None = None, version: str | None = None) -> None:
        super().__init__()
        self._keep(threshold=threshold, version=version)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        threshold = F.lit(self._param("threshold"))
        return good_payer_column(dataset).withColumns({
            "prediction": (F.col("probability_good_payer") >= threshold).cast("int"), "threshold": threshold,
            "model_version": F.lit(self._param("version"))})
