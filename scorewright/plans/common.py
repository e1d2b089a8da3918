"""Shared inputs of the named jobs: raw and engineered applications, output folders."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from scorewright import presets as P
from scorewright.operators import features
from scorewright.session import work_path
from scorewright.sources.tables import read_table, spread


def data_key(data_dir: str) -> str:
    """A short stable name for a data folder, used to keep its outputs apart."""
    path = os.path.abspath(data_dir.rstrip("/")) if "://" not in data_dir else data_dir.rstrip("/")
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where a job writes its tables for this data folder."""
    return work_path(spark, "outputs", data_key(data_dir), *parts)


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw applications, spread over the cluster's task slots when the scan
    alone would not be (see ``sources.tables.spread``)."""
    return spread(read_table(spark, data_dir, "applications"), P.KEY)


_PLANS: dict[tuple, DataFrame] = {}


def engineered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw applications with every engineered column appended.

    The plan (not its data) is built once per session and data folder: the
    projection holds a few hundred expressions, and building it costs more
    than running it on small inputs.
    """
    k = (spark.sparkContext.applicationId, data_key(data_dir), "engineered")
    if k not in _PLANS:
        _PLANS[k] = features.engineer_features(applications(spark, data_dir))
    return _PLANS[k]


def key_cols() -> list[str]:
    return list(P.KEY)
