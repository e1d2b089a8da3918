"""Session helpers: a local session for development and the shared work folder.

Jobs that write tables (engineered data, model bundles, stream checkpoints)
put them under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be visible to every executor, so it is read from the session. Only
a local session without one gets a fresh private folder, which is then also
registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

METHOD_BYTES = 8000
_LOCAL_DIRS: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "scorewright") -> SparkSession:
    """Create or return a local session configured for small-data development."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def compiled_methods(spark: SparkSession) -> None:
    """Let the session's queries run in methods that the JVM compiles, from now on.

    HotSpot interprets methods of more than METHOD_BYTES for good. Spark's default lets a step with hundreds of
    expressions become one such method; with this limit it evaluates the step in several smaller ones."""
    name = "spark.sql.codegen.hugeMethodLimit"
    if int(spark.conf.get(name)) > METHOD_BYTES:
        spark.conf.set(name, METHOD_BYTES)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for tables this library writes.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a private folder created once per application; a
    cluster session without one is a configuration error, because a folder on
    the driver's disk is not visible to executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    app_id = spark.sparkContext.applicationId
    if app_id in _LOCAL_DIRS:
        return _LOCAL_DIRS[app_id]
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        _LOCAL_DIRS[app_id] = ctx_dir.rstrip("/")
        return _LOCAL_DIRS[app_id]
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    _LOCAL_DIRS[app_id] = tempfile.mkdtemp(prefix="scorewright-")
    spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_DIRS[app_id], "checkpoints"))
    return _LOCAL_DIRS[app_id]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_dir(spark), "scorewright", *parts])


def materialize(df):
    """Write a DataFrame once to the shared checkpoint folder and return the
    re-read result (reliable checkpoint: survives executor loss, cuts the
    lineage). Used for small aggregated tables that several branches of one
    plan read, so that their expensive input is scanned once."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_path(spark, "checkpoints"))
    return df.checkpoint(eager=True)
