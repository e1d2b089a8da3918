"""Readers for the credit tables with explicit schemas, and CSV and JSON scans.

Schemas are declared, not inferred: a file whose column types drift fails at
read time instead of silently changing the engineered features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright import presets
from scorewright.session import compiled_methods

_D, _L, _I, _S = T.DoubleType(), T.LongType(), T.IntegerType(), T.StringType()


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


APPLICATIONS = _struct(
    [(k, _L) for k in presets.KEY]
    + [
        ("ZCOM_SE_NSOC", _I), ("TDPRDCREAT", _L), ("ACTIVITE_DATE_min", _L), ("TDPRCPOSA", _S),
        ("MOUCH_ATENA_FRAUDCODE", _S), ("DATRANS", _S), ("MCLICCSP__1", _I), ("MCLICCSP__2", _I),
        ("MCLIMRESS__1", _D), ("MCLIMRESS__2", _D), ("MCLIDNAIS__1", _S), ("MCLIDNAIS__2", _S),
        ("MCLICANCPROF__1", _S), ("MCLICANCPROF__2", _I), ("MBQRBOUVCPTE__1", _I),
        ("MBQRBOUVCPTE__2", _I), ("MCLFCANCHAB1", _I), ("MCLFBENF", _S), ("MCLFMALLOCFAM", _D),
        ("MCLFMALLOCLOG", _D), ("MCLFMFRAISGARD", _D), ("MCPFMMENSRES1", _D), ("MCPFMMENSRES2", _D),
        ("ZCOM_SR_CL_MIMPOTS", _D), ("MDCOMDMA", _L), ("MDPRMDECO", _L), ("MCLFCHAB1", _S),
        ("MCLFCSITFAM", _S), ("MDPRBDUREE", _D), ("MDPRCPRODCOM", _S), ("MDPRCTYPEPROD", _S),
    ]
    + [(f"HMIN_R{j}_min", _D) for j in range(1, 7)]
    + [("HMIN_CTX_min", _D), ("NB_MOIS_OBS", _I)]
)

SCORE_LOG = _struct([
    ("score_id", _L), ("TDPRNCONT", _L), ("TDPRNDT", _L), ("model_version", _S), ("channel", _S),
    ("scored_at", T.TimestampNTZType()), ("score", _D), ("threshold", _D),
])

SCORE_REQUESTS = _struct([
    ("request_id", _L), ("sent_at", T.TimestampNTZType()), ("received_at", T.TimestampNTZType()),
    ("channel", _S), ("body", _S),
])

SNAPSHOT_FEATURES = [c.replace(" ", "_") for c in presets.VAR_MODEL]

REFERENCE_SNAPSHOT = _struct(
    [("snapshot_row", _L), ("model_version", _S)] + [(c, _D) for c in SNAPSHOT_FEATURES] + [("score", _D)]
)

MODEL_VERSIONS = _struct([
    ("model_version", _S), ("model_type", _S), ("created_at", T.TimestampNTZType()),
    ("var_model", T.ArrayType(_S)),
    ("dtypes", T.ArrayType(_struct([("name", _S), ("dtype", _S)]))),
    ("threshold", _D), ("train_start", T.DateType()), ("train_end", T.DateType()),
])

SCHEMAS = {
    "applications": APPLICATIONS,
    "score_log": SCORE_LOG,
    "score_requests": SCORE_REQUESTS,
    "reference_snapshot": REFERENCE_SNAPSHOT,
    "model_versions": MODEL_VERSIONS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder with its declared schema."""
    compiled_methods(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition a scan on its key when it yields fewer partitions than
    the cluster runs tasks (a small table stored as one row group would
    otherwise be processed by a single task). Large tables already split into
    many partitions and are returned unchanged, so this never shuffles a big
    table."""
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *[F.col(f"`{k}`") for k in keys])


#: Texts that stand for a missing value in exported CSV files; case counts.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None",
                  "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")
_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, missing_tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Read headed CSV files into the columns of ``schema``, found by name; other columns are ignored.

    A field whose whole text is a missing token is NULL, quoted or not. Other texts stay as they
    are, outer spaces and line breaks included. Whole numbers may be written with zero decimals
    (5.0). Every file needs the same header. ValueError names all columns that the header lacks.
    Line breaks in fields keep a file from being split, so export large tables as many files.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("enforceSchema", False)
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    header = reader.csv(path).columns
    raw = reader.schema(T.StructType([T.StructField(c, _S) for c in header])).csv(path)

    def typed(field: T.StructField) -> Column:
        text = F.col(f"`{field.name}`")
        value = F.when(~text.isin(list(missing_tokens)), text)
        if isinstance(field.dataType, _WHOLE):
            value = F.regexp_replace(value, r"\.0+\s*$", "")
        return value.cast(field.dataType).alias(field.name)

    return require_columns(raw, schema.names).select(*[typed(f) for f in schema.fields])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder that :func:`read_csv` reads back unchanged; nulls become empty fields."""
    (df.write.mode(mode).option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, optionally partitioned (for example by cohort)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def require_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Ordered projection that names every missing column in its error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])
