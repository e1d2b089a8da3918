"""Intermediate tables and broadcasts of checked size."""

from __future__ import annotations

import hashlib
import pickle
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.session import work_path

ROW = "_row_key"
TEXT_ROWS = 1000  # most rows of an Arrow batch
_NOTED: ContextVar[list[str] | None] = ContextVar("noted_tables", default=None)


def small_batches(spark: SparkSession) -> None:
    """Let Arrow batches of the session hold at most TEXT_ROWS rows from now on.

    Spark's default is made for rows of numbers. With texts, ten thousand rows take hundreds of MB, in the
    JVM and again in its Python workers."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(name))
    if not 0 < now <= TEXT_ROWS:
        spark.conf.set(name, TEXT_ROWS)


@contextmanager
def noted_tables() -> Iterator[list[str]]:
    """The folders that :func:`saved` writes within the block, in order; :func:`drop_spent` takes them."""
    token = _NOTED.set([])
    try:
        yield _NOTED.get()
    finally:
        _NOTED.reset(token)


def drop_spent(spark: SparkSession, folders: list[str]) -> None:
    """Remove all but the last of the tables that :func:`noted_tables` has listed, once nothing reads them any more."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    while len(folders) > 1:
        path = hadoop(folders.pop(0))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the table read back.

    Cuts the lineage with files that outlive a lost executor; several branches of a
    plan can then read the result without computing it again.
    """
    path = work_path(df.sparkSession, "text", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    if _NOTED.get() is not None:
        _NOTED.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame) -> DataFrame:
    """``df`` written once with a unique number per row in column ROW, for rows whose own keys are null or repeated."""
    return saved(df.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows; beyond that the join shuffles."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def text_digest(text: str) -> Column:
    """SHA-256 of a text; what holds for a text can be joined by it, whatever the keys of its rows. Null counts as empty."""
    return F.sha2(F.coalesce(F.col(text).cast("binary"), F.lit("").cast("binary")), 256)


def without_texts(df: DataFrame, text: str, digests: DataFrame, max_rows: int) -> DataFrame:
    """``df`` without the rows whose text has one of the ``digests`` (column ``digest``, see :func:`text_digest`)."""
    return df.join(small_side(digests, max_rows), text_digest(text) == F.col("digest"), "left_anti")


def joined_digests(pieces: DataFrame, group: str, order: Sequence[str], piece: str, separator: str) -> DataFrame:
    """SHA-256 (column ``digest``) of each group's pieces, joined by ``separator`` in the given order.

    The digest takes the pieces one by one as they come sorted; a group of any size needs no memory.
    """
    joint = separator.encode()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sha, kind = None, None, None
        for b in batches:
            names, sums, kind = [], [], b.schema.field(0).type
            for name, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if sha is not None and name == last:
                    sha.update(joint + text.encode())
                    continue
                if sha is not None:
                    names.append(last)
                    sums.append(sha.hexdigest())
                last, sha = name, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, kind), pa.array(sums, pa.string())], [group, "digest"])
        if sha is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], kind), pa.array([sha.hexdigest()])], [group, "digest"])

    kind = pieces.schema[group].dataType.simpleString()
    return (pieces.repartition(group).sortWithinPartitions(group, *order).select(group, piece)
            .mapInArrow(digests, f"`{group}` {kind}, digest string"))


class Shared:
    """A broadcast value of bounded size whose classes travel with it; unpacked once per task."""

    def __init__(self, spark: SparkSession, value: object):
        self._packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    @property
    def value(self) -> object:
        if self._value is None:
            self._value = pickle.loads(self._packed.value)
        return self._value
