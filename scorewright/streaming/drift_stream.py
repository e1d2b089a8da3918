"""Drift of the model features over a stream of scoring requests, from counts alone.

A request counts as its earliest delivery says, and an earlier one may arrive late. The state of
the stream therefore keeps, for each request, the delivery that counts and the bins its values
fall in. A better delivery takes its predecessor's values out and puts its own in. Every
micro-batch stores only the sums of these changes, so the report reads a few numbers per batch
and never a request again.

The state holds a few dozen numbers per request, spread over the shuffle partitions. It is kept
for good, because a delivery may come at any time. Requests share a fixed number of states, since
handing a state to Python and back costs far more than settling a request in it.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from scorewright import presets as P
from scorewright.functions.bins import bin_of_array
from scorewright.functions.expr import finite_or_null
from scorewright.operators import evaluation as E
from scorewright.plans.common import output_path
from scorewright.plans.scoring import _long_features, _snapshot
from scorewright.sources.requests import RECORDS, delivery_order, rejection_reason
from scorewright.sources.tables import SNAPSHOT_FEATURES
from scorewright.streaming.score_stream import request_stream

REFERENCE = "feature string, n_expected bigint, edges array<double>, expected map<int,bigint>"
CHANGES = "feature string, bin int, n bigint"
STATE = "requests binary"  # a dictionary: what orders the delivery that counts, and its cells, by request
STATES = 8192  # fixed for the life of a stream


def binned_deliveries(requests: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """Each delivery with what orders it and ``cells``: feature number x 1000 + bin of every finite value it holds.

    A rejected delivery has no cells. Times become text, which sorts like them and puts null first."""

    def cell(i: int, record: Column, feature: str) -> Column:
        value = finite_or_null(record.getItem(feature).try_cast("double"))
        return bin_of_array(value, F.array(*[F.lit(e) for e in edges[feature]])) + 1000 * i

    cells = F.flatten(F.transform(F.from_json("body", RECORDS), lambda r: F.array(*[cell(i, r, f) for i, f in enumerate(edges)])))
    order = delivery_order()
    return requests.select(
        "request_id", *[F.coalesce(order[t].cast("string"), F.lit("")).alias(t) for t in ("received_at", "sent_at")],
        order["body_hash"].alias("body_hash"),
        F.when(rejection_reason(F.col("body")).isNull(), F.array_compact(cells)).otherwise(F.array().cast("array<int>")).alias("cells"))


def changed_cells(deliveries: DataFrame) -> DataFrame:
    """Stream of (cell, change): what the deliveries of each request add to the counts and take back."""

    def settle(_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = pickle.loads(state.get[0]) if state.exists else {}
        changes, settled = Counter(), False
        for frame in frames:
            for request, *order, cells in frame[["request", "received_at", "sent_at", "body_hash", "cells"]].itertuples(index=False, name=None):
                before = held.get(request)
                if before and before[0] <= order:
                    continue
                if before:
                    changes.subtract(np.frombuffer(before[1], "i4").tolist())
                cells = np.asarray(cells, "i4")
                changes.update(cells.tolist())
                held[request], settled = (order, cells.tobytes()), True
        if settled:
            state.update((pickle.dumps(held),))
        moved = [(cell, n) for cell, n in changes.items() if n]
        if moved:
            yield pd.DataFrame({"cell": pd.Series([c for c, _ in moved], dtype="int32"), "change": pd.Series([n for _, n in moved], dtype="int64")})

    # As text, a null id among others leaves large ids exact.
    named = deliveries.withColumns({"request": F.col("request_id").cast("string"), "state": F.pmod(F.xxhash64("request_id"), F.lit(STATES))})
    return named.drop("request_id").groupBy("state").applyInPandasWithState(
        settle, "cell int, change bigint", STATE, "append", GroupStateTimeout.NoTimeout)


def follow_drift(requests: DataFrame, folder: str, reference: DataFrame) -> DataFrame:
    """Consume the requests available in a stream; the stability of each feature over all consumed so far.

    ``reference`` comes from ``evaluation.reference_bins`` by ``feature``. ``folder`` keeps the counts, the state and the
    progress. Counts belong to their bins: a reference with other edges starts anew, over all requests."""
    spark = requests.sparkSession
    bins = reference.select("feature", "n_expected", "edges", "expected").orderBy("feature").collect()  # a few numbers per feature
    edges = {r.feature: list(r.edges) for r in bins}
    names = list(edges)
    folder = f"{folder}/{hashlib.sha256(repr((STATES, edges)).encode()).hexdigest()[:16]}"

    def process(changes: DataFrame, batch_id: int) -> None:
        sums = changes.groupBy("cell").agg(F.sum("change").alias("n")).where("n <> 0")
        feature = F.element_at(F.array(*[F.lit(f) for f in names]), F.floor(F.col("cell") / 1000).cast("int") + 1)
        sums.select(feature.alias("feature"), (F.col("cell") % 1000).alias("bin"), "n").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/changes/batch_id={batch_id}")  # a batch replayed after a restart replaces its own sums

    spark.createDataFrame([], CHANGES).write.mode("ignore").parquet(f"{folder}/changes/batch_id=-1")
    (changed_cells(binned_deliveries(requests, edges)).writeStream.foreachBatch(process).option("checkpointLocation", f"{folder}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    counts = (spark.read.schema(f"{CHANGES}, batch_id bigint").parquet(f"{folder}/changes")
              .groupBy("feature", "bin").agg(F.sum("n").alias("n")).where("n > 0"))
    return E.stability_of_counts(spark.createDataFrame(bins, REFERENCE), counts, ["feature"], ["feature"])


def stream_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability of every model feature over all requests read so far, against the stored snapshot."""
    expected = _long_features(_snapshot(spark, data_dir), list(zip(P.VAR_MODEL, SNAPSHOT_FEATURES)), [])
    return follow_drift(request_stream(spark, data_dir), output_path(spark, data_dir, "stream_drift"),
                        E.reference_bins(expected, "value", ["feature"]))
