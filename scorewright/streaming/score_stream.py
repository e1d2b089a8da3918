"""Structured Streaming over the append-only scoring requests.

A job takes every delivery as it arrives and appends what it makes of it, rejected ones
too, to a log that also holds the delivery's times. A request counts as its earliest delivery
says. Which one that is can change while deliveries still arrive late, so it is settled when
the log is read: the result equals a batch run over the same requests, whatever the arrival
order, and no micro-batch reads what earlier ones wrote.

Each micro-batch writes folders named by its id. A batch replayed after a restart overwrites
its own folders, so nothing is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.plans import models as MD
from scorewright.plans.common import output_path
from scorewright.sources.requests import delivery_order, first_delivery, validate_score_requests
from scorewright.sources.tables import SCORE_REQUESTS

DELIVERY = "delivery struct<received_at: timestamp_ntz, sent_at: timestamp_ntz, body_hash: bigint>"
REJECTED = f"request_id bigint, {DELIVERY}, channel string, reason string"
SCORED = (f"request_id bigint, record_index int, {DELIVERY}, probability_good_payer double, prediction int, "
          "threshold double, model_version string")


def request_stream(spark: SparkSession, data_dir: str, files_per_trigger: int = 1000) -> DataFrame:
    """The scoring requests folder read as a stream of Parquet files."""
    path = f"{data_dir.rstrip('/')}/score_requests.parquet*"
    return spark.readStream.schema(SCORE_REQUESTS).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def follow_requests(requests: DataFrame, folder: str, schema: str, convert: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Consume the requests available in a stream, and return what counts of all consumed so far.

    ``convert`` turns accepted records into rows of ``schema``, which holds ``request_id`` and
    ``delivery``. ``folder`` keeps the converted records, the rejected requests with their
    reasons, and the progress of the stream."""
    spark = requests.sparkSession

    def write(accepted: DataFrame, rejected: DataFrame, batch_id: int, mode: str = "overwrite") -> None:
        accepted.write.mode(mode).parquet(f"{folder}/accepted/batch_id={batch_id}")
        rejected.write.mode(mode).parquet(f"{folder}/rejected/batch_id={batch_id}")

    def process(batch: DataFrame, batch_id: int) -> None:
        firsts = first_delivery(batch).withColumn("delivery", delivery_order()).persist()
        try:
            accepted, rejected = validate_score_requests(firsts, keep=("delivery",), dedupe=False)
            write(convert(accepted), rejected.select("request_id", "delivery", "channel", "reason"), batch_id)
        finally:
            firsts.unpersist()

    # A log without any batch is readable, too.
    write(spark.createDataFrame([], schema), spark.createDataFrame([], REJECTED), -1, mode="ignore")
    (requests.writeStream.foreachBatch(process).option("checkpointLocation", f"{folder}/progress")
     .trigger(availableNow=True).start().awaitTermination())

    accepted = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{folder}/accepted")
    rejected = spark.read.schema(f"{REJECTED}, batch_id bigint").parquet(f"{folder}/rejected")
    # The same delivery can come in two batches, so the batch is part of the choice.
    source = F.struct("request_id", "delivery", "batch_id").alias("source")
    deliveries = accepted.select(source).union(rejected.select(source))
    counted = deliveries.groupBy("source.request_id").agg(F.min("source").alias("source")).select("source")
    return accepted.withColumn("source", source).join(counted, "source", "left_semi").drop("source", "batch_id")


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored records of every request read so far by the scoring stream."""
    bundle = MD.scoring_bundle(spark, data_dir)
    scored = follow_requests(request_stream(spark, data_dir), output_path(spark, data_dir, "stream_score"), SCORED,
                             lambda records: bundle.score(records, keep=["request_id", "record_index", "delivery"]))
    return scored.select("request_id", "record_index", "delivery.received_at", "probability_good_payer", "prediction",
                         "threshold", "model_version")
