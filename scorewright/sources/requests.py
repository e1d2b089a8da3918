"""Scoring requests: JSON bodies to validated feature records.

A request body is a JSON array of flat records holding the model features.
Validation keeps, per ``request_id``, its first delivery (earliest
``received_at``; retries and redeliveries repeat the id), rejects bodies that
are null, not valid JSON, not an array, or an empty array, and turns every
record of an accepted body into one row with the features as doubles. Text
numbers are read as numbers; unreadable values (``"n/a"``) become NULL and
infinities stay infinite, to be filled from the model bundle at scoring time.
Extra fields are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright import presets as P

RECORDS = "array<map<string,string>>"


def rejection_reason(body: Column) -> Column:
    """Why a body is rejected, or NULL when it is accepted."""
    parsed = F.from_json(body, RECORDS)
    variant = F.try_parse_json(body)
    return (F.when(body.isNull(), "null_body")
            .when(variant.isNull(), "malformed_json")
            .when(parsed.isNull(), "not_an_array_of_records")
            .when(F.size(parsed) == 0, "empty")
            .otherwise(F.lit(None).cast("string")))


def delivery_order() -> Column:
    """What orders the deliveries of a request: ``received_at``, then ``sent_at``, then the body's hash."""
    return F.struct("received_at", "sent_at", F.xxhash64("body").alias("body_hash"))


def first_delivery(requests: DataFrame) -> DataFrame:
    """One row per request_id: the earliest delivery. Repeats are reduced before the shuffle."""
    row = F.struct(*[F.col(f"`{c}`") for c in requests.columns])
    return requests.groupBy("request_id").agg(F.min_by(row, delivery_order()).alias("_first")).select("_first.*")


def absent_features(requests: DataFrame, features: Sequence[str]) -> list[str]:
    """The features that no record of any request holds; none when there are no records."""
    held = requests.select(F.explode(F.from_json("body", RECORDS)).alias("r")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.map_contains_key("r", f)).alias(f"f{i}") for i, f in enumerate(features)]).first()
    return [f for i, f in enumerate(features) if held["n"] and not held[f"f{i}"]]


def records(requests: DataFrame, features: Sequence[str] = tuple(P.VAR_MODEL), keep: Sequence[str] = ()) -> DataFrame:
    """Explode accepted bodies into (request_id, record_index, features...)."""
    # Numbers are read before the records become rows: copying maps into rows and searching them there takes three times as long.
    numbers = F.transform(F.from_json("body", RECORDS), lambda r: F.struct(
        *[r.getItem(f).try_cast("double").alias(f"v{i}") for i, f in enumerate(features)]))
    parsed = requests.select("request_id", *keep, F.posexplode(numbers).alias("record_index", "r"))
    return parsed.select("request_id", *keep, F.col("record_index").cast("int"), *[F.col("r")[f"v{i}"].alias(f) for i, f in enumerate(features)])


def validate_score_requests(requests: DataFrame, features: Sequence[str] = tuple(P.VAR_MODEL),
                            keep: Sequence[str] = ("received_at",), dedupe: bool = True
                            ) -> tuple[DataFrame, DataFrame]:
    """(accepted records, rejected requests with a ``reason``)."""
    req = first_delivery(requests) if dedupe else requests
    req = req.withColumn("reason", rejection_reason(F.col("body")))
    rejected = req.where(F.col("reason").isNotNull())
    accepted = records(req.where(F.col("reason").isNull()), features, keep)
    return accepted, rejected
