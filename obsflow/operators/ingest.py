"""Ingest: landed broker messages to keyed notification rows.

filter by subscription -> drop blanks -> decode text -> parse one JSON object
-> backfill a missing ``data_id`` -> stamp provenance.  One narrow stage with
no shuffle; it runs unchanged on a streaming frame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions import json as J
from obsflow.functions.keys import stable_uuid
from obsflow.functions.text import is_blank, payload_text
from obsflow.functions.topics import DEFAULT_FILTERS, topic_matches
from obsflow.session import built_once

OK = "ok"
MALFORMED = "malformed"
NOT_AN_OBJECT = "not an object"
NULL_PROPERTIES = "null properties"


def filter_topics(raw: DataFrame, filters: str = DEFAULT_FILTERS) -> DataFrame:
    """Messages whose topic matches any subscription filter; columns unchanged."""
    return raw.where(topic_matches(F.col("topic"), filters))


def with_payload_text(raw: DataFrame) -> DataFrame:
    """Add ``text`` (invalid UTF-8 dropped) and ``is_valid`` (payload valid as stored)."""
    return raw.withColumn("text", payload_text(F.col("payload"))).withColumn(
        "is_valid", F.is_valid_utf8(F.col("payload"))
    )


def drop_blank(raw: DataFrame) -> DataFrame:
    """Messages whose payload is not null, empty or only white space."""
    return raw.where(~is_blank(F.col("payload")))


def blank_messages(raw: DataFrame) -> DataFrame:
    """The complement of :func:`drop_blank`, for counting."""
    return raw.where(is_blank(F.col("payload")))


def parse_status(doc: Column) -> Column:
    props = J.field(doc, "properties")
    props_ok = props.isNull() | J.is_object(props)
    return (
        F.when(doc.isNull(), F.lit(MALFORMED))
        .when(~J.is_object(doc), F.lit(NOT_AN_OBJECT))
        .when(~props_ok, F.lit(NULL_PROPERTIES))
        .otherwise(F.lit(OK))
    )


def parse_messages(raw: DataFrame) -> DataFrame:
    """Parse non-blank payloads; add ``status``, ``doc`` (VARIANT) and ``source_json``.

    ``status`` is ``ok`` for exactly one JSON object whose ``properties`` is
    absent or an object, ``malformed`` for anything that is not one complete
    JSON value (trailing text included), ``not an object`` for other JSON
    values and ``null properties`` when ``properties`` is null or not an object.
    """
    text = built_once("payload-text", lambda: payload_text(F.col("payload")))
    document = built_once("parse-source", lambda: J.parse_document(F.col("source_json")))
    status = built_once("parse-status", lambda: parse_status(F.col("_doc")))
    parsed = J.add_once(raw.withColumn("source_json", text), "_doc", document)
    return parsed.withColumn("status", status).withColumn(
        "doc", F.when(F.col("status") == OK, F.col("_doc"))
    ).drop("_doc")


def backfill_data_id(parsed: DataFrame) -> DataFrame:
    """Add ``data_id`` and ``data_id_generated`` to parsed ``ok`` rows.

    When ``properties`` or its ``data_id`` key is absent, the id is a UUID
    derived from (broker, partition, offset), so reruns and replays agree.
    A present key keeps its value: a JSON string as it is, otherwise null.
    """
    doc = F.col("doc")
    missing = ~J.present(doc, "properties", "data_id")
    generated = stable_uuid(F.col("broker"), F.col("partition"), F.col("offset"))
    return parsed.withColumn("data_id_generated", missing).withColumn(
        "data_id", F.when(missing, generated).otherwise(J.string_of(J.field(doc, "properties", "data_id")))
    )


def attach_meta(parsed: DataFrame) -> DataFrame:
    """Stamp provenance from the message row, ignoring any sender ``_meta``."""
    return (
        parsed.withColumn("had_sender_meta", J.present(F.col("doc"), "_meta"))
        .withColumn("meta_time_received", F.col("received_at"))
        .withColumn("meta_broker", F.col("broker"))
        .withColumn("meta_topic", F.col("topic"))
    )


@dataclass
class Ingested:
    """Outputs of :func:`ingest_notifications`."""

    notifications: DataFrame  # ok rows, with ``doc`` VARIANT
    rejected: DataFrame  # parse failures: partition, offset, status, source_json
    blank: DataFrame  # on-topic blank messages
    subscribed: DataFrame  # on-topic messages


NOTIFICATION_COLUMNS = [
    "partition",
    "offset",
    "data_id",
    "data_id_generated",
    "meta_time_received",
    "meta_broker",
    "meta_topic",
    "source_json",
]


def ingest_notifications(raw: DataFrame, filters: str = DEFAULT_FILTERS) -> Ingested:
    """Run the whole ingest stage over landed messages."""
    subscribed = filter_topics(raw, filters)
    parsed = parse_messages(drop_blank(subscribed))
    ok = attach_meta(backfill_data_id(parsed.where(F.col("status") == OK)))
    rejected = parsed.where(F.col("status") != OK).select("partition", "offset", "status", "source_json")
    return Ingested(
        notifications=ok.select(*NOTIFICATION_COLUMNS, "had_sender_meta", "doc"),
        rejected=rejected,
        blank=blank_messages(subscribed),
        subscribed=subscribed,
    )


def parse_stage(raw: DataFrame, filters: str = DEFAULT_FILTERS) -> DataFrame:
    """Ingest as a stage function: every on-topic, non-blank message with ``error``.

    Parse failures carry ``error`` (stage ``ingest``, reason = status); the
    others carry their backfilled ``data_id`` and provenance.
    """
    parsed = parse_messages(drop_blank(filter_topics(raw, filters)))
    stamped = attach_meta(backfill_data_id(parsed))
    error = F.when(
        F.col("status") != OK,
        F.struct(F.lit("ingest").alias("stage"), F.col("status").alias("reason"), F.lit(None).cast("string").alias("detail")),
    )
    return stamped.withColumn("error", error)
