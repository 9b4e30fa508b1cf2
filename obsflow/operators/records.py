"""Flat records of the record topic, typed the way the archive stores them.

Each log value is a JSON object with 16 keys.  A key that is absent, null or
of the wrong JSON type (a number written as text, text where a number
belongs) gives null.  The four time keys parse as ISO 8601 into UTC
timestamps; ``phenomenon_time`` stays text because it may be an interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow import schemas
from obsflow.functions import json as J
from obsflow.functions.text import payload_text
from obsflow.functions.timestamps import parse_iso_timestamp
from obsflow.session import built_once


def typed_field(doc: Column, name: str, kind: T.DataType) -> Column:
    v = J.field(doc, name)
    if isinstance(kind, T.DoubleType):
        return J.number_of(v)
    if isinstance(kind, T.TimestampType):
        return parse_iso_timestamp(J.string_of(v))
    return J.string_of(v)


def parse_records(log: DataFrame) -> DataFrame:
    """Add ``is_record`` and the 16 typed columns to every log row.

    Rows whose value is not a JSON object keep ``is_record`` false and null
    columns.
    """
    doc = J.parse_object(payload_text(F.col("value")))
    staged = J.add_once(log, "_doc", doc)
    cols = built_once(
        "record-fields", lambda: {name: typed_field(F.col("_doc"), name, kind) for name, kind in schemas.FLAT_FIELDS}
    )
    return staged.withColumn("is_record", F.col("_doc").isNotNull()).withColumns(cols).drop("_doc")


def scan_observation_log(log: DataFrame) -> DataFrame:
    """Every log row: partition, offset, log time in epoch milliseconds, 16 columns."""
    parsed = parse_records(log)
    return parsed.select(
        "partition",
        "offset",
        F.unix_millis("timestamp").alias("log_ms"),
        *schemas.FLAT_COLUMNS,
    )


def records(log: DataFrame) -> DataFrame:
    """Only rows whose value is a JSON object, with partition, offset and log time."""
    return parse_records(log).where("is_record").select(
        "partition", "offset", "timestamp", *schemas.FLAT_COLUMNS
    )


def parse_timestamps(log: DataFrame) -> DataFrame:
    """The four time columns of every record row."""
    return records(log).select("partition", "offset", *schemas.FLAT_TIME_COLUMNS)


def first_copies(log: DataFrame) -> DataFrame:
    """Drop rows whose value bytes equal those of a row at a lower (partition, offset).

    Equal values meet in one hash aggregation on the SHA-256 of their bytes,
    so the shuffle carries 32 bytes per row instead of the value; the copy
    kept is the smallest (partition, offset), and ``copies`` counts them.
    Null values never repeat and are left out.
    """
    return (
        log.where(F.col("value").isNotNull())
        .groupBy(F.sha2(F.col("value"), 256).alias("_digest"))
        .agg(
            F.min(F.struct("partition", "offset")).alias("_first"),
            F.count("*").alias("copies"),
        )
        .select("_first.partition", "_first.offset", "copies")
    )


def dedup_log_records(log: DataFrame) -> DataFrame:
    return first_copies(log)
