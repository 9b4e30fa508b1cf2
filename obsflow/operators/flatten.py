"""Flatten decoded observations into 16-column long-format records.

Works on the decoded-observation topic (``{"notification", "data"}`` JSON per
row) and on features decoded in the same job.  Coordinates are GeoJSON order:
longitude, latitude, elevation.  A feature needs exactly three numeric
coordinates unless ``require_altitude=False``, which also accepts two and
leaves the altitude null.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions import json as J
from obsflow.functions.keys import record_key
from obsflow.functions.text import payload_text

FLAT_TEXT_COLUMNS = [
    "wigos_id",
    "result_time",
    "phenomenon_time",
    "latitude",
    "longitude",
    "altitude",
    "observed_property",
    "observed_value",
    "observed_unit",
    "notification_data_id",
    "notification_pubtime",
    "notification_datetime",
    "notification_wigos_id",
    "meta_broker",
    "meta_topic",
    "meta_time_received",
]


def parse_values(log: DataFrame) -> DataFrame:
    """Add ``doc``: the log value parsed as one JSON object (else null)."""
    return J.add_once(log, "doc", J.parse_object(payload_text(F.col("value"))))


def coordinate_count(coords: Column) -> Column:
    return F.when(J.is_array(coords), F.size(J.as_array(coords)))


def coordinates_ok(coords: Column, require_altitude: bool = True) -> Column:
    """An array of exactly three numbers (or two, when altitude is optional)."""
    n = coordinate_count(coords)
    sizes = n == 3 if require_altitude else n.isin(2, 3)
    all_numbers = F.forall(J.as_array(coords), J.is_number)
    return F.coalesce(sizes & all_numbers, F.lit(False))


def drop_unparsable(parsed: DataFrame, require_altitude: bool = True) -> DataFrame:
    """Add ``ok`` and ``n_coords`` for each parsed observation-log row."""
    coords = J.field(F.col("doc"), "data", "geometry", "coordinates")
    return parsed.withColumn("n_coords", coordinate_count(coords).cast("int")).withColumn(
        "ok", F.col("doc").isNotNull() & coordinates_ok(coords, require_altitude)
    )


def observation_record_key(doc: Column) -> Column:
    data_props = J.field(doc, "data", "properties")
    return record_key(
        J.string_of(J.field(data_props, "wigos_station_identifier")),
        J.string_of(J.field(doc, "notification", "properties", "data_id")),
        J.string_of(J.field(data_props, "resultTime")),
    )


def flat_text_fields(doc: Column) -> dict[str, Column]:
    """The 16 record fields from an observation document, times as written."""
    data_props = J.field(doc, "data", "properties")
    coords = J.as_array(J.field(doc, "data", "geometry", "coordinates"))
    n_props = J.field(doc, "notification", "properties")
    meta = J.field(doc, "notification", "_meta")

    def s(v):
        return J.string_of(v)

    return {
        "wigos_id": s(J.field(data_props, "wigos_station_identifier")),
        "result_time": s(J.field(data_props, "resultTime")),
        "phenomenon_time": s(J.field(data_props, "phenomenonTime")),
        "latitude": J.number_of(F.get(coords, 1)),
        "longitude": J.number_of(F.get(coords, 0)),
        "altitude": J.number_of(F.get(coords, 2)),
        "observed_property": s(J.field(data_props, "name")),
        "observed_value": J.number_of(J.field(data_props, "value")),
        "observed_unit": s(J.field(data_props, "units")),
        "notification_data_id": s(J.field(n_props, "data_id")),
        "notification_pubtime": s(J.field(n_props, "pubtime")),
        "notification_datetime": s(J.field(n_props, "datetime")),
        "notification_wigos_id": s(J.field(n_props, "wigos_station_identifier")),
        "meta_broker": s(J.field(meta, "broker")),
        "meta_topic": s(J.field(meta, "topic")),
        "meta_time_received": s(J.field(meta, "time_received")),
    }


def flatten_observations(parsed: DataFrame, require_altitude: bool = True) -> DataFrame:
    """Records from parsed observation-log rows that pass the coordinate check."""
    checked = drop_unparsable(parsed, require_altitude)
    fields = flat_text_fields(F.col("doc"))
    return checked.where("ok").select(
        "partition",
        "offset",
        observation_record_key(F.col("doc")).alias("record_key"),
        *[fields[c].alias(c) for c in FLAT_TEXT_COLUMNS],
    )


def unparsable_rows(parsed: DataFrame, require_altitude: bool = True) -> DataFrame:
    return drop_unparsable(parsed, require_altitude).where(~F.col("ok"))


def record_keys(parsed: DataFrame) -> DataFrame:
    """Routing key of every observation-log row whose value is a JSON object."""
    return parsed.where(F.col("doc").isNotNull()).select(
        "partition", "offset", observation_record_key(F.col("doc")).alias("record_key")
    )


def scan_json_log(parsed: DataFrame) -> DataFrame:
    """Identifying fields of each observation-log row; all null when not parsed."""
    doc = F.col("doc")
    return parsed.select(
        "partition",
        "offset",
        "timestamp",
        doc.isNotNull().alias("parsed"),
        J.string_of(J.field(doc, "notification", "properties", "data_id")).alias("data_id"),
        J.string_of(J.field(doc, "data", "id")).alias("feature_id"),
        J.string_of(J.field(doc, "data", "properties", "wigos_station_identifier")).alias("station"),
    )


def log_batches(log: DataFrame, max_rows: int) -> Iterator[DataFrame]:
    """The log from its earliest offset on, in parts of at most ``max_rows`` rows.

    A part is a range of offsets in each partition, so it needs no sort, and the
    bounds reach the scan.  Every row is in exactly one part.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    # One row for each partition of the log.
    bounds = log.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).orderBy("partition").collect()
    share = max(1, max_rows // max(1, len(bounds)))
    together = max_rows // share
    for at in range(0, len(bounds), together):
        some = bounds[at : at + together]
        for k in range(max(b["last"] - b["first"] for b in some) // share + 1):
            ranges = [F.col("partition").eqNullSafe(b["partition"]) & F.col("offset").between(b["first"] + k * share, b["first"] + (k + 1) * share - 1) for b in some]
            yield log.where(functools.reduce(operator.or_, ranges))
