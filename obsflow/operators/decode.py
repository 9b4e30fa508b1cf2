"""Decode: expand each verified report into one row per observation feature.

A decoder maps ``bytes -> array of GeoJSON features``.  JSON content
(the form the caches serve here) is decoded in the JVM: parse once, check
that it is an array of objects, ``posexplode``.  The position from
``posexplode`` is the feature's index within its own report, so keys
(``data_id-i``) never depend on batching and need no window or shuffle.
Binary formats plug in through :func:`decode_with`, which runs a Python
decoder per Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from obsflow.functions import json as J
from obsflow.functions.text import payload_text

FEATURE_COLUMNS = [
    "wigos_station_identifier",
    "name",
    "value",
    "units",
    "result_time",
    "phenomenon_time",
    "coordinates",
]


def features_of(body: Column) -> Column:
    """The body's features as ``array<variant>``; null unless a JSON array of objects."""
    listed = J.computed_once(J.parse_document(payload_text(body)), lambda doc: F.when(~J.is_json_null(doc), J.as_array(doc)))
    return J.computed_once(listed, lambda arr: F.when(F.coalesce(F.forall(arr, J.is_object), F.lit(False)), arr))


def feature_fields(f: Column) -> dict[str, Column]:
    """Typed fields of one feature, each null when absent or of another JSON type."""
    text = lambda key: J.string_of(f, "properties", key)
    coords = J.field(f, "geometry", "coordinates")
    return {
        "wigos_station_identifier": text("wigos_station_identifier"),
        "name": text("name"),
        "value": J.number_of(J.field(f, "properties", "value")),
        "units": text("units"),
        "result_time": text("resultTime"),
        "phenomenon_time": text("phenomenonTime"),
        "coordinates": F.when(J.is_array(coords), F.transform(J.as_array(coords), J.number_of)),
    }


def with_features(verified: DataFrame) -> DataFrame:
    """Add ``features`` (null for an undecodable body) to verified reports.

    They come from ``decoded`` where a decoder has been at work, else from ``body``.
    """
    body = F.encode("decoded", "UTF-8") if "decoded" in verified.columns else F.col("body")
    return J.add_once(verified, "features", features_of(body)).drop("decoded")


def decode_reports(with_feats: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """One row per feature of each decodable report, keyed ``data_id-i``."""
    exploded = with_feats.where(F.col("features").isNotNull()).select(
        "data_id", *carry, F.posexplode("features").alias("position", "_f")
    )
    fields = feature_fields(F.col("_f"))
    return exploded.select(
        F.concat_ws("-", F.col("data_id"), F.col("position").cast("string")).alias("key"),
        "data_id",
        F.col("position").cast("int").alias("position"),
        *[fields[c].alias(c) for c in FEATURE_COLUMNS],
        *carry,
    )


def undecodable(with_feats: DataFrame) -> DataFrame:
    return with_feats.where(F.col("features").isNull())


def observation_keys(decoded: DataFrame) -> DataFrame:
    """``key``, ``data_id`` and the per-report index ``i``."""
    return decoded.select("key", "data_id", F.col("position").alias("i"))


def decode_with(verified: DataFrame, decoder: Callable[[bytes], Iterable[str]]) -> DataFrame:
    """``verified`` with ``decoded``, what a Python ``decoder`` makes of each body: a JSON list of the features it returns.

    The decoder returns each feature as JSON text.  It runs once per report
    inside Arrow batches on the executors; a report it cannot decode has null
    instead of failing the job.  A missing package does fail it.  ``body`` is null
    afterwards: it stays where it was decoded.
    """

    def text(body: bytes | None) -> str | None:
        try:
            return None if body is None else "[" + ",".join(decoder(body)) + "]"
        except ImportError:  # no fault of the report
            raise
        except Exception:
            return None

    rows = verified.drop("decoded")
    at = rows.columns.index("body")
    schema = T.StructType([*rows.schema.fields]).add("decoded", "string")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            found = pa.array((text(b.as_py()) for b in batch.column(at)), pa.string())
            columns = [pa.nulls(batch.num_rows, pa.binary()) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip([*columns, found], arrow.types)], schema=arrow)

    return rows.mapInArrow(run, schema)
