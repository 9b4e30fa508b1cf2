"""Typed fields of a parsed notification document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions import json as J
from obsflow.functions.codecs import base64_text
from obsflow.session import built_once


def canonical_links(doc: Column) -> Column:
    """``href`` of every link whose ``rel`` is exactly ``canonical``, in order.

    Repeats are kept and links without a string ``href`` skipped; the array is
    empty when ``links`` is absent, not an array or has no canonical link.
    """
    href = lambda link: F.when(J.string_of(link["rel"]) == "canonical", J.string_of(link["href"]))
    return F.array_compact(F.transform(J.array_or_empty(J.field(doc, "links")), lambda link: J.by_key(link, href)))


def with_fields(df: DataFrame, doc: str = "doc") -> DataFrame:
    """Add the typed notification fields later stages need, read once from ``doc``."""
    read = J.add_once(df, "_fields", built_once(f"notification-fields-{doc}", lambda: _fields(F.col(doc))))
    return read.withColumns({name: F.col("_fields")[name] for name in FIELDS}).drop("_fields")


FIELDS = [
    "message_id",
    "hrefs",
    "pubtime_text",
    "datetime_text",
    "end_datetime_text",
    "station",
    "content_present",
    "content_encoding",
    "content_value",
    "content_size",
    "integrity_present",
    "integrity_method",
    "integrity_value",
]


def _fields(doc: Column) -> Column:
    """A struct of all ``FIELDS``."""

    def read(keys: Column, properties: Column) -> Column:
        content, integrity = properties["content"], properties["integrity"]
        values = [
            J.string_of(keys["id"]),
            canonical_links(doc),
            J.string_of(properties["pubtime"]),
            J.string_of(properties["datetime"]),
            J.string_of(properties["end_datetime"]),
            J.string_of(properties["wigos_station_identifier"]),
            content.isNotNull(),
            J.string_of(content, "encoding"),
            J.string_of(content, "value"),
            J.integer_of(J.field(content, "size")),
            integrity.isNotNull(),
            J.string_of(integrity, "method"),
            J.string_of(integrity, "value"),
        ]
        return F.struct(*[v.alias(name) for name, v in zip(FIELDS, values, strict=True)])

    return J.by_key(doc, lambda keys: J.by_key(keys["properties"], lambda properties: read(keys, properties)))


def with_keys(doc: Column, values: dict[str, Column], properties: dict[str, Column]) -> Column:
    """The document as a map of its keys, with ``values`` set in it and ``properties`` in its ``properties``.

    A column that is null leaves the key as it was.
    """
    empty = J.as_object(F.parse_json(F.lit("{}")))

    def put(keys: Column, new: dict[str, Column]) -> Column:
        given = F.map_from_entries(F.filter(F.array(*[F.struct(F.lit(k), v) for k, v in new.items()]), lambda e: e["col2"].isNotNull()))
        merged = lambda added: F.map_concat(F.map_filter(F.coalesce(keys, empty), lambda k, _: ~F.map_contains_key(added, k)), added)
        return J.computed_once(given, merged)

    def changed(doc: Column) -> Column:
        inner = put(J.as_object(J.field(doc, "properties")), properties)
        return put(J.as_object(doc), values | {"properties": F.to_variant_object(inner)})

    return J.computed_once(doc, changed)


def embedded(body: Column) -> Column:
    """A file as the ``content`` of a notification."""
    return F.to_variant_object(F.struct(F.lit("base64").alias("encoding"), F.length(body).alias("size"), base64_text(body).alias("value")))


# Columns carried from each surviving copy to the content and decode stages.
SURVIVOR_FIELDS = [
    "partition",
    "offset",
    "message_id",
    "meta_time_received",
    "meta_broker",
    "meta_topic",
    "data_id_generated",
    "pubtime_text",
    "datetime_text",
    "end_datetime_text",
    "station",
    "content_present",
    "content_encoding",
    "content_value",
    "content_size",
    "integrity_present",
    "integrity_method",
    "integrity_value",
]
