"""Notification validation: the message schema as eight named rules.

Each rule is one boolean column expression over the parsed document, so a
whole table is checked in the JVM in one pass and every failed rule is named.
A rule whose input is missing or null fails; unknown extra keys are allowed.

V1 envelope: an object with ``id`` (string), ``type`` ("Feature"),
   ``geometry``, ``properties`` and ``links``.
V2 version: exactly one of ``conformsTo`` (array of strings) and
   ``version`` ("v04").
V3 geometry: null, a Point with at least two numbers, or a Polygon whose
   rings each hold at least four positions of at least two numbers.
V4 properties: an object with string ``pubtime`` and ``data_id``; optional
   string ``metadata_id`` and ``producer``, boolean ``cache``.
V5 time: exactly one of ``datetime`` (string or null) and the pair
   ``start_datetime``/``end_datetime`` (strings).
V6 integrity: optional object with a string ``value`` and a ``method``
   among the six SHA-2/SHA-3 names (case-sensitive).
V7 content: optional object with ``encoding`` in utf-8/base64/gzip, integer
   ``size`` up to 4096 and string ``value`` of at most 4096 characters.
V8 links: at least one object, each with string ``rel`` and ``href``;
   optional string ``type``/``hreflang``/``title``, integer ``length`` and a
   ``security`` object whose entries are references or security schemes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions import json as J
from obsflow.session import built_once

RULES = ("V1", "V2", "V3", "V4", "V5", "V6", "V7", "V8")

INTEGRITY_METHODS = ("sha256", "sha384", "sha512", "sha3-256", "sha3-384", "sha3-512")
CONTENT_ENCODINGS = ("utf-8", "base64", "gzip")
MAX_CONTENT = 4096

# Keys of a link's security object that must hold a reference or scheme.
SECURITY_KEY = r"\A[a-zA-Z0-9.\-_]+\z"


def _opt(v: Column, check) -> Column:
    """Absent passes; present must satisfy ``check``."""
    return v.isNull() | check(v)


def _eq_string(v: Column, *allowed: str) -> Column:
    return F.coalesce(J.string_of(v).isin(*allowed), F.lit(False))


def _keys_within(v: Column, allowed: tuple[str, ...]) -> Column:
    """Every key of the object is listed or starts with ``x-``."""
    return F.coalesce(
        F.forall(J.object_keys(v), lambda k: k.isin(*allowed) | k.startswith("x-")),
        F.lit(False),
    )


def _string_map(v: Column) -> Column:
    return J.is_object(v) & F.coalesce(
        F.forall(F.map_values(J.as_object(v)), lambda x: J.is_string(x)), F.lit(False)
    )


def _flow(v: Column, required: tuple[str, ...], allowed: tuple[str, ...]) -> Column:
    ok = J.is_object(v) & _keys_within(v, allowed)
    for key in required:
        ok = ok & J.present(v, key)
    for key in allowed:
        check = _string_map if key == "scopes" else J.is_string
        ok = ok & _opt(J.field(v, key), check)
    return ok


def _flows(v: Column) -> Column:
    implicit = J.field(v, "implicit")
    password = J.field(v, "password")
    client = J.field(v, "clientCredentials")
    code = J.field(v, "authorizationCode")
    return (
        J.is_object(v)
        & _keys_within(v, ("implicit", "password", "clientCredentials", "authorizationCode"))
        & _opt(implicit, lambda f: _flow(f, ("authorizationUrl", "scopes"), ("authorizationUrl", "refreshUrl", "scopes")))
        & _opt(password, lambda f: _flow(f, ("tokenUrl",), ("tokenUrl", "refreshUrl", "scopes")))
        & _opt(client, lambda f: _flow(f, ("tokenUrl",), ("tokenUrl", "refreshUrl", "scopes")))
        & _opt(
            code,
            lambda f: _flow(
                f, ("authorizationUrl", "tokenUrl"), ("authorizationUrl", "tokenUrl", "refreshUrl", "scopes")
            ),
        )
    )


def _scheme(v: Column) -> Column:
    """One of the four security schemes (their ``type`` values exclude each other)."""
    kind = J.field(v, "type")
    desc = _opt(J.field(v, "description"), J.is_string)
    api_key = (
        _eq_string(kind, "apiKey")
        & _keys_within(v, ("type", "name", "in", "description"))
        & J.is_string(J.field(v, "name"))
        & _eq_string(J.field(v, "in"), "header", "query", "cookie")
    )
    scheme = J.field(v, "scheme")
    bearer = _eq_string(scheme, "bearer")
    http = (
        _eq_string(kind, "http")
        & _keys_within(v, ("type", "scheme", "bearerFormat", "description"))
        & J.is_string(scheme)
        & _opt(J.field(v, "bearerFormat"), J.is_string)
        & (bearer | ~J.present(v, "bearerFormat"))
    )
    oauth2 = (
        _eq_string(kind, "oauth2")
        & _keys_within(v, ("type", "flows", "description"))
        & _flows(J.field(v, "flows"))
    )
    oidc = (
        _eq_string(kind, "openIdConnect")
        & _keys_within(v, ("type", "openIdConnectUrl", "description"))
        & J.is_string(J.field(v, "openIdConnectUrl"))
    )
    return J.is_object(v) & desc & (api_key | http | oauth2 | oidc)


def _security_entry(v: Column) -> Column:
    reference = J.is_object(v) & J.is_string(J.field(v, "$ref"))
    return reference | _scheme(v)


def _security(v: Column) -> Column:
    entries = F.map_filter(J.as_object(v), lambda k, _: k.rlike(SECURITY_KEY))
    return J.is_object(v) & F.coalesce(F.forall(F.map_values(entries), _security_entry), F.lit(False))


def _link(v: Column) -> Column:
    return J.by_key(
        v,
        lambda link: link.isNotNull()
        & J.is_string(link["rel"])
        & J.is_string(link["href"])
        & _opt(link["type"], J.is_string)
        & _opt(link["hreflang"], J.is_string)
        & _opt(link["title"], J.is_string)
        & _opt(link["length"], J.is_integer)
        & _opt(link["security"], _security),
    )


def _position(p: Column) -> Column:
    return J.is_array(p) & (F.size(J.as_array(p)) >= 2) & F.coalesce(
        F.forall(J.as_array(p), J.is_number), F.lit(False)
    )


def _geometry(g: Column) -> Column:
    kind = J.field(g, "type")
    coords = J.field(g, "coordinates")
    point = _eq_string(kind, "Point") & _position(coords)

    def ring(r: Column) -> Column:
        return J.is_array(r) & (F.size(J.as_array(r)) >= 4) & F.coalesce(
            F.forall(J.as_array(r), _position), F.lit(False)
        )

    polygon = _eq_string(kind, "Polygon") & J.is_array(coords) & F.coalesce(
        F.forall(J.as_array(coords), ring), F.lit(False)
    )
    return J.is_json_null(g) | (J.is_object(g) & (point | polygon))


def rule_columns(doc: Column, properties: Column, data_id_generated: Column) -> dict[str, Column]:
    """The eight rules as non-null booleans (true = passes).

    ``doc`` and ``properties`` are maps of the keys of the document and of its ``properties``.
    ``data_id_generated`` marks rows whose ``properties.data_id`` was
    backfilled; such an id counts as a present string (and creates
    ``properties`` when it was absent).
    """
    gen = F.coalesce(data_id_generated, F.lit(False))
    props = doc["properties"]
    has_props = props.isNotNull() | gen

    v1 = (
        doc.isNotNull()
        & J.is_string(doc["id"])
        & _eq_string(doc["type"], "Feature")
        & doc["geometry"].isNotNull()
        & has_props
        & doc["links"].isNotNull()
    )

    conforms = doc["conformsTo"]
    version = doc["version"]
    conforms_ok = J.is_array(conforms) & F.coalesce(F.forall(J.as_array(conforms), J.is_string), F.lit(False))
    v2 = (conforms.isNotNull() != version.isNotNull()) & _opt(conforms, lambda _: conforms_ok) & _opt(
        version, lambda v: _eq_string(v, "v04")
    )

    geometry = doc["geometry"]
    v3 = geometry.isNotNull() & _geometry(geometry)

    props_obj = properties.isNotNull() | (props.isNull() & gen)
    data_id_ok = gen | J.is_string(properties["data_id"])
    v4 = (
        props_obj
        & J.is_string(properties["pubtime"])
        & data_id_ok
        & _opt(properties["metadata_id"], J.is_string)
        & _opt(properties["producer"], J.is_string)
        & _opt(properties["cache"], J.is_boolean)
    )

    dt = properties["datetime"]
    start = properties["start_datetime"]
    end = properties["end_datetime"]
    interval = start.isNotNull() & end.isNotNull()
    v5 = (
        props_obj
        & (interval != dt.isNotNull())
        & _opt(dt, lambda v: J.is_string(v) | J.is_json_null(v))
        & _opt(start, J.is_string)
        & _opt(end, J.is_string)
    )

    integrity = properties["integrity"]
    v6 = props_obj & _opt(
        integrity,
        lambda v: J.is_object(v)
        & _eq_string(J.field(v, "method"), *INTEGRITY_METHODS)
        & J.is_string(J.field(v, "value")),
    )

    content = properties["content"]
    v7 = props_obj & _opt(
        content,
        lambda v: J.is_object(v)
        & _eq_string(J.field(v, "encoding"), *CONTENT_ENCODINGS)
        & J.is_integer(J.field(v, "size"))
        & F.coalesce(J.integer_of(J.field(v, "size")) <= MAX_CONTENT, F.lit(False))
        & J.is_string(J.field(v, "value"))
        & F.coalesce(F.length(J.string_of(J.field(v, "value"))) <= MAX_CONTENT, F.lit(False)),
    )

    links = doc["links"]
    v8 = (
        J.is_array(links)
        & (F.size(J.as_array(links)) >= 1)
        & F.coalesce(F.forall(J.as_array(links), _link), F.lit(False))
    )

    rules = dict(zip(RULES, (v1, v2, v3, v4, v5, v6, v7, v8)))
    return {k: F.coalesce(v, F.lit(False)) for k, v in rules.items()}


def violations(doc: Column, data_id_generated: Column) -> Column:
    """Sorted names of the failed rules; empty when the document is valid."""

    def failed(keys: Column, properties: Column) -> Column:
        rules = rule_columns(keys, properties, data_id_generated)
        return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in rules.items()]))

    return J.by_key(doc, lambda keys: J.by_key(keys["properties"], lambda properties: failed(keys, properties)))


def violations_of_notifications() -> Column:
    """:func:`violations` over the ``doc`` and ``data_id_generated`` columns.

    The rule expression has thousands of nodes and takes seconds to build
    through the Python bridge, so it is built once per Spark context.
    """
    return built_once("violations", lambda: violations(F.col("doc"), F.col("data_id_generated")))


def validate_notifications(notifications: DataFrame) -> DataFrame:
    """Add ``violations`` and ``valid`` to ingested notification rows."""
    checked = J.add_once(notifications, "violations", violations_of_notifications())
    return checked.withColumn("valid", F.size("violations") == 0)
