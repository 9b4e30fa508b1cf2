"""Strictly typed access to JSON documents held as Spark VARIANT values.

A struct schema cannot tell an absent key from a null one, and ``from_json``
converts numbers to text where a string is declared.  The rules of the
message schema need both distinctions, so documents are parsed once into a
VARIANT and every access below checks the JSON type of the value it reads.

Conventions: ``field`` gives SQL null only when the key is absent; a JSON
null is a VARIANT null (``is_json_null``).  Every predicate returns a
non-null boolean so that a missing input never passes a check by default.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOATING = ("FLOAT", "DOUBLE")

# Second element appended after a document before parsing; a text followed by
# anything other than white space cannot leave it in second position.
_END_MARK = "#obsflow-end-of-document#"


def _path(keys: tuple[str | int, ...]) -> str:
    parts = []
    for k in keys:
        if isinstance(k, int):
            parts.append(f"[{k}]")
        else:
            parts.append("['" + k.replace("'", "\\'") + "']")
    return "$" + "".join(parts)


def field(v: Column, *keys: str | int) -> Column:
    """The sub-value at ``keys`` as a VARIANT; SQL null only when absent."""
    return F.try_variant_get(v, _path(keys), "variant") if keys else v


def present(v: Column, *keys: str | int) -> Column:
    """Whether the key path exists, even when it holds JSON null."""
    return field(v, *keys).isNotNull()


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def _string_bytes(v: Column, *keys: str | int) -> Column:
    """The UTF-8 bytes of a JSON string: no other JSON type converts to binary."""
    return F.try_variant_get(v, _path(keys), "binary")


def is_string(v: Column) -> Column:
    return _string_bytes(v).isNotNull()


def is_boolean(v: Column) -> Column:
    return F.coalesce(_kind(v) == "BOOLEAN", F.lit(False))


def is_number(v: Column) -> Column:
    k = _kind(v)
    return F.coalesce(k.isin(*_INTEGRAL, *_FLOATING) | k.startswith("DECIMAL"), F.lit(False))


def is_integer(v: Column) -> Column:
    """A JSON number with no fractional part; ``5.0`` counts as an integer."""
    k = _kind(v)
    d = F.try_variant_get(v, "$", "double")
    integral_decimal = k.startswith("DECIMAL") & (d == F.floor(d))
    integral_float = k.isin(*_FLOATING) & (d == F.floor(d))
    return F.coalesce(k.isin(*_INTEGRAL) | integral_decimal | integral_float, F.lit(False))


def as_object(v: Column) -> Column:
    """The value as ``map<string, variant>`` when it is a JSON object, else null."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_object(v: Column) -> Column:
    """Whether the value is a JSON object (JSON null is not).

    Casting to an empty struct succeeds exactly for objects and copies no
    field, unlike a cast to a map or ``schema_of_variant``.
    """
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def as_array(v: Column) -> Column:
    """The value as ``array<variant>`` when it is a JSON array, else null."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_array(v: Column) -> Column:
    return F.coalesce(as_array(v).isNotNull() & ~is_json_null(v), F.lit(False))


def string_of(v: Column, *keys: str | int) -> Column:
    """The text of a JSON string, at ``keys`` if given; null for any other type or when absent."""
    return _string_bytes(v, *keys).cast("string")


def number_of(v: Column) -> Column:
    """A JSON number as a double; null for any other type (``"12"`` included)."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def integer_of(v: Column) -> Column:
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))


def boolean_of(v: Column) -> Column:
    return F.when(is_boolean(v), F.try_variant_get(v, "$", "boolean"))


def parse_document(text: Column) -> Column:
    """Parse text that must hold exactly one JSON value, white space around it.

    ``try_parse_json`` stops after the first complete value and ignores what
    follows; wrapping the text in an array with a fixed second element turns
    any trailing text into a parse failure or a misplaced mark.  Returns the
    value as a VARIANT, or null for malformed text, duplicate keys or NaN.
    """

    def document(parts: Column) -> Column:
        complete = (F.size(parts) == 2) & (string_of(F.get(parts, 1)) == F.lit(_END_MARK))
        return F.when(F.coalesce(complete, F.lit(False)), F.get(parts, 0))

    return computed_once(as_array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f'\n,"{_END_MARK}"]')))), document)


def parse_object(text: Column) -> Column:
    """Like :func:`parse_document`, but null unless the value is a JSON object."""
    return computed_once(parse_document(text), lambda doc: F.when(is_object(doc), doc))


def object_keys(v: Column) -> Column:
    """Keys of a JSON object (null when the value is not an object)."""
    return F.map_keys(as_object(v))


def array_or_empty(v: Column) -> Column:
    return F.coalesce(as_array(v), F.array().cast("array<variant>"))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once per row however often ``use`` refers to it.

    A column that appears several times in an expression is otherwise evaluated
    each time, which for a parsed document costs far more than all else.
    """
    return F.transform(F.array(value), use)[0]


def by_key(v: Column, use: Callable[[Column], Column]) -> Column:
    """``use(keys)``, with ``keys`` the map of a JSON object's keys (null for any other value), read once per row.

    Many keys of one object are best looked up there: each call of ``field``
    searches the object again, and one that finds nothing is slow.
    """
    return computed_once(as_object(v), use)


def add_once(df, name: str, expr: Column):
    """Add column ``name`` = ``expr``, evaluated exactly once per row.

    Predicate pushdown substitutes a projected alias into every filter above
    it, so a parsed document referenced by hundreds of rule checks would be
    parsed hundreds of times per row.  The output of a one-element
    ``explode`` is a new attribute the optimizer cannot inline, so filters
    stop there and read the computed value.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
