"""Broker topic subscriptions as one anchored regular expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_FILTERS = "cache/a/wis2/#"


def _literal(level: str) -> str:
    # Escape every character that is not a letter, digit or underscore; Java
    # regular expressions accept a backslash before any such character.
    return "".join(ch if (ch.isalnum() or ch == "_") else "\\" + ch for ch in level)


def filter_regex(filters: str) -> str:
    """Translate comma-separated subscription filters into one regex.

    Levels are separated by ``/``.  ``+`` stands for exactly one level of any
    text; a final ``#`` for any number of remaining levels, none included, so
    ``a/#`` matches ``a`` as well as ``a/b/c``.  Other levels match only
    identical text, case included.
    """
    alternatives = []
    for raw in filters.split(","):
        f = raw.strip()
        if not f:
            continue
        levels = f.split("/")
        multi = levels[-1] == "#"
        if multi:
            levels = levels[:-1]
        parts = ["[^/]*" if lv == "+" else _literal(lv) for lv in levels]
        body = "/".join(parts)
        if multi:
            body = body + "(?:/.*)?" if parts else ".*"
        alternatives.append(body)
    if not alternatives:
        return r"\A(?!)"
    return r"(?s)\A(?:" + "|".join(alternatives) + r")\z"


def literal_prefixes(filters: str) -> list[str] | None:
    """Literal text every matching topic starts with, per filter; None if some filter has none."""
    out = []
    for raw in filters.split(","):
        f = raw.strip()
        if not f:
            continue
        literal = []
        for lv in f.split("/"):
            if lv in ("+", "#"):
                break
            literal.append(lv)
        if not literal:
            return None
        out.append("/".join(literal))
    return out


def topic_matches(topic: Column, filters: str = DEFAULT_FILTERS) -> Column:
    """Whether the topic matches any filter.

    The literal prefixes of the filters are tested first with ``startswith``,
    which Parquet readers push down to skip row groups and files; the exact
    level-by-level match is the regular expression.
    """
    exact = F.coalesce(topic.rlike(filter_regex(filters)), F.lit(False))
    prefixes = literal_prefixes(filters)
    if not prefixes:
        return exact
    pushed = topic.startswith(prefixes[0])
    for p in prefixes[1:]:
        pushed = pushed | topic.startswith(p)
    # Never null: a null topic makes ``exact`` false.
    return pushed & exact


def centre_of(topic: Column) -> Column:
    """The publishing centre: the fourth ``/``-separated level of a topic."""
    return F.get(F.split(topic, "/"), 3)
