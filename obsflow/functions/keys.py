"""Keys: generated report ids and routing keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(*parts: Column) -> Column:
    """A lower-case, UUID-shaped text derived from ``parts`` by SHA-256.

    The same inputs give the same id on every rerun and replay; different
    inputs give different ids.  Version nibble 5 and an RFC 4122 variant
    nibble make the text a well-formed name-based UUID.
    """
    h = F.sha2(F.concat_ws("\u0001", *[p.cast("string") for p in parts]), 256)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def none_text(c: Column) -> Column:
    return F.coalesce(c, F.lit("None"))


def record_key(wigos_id: Column, data_id: Column, result_time: Column) -> Column:
    """``wigos_id-data_id-result_time``, each null written as ``None``.

    A routing key: every quantity of one report shares it, so it is never
    used to remove duplicates.
    """
    return F.concat_ws("-", none_text(wigos_id), none_text(data_id), none_text(result_time))
