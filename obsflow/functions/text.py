"""Payload bytes to text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Noncharacters, which text in interchange does not hold.
HELD = "\ufdd0\ufdd1\ufdd0"


def payload_text(payload: Column) -> Column:
    """Decode UTF-8, dropping every invalid byte sequence.

    Valid payloads are cast as they are.  Otherwise ``make_valid_utf8``
    replaces each invalid sequence with U+FFFD, and those replacement
    characters are removed again so that nothing is added to the text.  A
    U+FFFD that was sent is held by a noncharacter sequence meanwhile.
    """
    held = F.replace(payload.cast("string"), F.lit("\ufffd"), F.lit(HELD))
    repaired = F.replace(F.make_valid_utf8(held), F.lit("\ufffd"), F.lit(""))
    return F.when(F.is_valid_utf8(payload), payload.cast("string")).otherwise(F.replace(repaired, F.lit(HELD), F.lit("\ufffd")))


def is_blank(payload: Column) -> Column:
    """Null, zero bytes, or only Unicode white space once decoded."""
    text = payload_text(payload)
    return F.coalesce(text.rlike(r"(?U)\A\s*\z"), F.lit(True))
