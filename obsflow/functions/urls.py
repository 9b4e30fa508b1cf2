"""URL parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def authority(url: Column) -> Column:
    """Host and, when written, port of an absolute URL, as written.

    ``try_parse_url`` keeps user information in the authority, so it is cut
    off here; text that is not an absolute URL with an authority gives null.
    """
    auth = F.try_parse_url(url, F.lit("AUTHORITY"))
    host_port = F.regexp_replace(auth, r"\A.*@", "")
    return F.when(host_port != "", host_port)
