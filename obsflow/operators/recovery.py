"""A second chance for reports whose content was rejected.

The chain checks only the first copy of a report.  Here every valid copy of a
lost report offers what it has: its inline content, then the file of each of its
own canonical links.  The first offer that passes the checks of its own copy is
taken, in order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.operators import content as C

_CHECKED = ["content_encoding", "content_value", "content_size", "integrity_present", "integrity_method", "integrity_value"]
_ORDER = ["meta_time_received", "partition", "offset", "position"]


def offers(copies: DataFrame, responses: DataFrame) -> DataFrame:
    """What each copy offers, as rows for the content checks; ``position`` 0 is inline content, then come the links.

    Links that serve nothing make no offer.  ``responses`` has one row for each
    URL, as for the download of content.
    """
    own = ["data_id", *_ORDER[:3], *_CHECKED]
    inline = copies.where("content_present").select(
        *own, F.lit(0).alias("position"), F.lit(None).cast("string").alias("url"), F.lit(True).alias("content_present"), F.lit(None).cast("binary").alias("body")
    )
    links = copies.select(*own, F.posexplode("hrefs").alias("at", "url"))
    served = responses.where("served").select("url", F.col("served_body").alias("body"))
    linked = links.join(served, "url").select(*own, (F.col("at") + 1).alias("position"), "url", F.lit(False).alias("content_present"), "body")
    return inline.unionByName(linked)


def recover_lost(verified: DataFrame, valid: DataFrame, responses: DataFrame) -> DataFrame:
    """One row for each report with another outcome than ``ok``, and what one of its copies could still give.

    ``recovered`` tells whether an offer was good; ``partition``, ``offset``,
    ``served_url`` (null for inline content) and ``body`` say which.  Only the
    copies of lost reports are looked at, and of the good offers only the first
    one in each task moves on.
    """
    lost = verified.where(F.col("outcome") != C.OK).select("data_id", "outcome")
    good = C.verify_content(offers(valid.join(lost, "data_id", "left_semi"), responses)).where(F.col("outcome") == C.OK)
    found = F.struct(F.lit(True).alias("recovered"), "partition", "offset", F.col("url").alias("served_url"), "body")
    first = good.groupBy("data_id").agg(F.min_by(found, F.struct(*_ORDER)).alias("first"))
    return lost.join(first, "data_id", "left").select(
        "data_id", "outcome", F.coalesce("first.recovered", F.lit(False)).alias("recovered"), "first.partition", "first.offset", "first.served_url", "first.body"
    )
