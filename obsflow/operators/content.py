"""Content: obtain each surviving report's data file and verify it.

Inline content is decoded in place.  Reports with links only try their
sorted cache links in order until one serves the file.  Against a mirror
table (what the caches returned per URL) the failover is a join on URL plus
a per-report minimum of the first served link; a live HTTP fetcher plugs in through
:mod:`obsflow.operators.fetch` and produces the same attempt rows.
Verification checks, in order: integrity present, method supported, content
decodes, size matches (inline content), digest matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions import codecs
from obsflow.functions import json as J
from obsflow.functions.urls import authority

TIMEOUT_MS = 10_000.0

UNAVAILABLE = "unavailable"
NO_INTEGRITY = "no integrity"
UNSUPPORTED = "unsupported method"
UNDECODABLE = "undecodable"
SIZE_MISMATCH = "size mismatch"
CHECKSUM_MISMATCH = "checksum mismatch"
OK = "ok"
INTEGRITY_ERRORS = (NO_INTEGRITY, UNSUPPORTED, UNDECODABLE, SIZE_MISMATCH, CHECKSUM_MISMATCH)


def mirror_by_url(mirror: DataFrame, timeout_ms: float = TIMEOUT_MS) -> DataFrame:
    """One row per URL: whether it serves the file, the body, the fastest time.

    A URL serves when some row has status 2xx, a body and an elapsed time
    within the timeout.  Rows of one URL normally agree on the body; if they
    do not, the fastest serving response wins (ties to the smaller body).
    """
    served = F.col("status").between(200, 299) & F.col("body").isNotNull() & (F.col("elapsed_ms") <= timeout_ms)
    return mirror.groupBy("url").agg(
        F.coalesce(F.max(served), F.lit(False)).alias("served"),
        F.min_by(F.when(served, F.col("body")), F.when(served, F.struct("elapsed_ms", "body"))).alias("served_body"),
        F.min("elapsed_ms").alias("elapsed_ms"),
    )


def link_attempts(survivors: DataFrame, responses: DataFrame) -> DataFrame:
    """Every link tried for reports without inline content, up to the first success.

    ``responses`` has one row per URL: ``url``, ``served``, ``served_body``,
    ``elapsed_ms`` (see :func:`mirror_by_url`).  Output: ``data_id``,
    ``attempt`` (1-based position in ``cache_links``), ``url``, ``host``,
    ``ok``, ``elapsed_ms`` and ``body`` (the file, on the successful row).
    """
    links = survivors.where(~F.col("content_present")).select(
        "data_id", F.posexplode("cache_links").alias("pos", "url")
    )
    tried = links.join(responses, "url", "left").select(
        "data_id",
        (F.col("pos") + 1).alias("attempt"),
        "url",
        F.coalesce("served", F.lit(False)).alias("ok"),
        "elapsed_ms",
        F.when(F.col("served"), F.col("served_body")).alias("body"),
    )
    # The first success per report is a map-side-combining min, and the join
    # back is one AQE can split for a hot report; a window per report would
    # put all of one report's links in a single task.
    first_ok = tried.where("ok").groupBy("data_id").agg(F.min("attempt").alias("_first_ok"))
    return (
        tried.join(first_ok, "data_id", "left")
        .where(F.col("_first_ok").isNull() | (F.col("attempt") <= F.col("_first_ok")))
        .drop("_first_ok")
        .withColumn("host", authority(F.col("url")))
    )


def fetch_attempts(attempts: DataFrame) -> DataFrame:
    """The audit rows: one per link tried."""
    return attempts.select("data_id", "attempt", "url", "host", "ok", "elapsed_ms")


def fetch_content(survivors: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per survivor: the downloaded body (if any), the serving URL and attempts.

    Inline reports have ``fetched`` false and null fetch columns.  Others
    have ``attempts`` = position of the success, or the number of links when
    none served (``body`` null then).
    """
    per_report = attempts.groupBy("data_id").agg(
        F.count("*").cast("int").alias("_tried"),
        F.max(F.when(F.col("ok"), F.col("url"))).alias("_served_url"),
        F.max(F.when(F.col("ok"), F.col("body"))).alias("_body"),
    )
    fetched = ~F.col("content_present")
    return (
        survivors.join(per_report, "data_id", "left")
        .withColumn("fetched", fetched)
        .withColumn("served_url", F.when(fetched, F.col("_served_url")))
        .withColumn("attempts", F.when(fetched, F.coalesce("_tried", F.lit(0))))
        .withColumn("body", F.when(fetched, F.col("_body")))
        .drop("_tried", "_served_url", "_body")
    )


def embed_content(fetched: DataFrame) -> DataFrame:
    """Store downloaded files as base64 content; drop reports nothing served.

    Adds ``encoding``, ``value``, ``size``: for fetched rows ``base64``, the
    body in base64 and its length; for inline rows the declared content.
    """
    from_link = F.col("fetched") & F.col("body").isNotNull()
    return (
        fetched.where(F.col("content_present") | from_link)
        .withColumn("encoding", F.when(from_link, F.lit("base64")).otherwise(F.col("content_encoding")))
        .withColumn("value", F.when(from_link, codecs.base64_text(F.col("body"))).otherwise(F.col("content_value")))
        .withColumn("size", F.when(from_link, F.length("body").cast("bigint")).otherwise(F.col("content_size")))
    )


def unavailable(fetched: DataFrame) -> DataFrame:
    """Reports with no inline content and no link that served the file."""
    return fetched.where(~F.col("content_present") & F.col("body").isNull())


def integrity_error(
    integrity_present, method, body, size_checked, declared_size, declared_digest, required: bool = True
):
    """First failing check as text, or null when every check passes.

    Unless ``required``, a report without a digest only needs content that
    decodes and has its declared size; a digest that is given must still match.
    """
    m = F.lower(method)
    supported = F.coalesce(m.isin(*codecs.SUPPORTED_METHODS), F.lit(False))
    size_ok = ~size_checked | F.coalesce(F.length(body).cast("bigint") == declared_size, F.lit(False))
    need_digest = integrity_present & supported & body.isNotNull() & size_ok
    d = codecs.digest(F.when(need_digest, m), F.when(need_digest, body))
    return (
        F.when(~integrity_present & F.lit(required), F.lit(NO_INTEGRITY))
        .when(integrity_present & ~supported, F.lit(UNSUPPORTED))
        .when(body.isNull(), F.lit(UNDECODABLE))
        .when(~size_ok, F.lit(SIZE_MISMATCH))
        .when(integrity_present & ~F.coalesce(d == declared_digest, F.lit(False)), F.lit(CHECKSUM_MISMATCH))
    )


def _with_bytes(df: DataFrame, name: str, body: Column) -> DataFrame:
    """Add ``body`` as column ``name``, decoded once per row although every check refers to it."""
    return J.add_once(df.withColumn("_bytes", body), name, F.col("_bytes")).drop("_bytes")


def verify_integrity(embedded: DataFrame) -> DataFrame:
    """Check every embedded report: method, decoding, size, digest.

    Adds ``method`` (lower-cased), ``decoded`` (the bytes) and ``error``.
    """
    decoded = codecs.decode_content(F.col("encoding"), F.col("value"))
    with_body = _with_bytes(embedded, "decoded", decoded)
    err = integrity_error(
        F.col("integrity_present"),
        F.col("integrity_method"),
        F.col("decoded"),
        F.lit(True),
        F.col("size"),
        F.col("integrity_value"),
    )
    return with_body.withColumn("method", F.lower("integrity_method")).withColumn("error", err)


def verify_content(fetched: DataFrame, require_integrity: bool = True) -> DataFrame:
    """Outcome per survivor: ``unavailable``, an integrity error, or ``ok``.

    Inline content is decoded by its encoding; downloaded files are used as
    they are, so the size check applies to inline content only.  ``body``
    holds the verified bytes and is null unless the outcome is ``ok``.
    """
    inline_body = codecs.decode_content(F.col("content_encoding"), F.col("content_value"))
    body = F.when(F.col("content_present"), inline_body).otherwise(F.col("body"))
    staged = _with_bytes(fetched, "_body", body)
    err = integrity_error(
        F.col("integrity_present"),
        F.col("integrity_method"),
        F.col("_body"),
        F.col("content_present"),
        F.col("content_size"),
        F.col("integrity_value"),
        require_integrity,
    )
    no_file = ~F.col("content_present") & F.col("body").isNull()
    outcome = F.when(no_file, F.lit(UNAVAILABLE)).otherwise(F.coalesce(err, F.lit(OK)))
    return (
        staged.withColumn("outcome", outcome)
        .withColumn("body", F.when(F.col("outcome") == OK, F.col("_body")))
        .drop("_body")
    )
