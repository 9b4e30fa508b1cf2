"""Live download of data files with failover, as a distributed job.

Reports without inline content try their sorted cache links in order, all within
one task: the first link that serves the file ends the search, so no link is tried
after a success and none twice.  Every task holds one session and downloads for
several reports at a time, with a timeout and, if given, a limit on size.  Only
``http``/``https`` URLs (optionally on an allow-list of hosts) are fetched,
because URLs come from untrusted messages.  What was downloaded is written once to
the shared scratch folder, and everything after reads it from there.

The result has the shape of :func:`obsflow.operators.content.link_attempts`
and plugs into the rest of the chain unchanged.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.functions.urls import authority
from obsflow.session import as_table

TIMEOUT_S = 10.0
THREADS_PER_TASK = 8
REPORTS_AT_ONCE = 32  # whose files a task holds in memory before it passes them on

# fetch(url) -> (ok, body or None, elapsed_ms or None)
Fetcher = Callable[[str], tuple[bool, bytes | None, float | None]]

RESULT = T.StructType(
    [
        T.StructField("data_id", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("elapsed_ms", T.DoubleType()),
        T.StructField("body", T.BinaryType()),
    ]
)


def http_fetcher(
    timeout_s: float = TIMEOUT_S, max_bytes: int | None = None, allowed_hosts: Iterable[str] | None = None
) -> Callable[[], Fetcher]:
    """A factory of HTTP fetchers, one per task, each with its own session.

    A response counts as served when its status is 2xx and its body arrives
    within the timeout and, if given, ``max_bytes``; anything else is a failed
    link.
    """
    allowed = set(allowed_hosts) if allowed_hosts else None

    def make() -> Fetcher:
        import requests

        session = requests.Session()

        def fetch(url: str):
            parts = urlsplit(url)
            if parts.scheme not in ("http", "https") or (allowed is not None and parts.hostname not in allowed):
                return False, None, None
            start = time.monotonic()
            try:
                with session.get(url, timeout=timeout_s, stream=True) as resp:
                    chunks, size = [], 0
                    for chunk in resp.iter_content(65536):
                        size += len(chunk)
                        if (max_bytes is not None and size > max_bytes) or time.monotonic() - start > timeout_s:
                            return False, None, (time.monotonic() - start) * 1000
                        chunks.append(chunk)
                    elapsed = (time.monotonic() - start) * 1000
                    if not 200 <= resp.status_code <= 299:
                        return False, None, elapsed
                    return True, b"".join(chunks), elapsed
            except Exception:
                return False, None, None

        return fetch

    return make


def fetch_attempts_live(
    survivors: DataFrame, make_fetcher: Callable[[], Fetcher], threads: int = THREADS_PER_TASK, spread: int | None = None
) -> DataFrame:
    """Download each report's file from the first of its links that serves it.

    Returns one row per link tried: ``data_id``, ``attempt``, ``url``,
    ``host``, ``ok``, ``elapsed_ms``, ``body``.  Reports are dealt out evenly
    over ``spread`` tasks (default: the session's parallelism), so a busy host
    does not pile up in one task.  A task that fails downloads its reports
    again; once the table is written, nothing does.
    """

    def tried(fetch: Fetcher, data_id: str, links: Iterable[str]) -> list[tuple]:
        rows = []
        for attempt, url in enumerate(links, 1):
            ok, body, elapsed_ms = fetch(url)
            rows.append((data_id, attempt, url, ok, elapsed_ms, body if ok else None))
            if ok:
                break
        return rows

    def run(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        fetch = make_fetcher()
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                for start in range(0, len(pdf), REPORTS_AT_ONCE):
                    some = pdf.iloc[start : start + REPORTS_AT_ONCE]
                    found = pool.map(lambda report: tried(fetch, *report), zip(some["data_id"], some["cache_links"]))
                    yield pd.DataFrame([row for rows in found for row in rows], columns=RESULT.names).astype({"attempt": "int32"})

    slots = spread or survivors.sparkSession.sparkContext.defaultParallelism
    reports = survivors.where(~F.col("content_present")).select("data_id", "cache_links").repartition(slots)
    return as_table(reports.mapInPandas(run, RESULT), "downloads").withColumn("host", authority(F.col("url")))
