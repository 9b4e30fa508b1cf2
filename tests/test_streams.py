"""Streams: equality with batch, restarts, per-batch and horizon dedup."""

import datetime as dt
import json

import pytest
from obsflow import schemas
from obsflow.operators.content import mirror_by_url
from obsflow.plans import jobs
from obsflow.sources import tables as T

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _message(data_id, href, received, partition, offset, broker="b1"):
    # Made-up notification for the test.
    doc = {
        "id": f"m-{partition}-{offset}",
        "type": "Feature",
        "version": "v04",
        "geometry": None,
        "properties": {"data_id": data_id, "pubtime": "2026-03-02T12:00:00Z", "datetime": "2026-03-02T11:50:00Z"},
        "links": [{"rel": "canonical", "href": href}],
    }
    topic = "cache/a/wis2/zz-test/data/core/weather/surface-based-observations/synop"
    return (topic, json.dumps(doc).encode(), broker, received, partition, offset)


def _write_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.RAW_MESSAGES).coalesce(1).write.parquet(f"{folder}/part-{i:05d}")


def test_mirror_fastest_body_wins(spark):
    rows = [("u", b"slow", 200, 50.0), ("u", b"fast", 200, 10.0), ("u", b"late", 200, 20000.0), ("v", None, 503, 5.0)]
    got = {r.url: (r.served, r.served_body, r.elapsed_ms) for r in mirror_by_url(spark.createDataFrame(rows, schemas.MIRROR_FILES)).collect()}
    assert got == {"u": (True, b"fast", 10.0), "v": (False, None, 5.0)}


def test_broker_windows(spark, sf001):
    rows = jobs.broker_throughput(spark, sf001).collect()
    raw = T.scan_raw_messages(spark, sf001)
    assert sum(r.n for r in rows) == raw.count()
    assert all((r.window_end - r.window_start) == dt.timedelta(seconds=60) for r in rows)
    assert all(r.window_start.second == 0 for r in rows)
    assert all(abs(r.per_sec - r.n / 60.0) < 1e-12 for r in rows)


def test_spread_keeps_rows(spark, sf001):
    assert T.scan_raw_messages(spark, sf001).count() == spark.read.parquet(f"{sf001}/raw_messages.parquet").count()
