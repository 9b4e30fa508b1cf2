"""Costly steps of the chain run once per row or report, however many outputs read them."""

import base64
import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.functions.timestamps import parse_iso_timestamp
from obsflow.operators import content as C
from obsflow.plans.pipeline import Pipeline

FETCHED = "content_present boolean, content_encoding string, content_value string, content_size long, integrity_present boolean, integrity_method string, integrity_value string, body binary"


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_checks_decode_content_once(spark):
    # Made up for the test: the text "[]" with its digest, once with a wrong size.
    digest = base64.b64encode(hashlib.sha256(b"[]").digest()).decode()
    rows = [(True, "base64", "W10=", size, True, "sha256", digest, None) for size in (2, 3)]
    checked = C.verify_content(spark.createDataFrame(rows, FETCHED))
    assert _plan(checked).count("unbase64(") <= 2  # for gzip and for plain base64
    assert [r.outcome for r in checked.orderBy("content_size").collect()] == [C.OK, C.SIZE_MISMATCH]


def _message(name: str, offset: int, body: bytes | None) -> tuple:
    """A notification made up for the test, with ``body`` inline or, without one, with two links."""
    digest = lambda b: {"method": "sha256", "value": base64.b64encode(hashlib.sha256(b).digest()).decode()}
    properties = {"data_id": name, "pubtime": "2026-01-01T00:00:00Z", "datetime": "2026-01-01T00:00:00Z", "integrity": digest(body or b"[]")}
    if body is not None:
        properties["content"] = {"encoding": "base64", "size": len(body), "value": base64.b64encode(body).decode()}
    links = [{"rel": "canonical", "href": f"https://{host}.example/{name}"} for host in ("a", "b")]
    doc = {"id": name, "type": "Feature", "version": "v04", "geometry": None, "properties": properties, "links": links}
    topic = "cache/a/wis2/zz-test/data/core/weather/surface-based-observations/synop"
    return topic, json.dumps(doc).encode(), "broker", dt.datetime(2026, 1, 1), 0, offset


def test_counters_and_letters_share_passes(spark):
    feature = lambda *at: {"geometry": {"coordinates": at}, "properties": {"name": "t", "value": 1}}
    mixed = json.dumps([feature(1, 2, 3), feature(1, 2), feature(4, 5, 6)]).encode()
    sent = [("mixed", mixed), ("mixed", mixed), ("no list", b"{}"), ("second link", None), ("no link", None)]
    raw = spark.createDataFrame([_message(name, i, body) for i, (name, body) in enumerate(sent)], schemas.RAW_MESSAGES)
    responses = spark.createDataFrame([("https://b.example/second link", True, b"[]", 1.0)], "url string, served boolean, served_body binary, elapsed_ms double")
    chain = Pipeline(raw=raw, responses=responses)
    assert _plan(chain.stage_counters()).count("parseJson(") == 1
    assert _plan(chain.dead_letters()).count("parseJson(") == 0  # read from the few reports that were kept
    counts = {r.metric: r.n for r in chain.stage_counters().collect() if r.n}
    assert counts == {
        "duplicate_messages_total": 1,
        "content_fetching_errors_total": 3,
        "decoding_errors_total": 1,
        "records_not_parsed_total": 1,
        "records_committed_total": 2,
    }
    letters = sorted((r.stage, r.reason) for r in chain.dead_letters().collect())
    assert letters == [("content", "unavailable"), ("decode", "undecodable"), ("flatten", "unparsable")]


def test_timestamps_need_no_time_zone_of_the_session(spark):
    texts = ["2026-01-01T00:00:00", "2026-01-01 01:30:00.1234567+01:30", "2025-12-31T12:00:00-12:00", "2026-02-30T00:00:00Z", "2026"]
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_micros(parse_iso_timestamp(F.col("t"))).alias("u"))
    assert [r.u for r in parsed.collect()] == [1767225600000000, 1767225600123456, 1767225600000000, None, None]
