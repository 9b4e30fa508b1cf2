"""Per-stage jobs against plain Python over the same tables."""

import math
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

import brute
from obsflow.plans import jobs

UUID = re.compile(r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\Z")


def _ingested(d):
    """On-topic, non-blank, ok rows with their document, as plain Python dicts."""
    raw = pd.read_parquet(f"{d}/raw_messages.parquet")
    out = []
    for r in raw.itertuples():
        if not brute.topic_match(r.topic) or brute.is_blank(r.payload):
            continue
        st, doc = brute.parse_status(r.payload)
        if st != "ok":
            continue
        props = doc.get("properties")
        gen = props is None or "data_id" not in props
        out.append({"r": r, "doc": doc, "gen": gen, "valid": not brute.violations(doc, gen)})
    return out


@pytest.fixture(scope="module")
def ingested(sf01):
    return _ingested(sf01)


def test_payload_text_and_blanks(spark, odd):
    raw = pd.read_parquet(f"{odd}/raw_messages.parquet")
    want = {(r.partition, r.offset): brute.text_of(r.payload) for r in raw.itertuples()}
    got = {(r.partition, r.offset): r.text for r in jobs.payload_text(spark, odd).collect()}
    assert got == want
    kept = Counter((r.partition, r.offset) for r in jobs.drop_blank(spark, odd).collect())
    assert kept == Counter((r.partition, r.offset) for r in raw.itertuples() if not brute.is_blank(r.payload))


def test_backfill_shape_uniqueness_and_rerun(spark, sf01):
    a = {(r.partition, r.offset): r for r in jobs.backfill_data_id(spark, sf01).collect()}
    b = {(r.partition, r.offset): r for r in jobs.backfill_data_id(spark, sf01).collect()}
    generated = [r.data_id for r in a.values() if r.data_id_generated]
    assert generated and all(UUID.match(g) for g in generated)
    assert len(set(generated)) == len(generated)
    assert {k: r.data_id for k, r in a.items()} == {k: r.data_id for k, r in b.items()}


def test_decode_content_and_digest(spark, sf01, ingested):
    want_body, want_digest = {}, {}
    for x in ingested:
        props = x["doc"].get("properties") or {}
        c = props.get("content")
        if not isinstance(c, dict):
            continue
        body = brute.decode_content(c.get("encoding"), c.get("value"))
        key = (x["r"].partition, x["r"].offset)
        want_body[key] = body
        if body is not None:
            integ = props.get("integrity") if isinstance(props.get("integrity"), dict) else {}
            want_digest[key] = brute.digest(integ.get("method") if isinstance(integ.get("method"), str) else None, body)
    got = {(r.partition, r.offset): (bytes(r.body) if r.body is not None else None) for r in jobs.decode_content(spark, sf01).collect()}
    assert got == want_body
    dg = {(r.partition, r.offset): r.digest for r in jobs.content_digest(spark, sf01).collect()}
    assert dg == want_digest


def test_verify_integrity_and_counts(spark, sf01):
    checked = jobs.verify_integrity(spark, sf01).collect()
    outcomes = {r.data_id: r.outcome for r in jobs.verify_content(spark, sf01).collect()}
    for r in checked:
        want = None if outcomes[r.data_id] == "ok" else outcomes[r.data_id]
        assert r.error == want
    counts = {(r.method, r.error): r.n for r in jobs.integrity_errors_by_method(spark, sf01).collect()}
    assert sum(counts.values()) == len(checked)


def test_copy_spread(spark, sf01, ingested):
    groups = defaultdict(list)
    for x in ingested:
        if x["valid"] and not x["gen"]:
            groups[x["doc"]["properties"]["data_id"]].append(x)
    got = {r.data_id: r for r in jobs.copy_spread(spark, sf01).collect()}
    for data_id, copies in groups.items():
        g = got[data_id]
        assert g.copies == len(copies)
        assert g.brokers == len({c["r"].broker for c in copies})
        assert g.links == len({h for c in copies for h in brute.canonical(c["doc"])})
        times = [c["r"].received_at for c in copies]
        assert abs(g.spread_s - (max(times) - min(times)).total_seconds()) < 1e-6


def test_rule_failure_counts(spark, sf01, ingested):
    per_centre = Counter()
    fails = Counter()
    for x in ingested:
        centre = x["r"].topic.split("/")[3] if len(x["r"].topic.split("/")) > 3 else None
        per_centre[centre] += 1
        for rule in brute.violations(x["doc"], x["gen"]):
            fails[(centre, rule)] += 1
    got = {(r.centre, r.rule): (r.n, r.share) for r in jobs.rule_failure_counts(spark, sf01).collect()}
    assert set(got) == set(fails)
    for k, n in fails.items():
        assert got[k][0] == n and abs(got[k][1] - n / per_centre[k[0]]) < 1e-12


def test_delays_and_quantiles(spark, sf01, ingested):
    rows = [x for x in ingested if x["valid"]]
    by_broker = defaultdict(list)
    for x in rows:
        pub = brute.parse_time(x["doc"]["properties"].get("pubtime"))
        if pub is not None:
            received = x["r"].received_at.tz_convert(None).to_pydatetime()
            by_broker[x["r"].broker].append((received - pub).total_seconds())
    got = {r.broker: r for r in jobs.receive_delay_quantiles(spark, sf01).collect()}
    assert set(got) == set(by_broker)
    for broker, vals in by_broker.items():
        s = sorted(vals)
        n = len(s)
        assert got[broker].n == n
        for q, v in ((0.5, got[broker].p50_s), (0.9, got[broker].p90_s), (0.99, got[broker].p99_s)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert s[lo - 1] - 1e-6 <= v <= s[hi - 1] + 1e-6
    centres = Counter(x["r"].topic.split("/")[3] for x in rows)
    delay = {r.centre: r.n for r in jobs.delivery_delay_by_centre(spark, sf01).collect()}
    assert delay == dict(centres)


def test_distinct_stations_exact_when_small(spark, sf01, ingested):
    want = defaultdict(set)
    for x in ingested:
        if x["valid"]:
            st = (x["doc"].get("properties") or {}).get("wigos_station_identifier")
            key = (x["r"].topic.split("/")[3], x["r"].received_at.tz_convert(None).date())
            want[key]
            if isinstance(st, str):
                want[key].add(st)
    got = {(r.centre, r.day): r.stations for r in jobs.distinct_stations_approx(spark, sf01).collect()}
    assert got == {k: float(len(v)) for k, v in want.items()}


def test_flatten_observation_log(spark, odd):
    log = pd.read_parquet(f"{odd}/observation_log.parquet")
    want = {}
    n_coords = {}
    for r in log.itertuples():
        st, doc = brute.loads(bytes(r.value).decode("utf-8", "ignore")) if r.value is not None else ("bad", None)
        if st != "ok" or not isinstance(doc, dict):
            n_coords[(r.partition, r.offset)] = (False, None)
            continue
        data = doc.get("data") if isinstance(doc.get("data"), dict) else {}
        geom = data.get("geometry") if isinstance(data.get("geometry"), dict) else {}
        c = geom.get("coordinates")
        n = len(c) if isinstance(c, list) else None
        ok = isinstance(c, list) and len(c) == 3 and all(brute.is_num(v) for v in c)
        n_coords[(r.partition, r.offset)] = (ok, n)
        if ok:
            p = data.get("properties") if isinstance(data.get("properties"), dict) else {}
            notif = doc.get("notification") if isinstance(doc.get("notification"), dict) else {}
            np_ = notif.get("properties") if isinstance(notif.get("properties"), dict) else {}

            def s(d, k):
                return d.get(k) if isinstance(d.get(k), str) else None

            key = "-".join(v if v is not None else "None" for v in (s(p, "wigos_station_identifier"), s(np_, "data_id"), s(p, "resultTime")))
            want[(r.partition, r.offset)] = (key, float(c[0]), float(c[1]), float(c[2]), s(p, "name"))
    got = {(r.partition, r.offset): (r.record_key, r.longitude, r.latitude, r.altitude, r.observed_property) for r in jobs.flatten_observation_log(spark, odd).collect()}
    assert got == want
    checks = {(r.partition, r.offset): (r.ok, r.n_coords) for r in jobs.drop_unparsable(spark, odd).collect()}
    assert checks == n_coords
