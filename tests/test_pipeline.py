"""The chain against a plain-Python restatement, and its bookkeeping invariants."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from obsflow.plans import jobs
from obsflow.plans.pipeline import Pipeline, pipeline_from_mirror
from obsflow.sources import tables as T


def _brute(d):
    raw = pd.read_parquet(f"{d}/raw_messages.parquet").to_dict("records")
    mirror = pd.read_parquet(f"{d}/mirror_files.parquet").to_dict("records")
    return brute.pipeline(raw, mirror)


def _real(key):
    return not str(key).startswith("gen")


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_parse_and_rules_match_plain_python(spark, request, which):
    d = request.getfixturevalue(which)
    raw = pd.read_parquet(f"{d}/raw_messages.parquet")
    want_status, want_rules = {}, {}
    for r in raw.itertuples():
        if brute.is_blank(r.payload):
            continue
        st, doc = brute.parse_status(r.payload)
        want_status[(r.partition, r.offset)] = st
        if st == "ok" and brute.topic_match(r.topic):
            props = doc.get("properties")
            want_rules[(r.partition, r.offset)] = brute.violations(doc, props is None or "data_id" not in props)
    got_status = {(r.partition, r.offset): r.status for r in jobs.parse_messages(spark, d).collect()}
    got_rules = {(r.partition, r.offset): list(r.violations) for r in jobs.validate_notifications(spark, d).collect()}
    assert got_status == want_status
    assert got_rules == want_rules


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_chain_matches_plain_python(spark, request, which):
    d = request.getfixturevalue(which)
    survivors, outcomes, records, undecodable = _brute(d)
    generated = {r.data_id for r in jobs.ingest_notifications(spark, d).collect() if r.data_id_generated}
    got = {r.data_id: r.outcome for r in jobs.verify_content(spark, d).collect()}
    assert len(got) == len(survivors)
    assert Counter(got.values()) == Counter(outcomes.values())
    assert {k: v for k, v in got.items() if k not in generated} == {k: v for k, v in outcomes.items() if _real(k)}
    obs = {r.key: r for r in jobs.observations_end_to_end(spark, d).collect()}
    assert len(obs) == len(records)
    for rec in records:
        if not _real(rec["key"]):
            continue
        g = obs[rec["key"]]
        for c in ("wigos_id", "observed_property", "observed_value", "longitude", "latitude", "altitude"):
            assert getattr(g, c) == rec[c], (rec["key"], c)


def test_survivors_and_links_match_plain_python(spark, sf01):
    survivors, _, _, _ = _brute(sf01)
    got = {r.data_id: r for r in jobs.dedup_notifications(spark, sf01).collect()}
    for data_id, (first, links) in survivors.items():
        if not _real(data_id):
            continue
        g = got[data_id]
        assert (g.partition, g.offset) == (first["partition"], first["offset"])
        assert list(g.cache_links) == links


def test_counters_reconcile(spark, sf01):
    p = pipeline_from_mirror(T.scan_raw_messages(spark, sf01), T.read_mirror_files(spark, sf01))
    c = {r.metric: r.n for r in p.stage_counters().collect()}
    assert len(c) == 10
    on_topic = p.ingested.subscribed.count()
    survivors = p.survivors.count()
    assert (
        c["nr_emptymessages_total"] + c["nr_invalidjson_total"] + c["invalid_messages_total"]
        + c["duplicate_messages_total"] + survivors
    ) == on_topic
    assert c["records_committed_total"] == p.observations.count()
    assert c["content_fetching_errors_total"] == p.attempts.where(~F.col("ok")).count()
    dead = Counter((r.stage, r.reason) for r in p.dead_letters().collect())
    assert sum(n for (s, _), n in dead.items() if s == "ingest") == c["nr_invalidjson_total"]
    assert dead[("dedup", "non valid")] == c["invalid_messages_total"]
    assert dead[("decode", "undecodable")] == c["decoding_errors_total"]
    assert dead[("flatten", "unparsable")] == c["records_not_parsed_total"]


def test_dedup_ignores_partitioning_and_is_idempotent(spark, sf01):
    base = sorted(jobs.dedup_first(spark, sf01).collect())
    raw = T.scan_raw_messages(spark, sf01)
    from obsflow.operators import dedup
    from obsflow.plans.pipeline import Pipeline
    from obsflow.operators.content import mirror_by_url

    shuffled = raw.repartition(7, "offset")
    p = Pipeline(raw=shuffled, responses=mirror_by_url(T.read_mirror_files(spark, sf01)))
    again = sorted(dedup.dedup_first(p.valid).collect())
    assert again == base
    survivors_only = p.valid.join(p.survivors.select("partition", "offset"), ["partition", "offset"], "left_semi")
    twice = dedup.dedup_first(survivors_only)
    assert sorted((r.data_id, r.partition, r.offset) for r in twice.collect()) == sorted(
        (r.data_id, r.partition, r.offset) for r in base
    )
    assert all(r.duplicates == 0 for r in twice.collect())


def test_fetch_attempts_stop_at_first_success(spark, sf01):
    attempts = jobs.fetch_attempts(spark, sf01).collect()
    by_report = {}
    for a in attempts:
        by_report.setdefault(a.data_id, []).append(a)
    fetched = {r.data_id: r for r in jobs.fetch_content(spark, sf01).collect()}
    for data_id, rows in by_report.items():
        rows.sort(key=lambda r: r.attempt)
        assert [r.attempt for r in rows] == list(range(1, len(rows) + 1))
        assert all(not r.ok for r in rows[:-1])
        f = fetched[data_id]
        assert f.attempts == len(rows)
        assert (f.body is not None) == rows[-1].ok


def test_live_fetch_matches_mirror(spark, sf001):
    """A fetcher answering from the mirror table gives the mirror join's attempts."""
    import pandas as pd

    from obsflow.operators import content as C
    from obsflow.operators.fetch import fetch_attempts_live

    mirror = pd.read_parquet(f"{sf001}/mirror_files.parquet")
    answers = {}
    for r in mirror.itertuples():
        ok = 200 <= r.status <= 299 and r.body is not None and r.elapsed_ms <= 10000
        prev = answers.get(r.url)
        if ok and (prev is None or not prev[0] or (r.elapsed_ms, bytes(r.body)) < (prev[2], prev[1])):
            answers[r.url] = (True, bytes(r.body), r.elapsed_ms)
        elif prev is None:
            answers[r.url] = (False, None, r.elapsed_ms)

    def make():
        def fetch(url):
            return answers.get(url, (False, None, None))

        return fetch

    p = pipeline_from_mirror(T.scan_raw_messages(spark, sf001), T.read_mirror_files(spark, sf001))
    live = fetch_attempts_live(p.survivors, make)
    def key(r):
        return (r.data_id, r.attempt, r.url, r.ok, r.body)

    assert sorted(map(key, live.collect())) == sorted(map(key, p.attempts.collect()))
    fetched = C.fetch_content(p.survivors, live)
    assert sorted((r.data_id, r.attempts, r.served_url) for r in fetched.collect()) == sorted(
        (r.data_id, r.attempts, r.served_url) for r in p.fetched.collect()
    )


def test_python_decoder_matches_jvm_decoding(spark, sf001):
    """A decoder run per Arrow batch yields the same features as the JVM path."""
    import json as js

    from pyspark.sql import functions as G

    from obsflow.operators import decode as D
    from obsflow.operators.content import OK

    def decoder(body: bytes):
        doc = js.loads(body.decode("utf-8"))
        if not isinstance(doc, list) or not all(isinstance(f, dict) for f in doc):
            raise ValueError("not a feature array")
        return [js.dumps(f) for f in doc]

    p = pipeline_from_mirror(T.scan_raw_messages(spark, sf001), T.read_mirror_files(spark, sf001))
    ok = p.verified.where(G.col("outcome") == OK)
    jvm = D.decode_reports(D.with_features(ok))
    py = D.decode_reports(D.with_features(D.decode_with(ok, decoder)))
    cols = ["key", "name", "value", "units", "result_time", "coordinates"]
    assert sorted(py.select(*cols).collect()) == sorted(jvm.select(*cols).collect())


def test_chain_with_given_fetcher_and_decoder(spark, sf001):
    """Files from a fetcher and features from a decoder, neither of which the chain knows, give the usual records."""
    import json as js

    import brute

    served = brute.served_files(pd.read_parquet(f"{sf001}/mirror_files.parquet").to_dict("records"))
    raw = T.scan_raw_messages(spark, sf001)
    usual = pipeline_from_mirror(raw, T.read_mirror_files(spark, sf001))
    other = Pipeline(raw, fetcher=lambda: lambda url: (url in served, served.get(url), 1.0), decoder=lambda body: map(js.dumps, js.loads(body)))
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(other.observations) == rows(usual.observations)
    letters = lambda p: rows(p.dead_letters().drop("data"))
    assert letters(other) == letters(usual)


def test_funnels_add_up(spark, sf01):
    p = pipeline_from_mirror(T.scan_raw_messages(spark, sf01), T.read_mirror_files(spark, sf01))
    for f in (p.funnel_by_centre(), p.funnel_by_station()):
        rows = f.collect()
        assert sum(r.received for r in rows) == p.ingested.subscribed.count()
        assert sum(r.valid for r in rows) == p.valid.count()
        assert sum(r.survivors for r in rows) == p.survivors.count()
        assert sum(r.records for r in rows) == p.observations.count()
        assert all(r.received >= r.valid >= r.survivors >= r.verified for r in rows if r[0] is not None)


def test_materialize_modes_agree(spark, sf001):
    raw = T.scan_raw_messages(spark, sf001)
    mirror = T.read_mirror_files(spark, sf001)
    outs = {}
    for mode in ("table", "checkpoint", "none"):
        p = pipeline_from_mirror(raw, mirror, materialize=mode)
        outs[mode] = (
            sorted(p.observations.collect()),
            sorted(p.stage_counters().collect()),
            sorted((r.stage, r.reason, r.partition, r.offset) for r in p.dead_letters().collect()),
        )
    assert outs["table"] == outs["checkpoint"] == outs["none"]
