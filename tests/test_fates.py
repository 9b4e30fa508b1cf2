"""Fates of messages, links and unsigned reports against a plain-Python run of the chain."""

from collections import Counter
from urllib.parse import urlsplit

import pandas as pd
import pytest

import brute
from obsflow.operators.content import mirror_by_url
from obsflow.plans import jobs
from obsflow.plans.pipeline import pipeline_from_mirror
from obsflow.plans.replay import pending_letters, read_runs, replay, store_run
from obsflow.sources import tables as T


def _tables(d):
    return [pd.read_parquet(f"{d}/{t}.parquet").to_dict("records") for t in ("raw_messages", "mirror_files")]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_every_message_has_its_fate(spark, request, which):
    d = request.getfixturevalue(which)
    raw, mirror = _tables(d)
    survivors, outcomes, records, undecodable = brute.pipeline(raw, mirror)
    copies = {(c["partition"], c["offset"]): k for k, group in brute.valid_copies(raw).items() for c in group}
    given = Counter(r["key"].rsplit("-", 1)[0] for r in records)
    want = {}
    for r in raw:
        at = (r["partition"], r["offset"])
        kept = (None, None)
        if not brute.topic_match(r["topic"]):
            fate = "off topic"
        elif brute.is_blank(r["payload"]):
            fate = "blank"
        elif (status := brute.parse_status(r["payload"])[0]) != "ok":
            fate = status
        elif at not in copies:
            fate = "invalid"
        else:
            data_id = copies[at]
            first = survivors[data_id][0]
            kept = (first["partition"], first["offset"])
            fate = "duplicate" if kept != at else outcomes[data_id]
            if fate == "ok":
                fate = "unreadable" if data_id in undecodable else "archived" if given[data_id] else "no records"
        want[at] = (fate, given[copies[at]] if fate == "archived" else 0, *kept)
    rows = jobs.message_fates(spark, d).collect()
    assert len(rows) == len(raw)
    assert {(r.partition, r.offset): (r.fate, r.records, r.kept_partition, r.kept_offset) for r in rows} == want
    assert len({w[0] for w in want.values()}) > 8 and sum(r.records for r in rows) == len(records)


def _host(url):
    return urlsplit(url).netloc or None


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_links_that_duplicates_bring(spark, request, which):
    d = request.getfixturevalue(which)
    raw, mirror = _tables(d)
    served = brute.served_files(mirror)
    want = {}
    for first, links in brute.pipeline(raw, mirror)[0].values():
        if "content" in (first["doc"].get("properties") or {}):
            continue
        delivered = next((u for u in links if u in served), None)
        for url in set(links) - set(brute.canonical(first["doc"])):
            n = want.setdefault(_host(url), [0, 0, 0])
            n[0] += 1
            n[1] += url not in served
            n[2] += url == delivered
    assert want
    assert {r.host: [r.merged, r.never_served, r.delivered] for r in jobs.duplicate_link_health(spark, d).collect()} == want


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_gain_from_unsigned_reports(spark, request, which):
    d = request.getfixturevalue(which)
    strict = {r.key for r in jobs.observations_end_to_end(spark, d).select("key").collect()}
    lenient = pipeline_from_mirror(T.scan_raw_messages(spark, d), T.read_mirror_files(spark, d), require_integrity=False)
    more = {r.key for r in lenient.observations.select("key").collect()}
    raw, mirror = _tables(d)
    survivors, outcomes, _, _ = brute.pipeline(raw, mirror)
    unsigned = Counter(survivors[k][0]["topic"].split("/")[3] for k, o in outcomes.items() if o == "no integrity")
    rows = jobs.unsigned_report_gain(spark, d).collect()
    assert {r.centre: r.reports for r in rows} == unsigned and unsigned
    assert strict < more and sum(r.records for r in rows) == len(more - strict)
    assert all(r.accepted <= r.reports for r in rows)


def test_old_archives_have_the_axes_exchanged(spark, sf001):
    read = lambda **o: pipeline_from_mirror(T.scan_raw_messages(spark, sf001), T.read_mirror_files(spark, sf001), **o).observations
    now = {(r.key, r.latitude, r.longitude) for r in read().collect()}
    assert now == {(r.key, r.longitude, r.latitude) for r in read(legacy_axis_order=True).collect()}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_replay_after_an_outage(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    mirror, folder = T.read_mirror_files(spark, d), str(tmp_path)
    up = mirror.where("url is null or url not like '%//cache-a.example/%'")
    assert store_run(pipeline_from_mirror(T.scan_raw_messages(spark, d), up), folder) == 1
    waiting = pending_letters(spark, folder).count()
    assert replay(spark, folder, mirror_by_url(mirror)) == 2
    after = {r.key: r for r in read_runs(spark, folder).collect()}
    assert pending_letters(spark, folder).count() < waiting
    whole = {r.key: r for r in jobs.observations_end_to_end(spark, d).collect()}
    # What another cache served during the outage stays, even where the one that was down has a bad file.
    assert after.keys() >= whole.keys() and {r.run for r in after.values()} == {1, 2}
    assert all(tuple(r)[:-1] == tuple(whole[k]) for k, r in after.items() if r.run == 2)
    replay(spark, folder, mirror_by_url(mirror))
    assert read_runs(spark, folder).count() == len(after)
