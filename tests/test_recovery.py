"""Recovery of lost reports against a plain search, and its written outputs."""

import base64
import json

import pandas as pd
import pytest

import brute
from obsflow.plans.pipeline import pipeline_from_mirror
from obsflow.plans.recovery import recover_lost_reports
from obsflow.sources import tables as T


def by_hand(d):
    raw = pd.read_parquet(f"{d}/raw_messages.parquet").to_dict("records")
    mirror = pd.read_parquet(f"{d}/mirror_files.parquet").to_dict("records")
    _, outcomes, _, _ = brute.pipeline(raw, mirror)
    copies, served = brute.valid_copies(raw), brute.served_files(mirror)
    found = {}
    for data_id, outcome in outcomes.items():
        if outcome == "ok":
            continue
        found[data_id] = (outcome, False, None, None, None, None)
        offers = []
        for c in sorted(copies[data_id], key=lambda c: (c["received_at"], c["partition"], c["offset"])):
            props = c["doc"].get("properties") or {}
            if "content" in props:
                offers.append((c, None, brute.decode_content(props["content"].get("encoding"), props["content"].get("value"))))
            offers += [(c, u, served[u]) for u in brute.canonical(c["doc"]) if u in served]
        for c, url, body in offers:
            if brute.outcome(c["doc"].get("properties") or {}, body, url is None) == "ok":
                found[data_id] = (outcome, True, c["partition"], c["offset"], url, body)
                break
    return found


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_recovered_as_by_hand(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    chain = pipeline_from_mirror(T.scan_raw_messages(spark, d), T.read_mirror_files(spark, d))
    rows = recover_lost_reports(chain, str(tmp_path)).collect()
    want = by_hand(d)
    assert len(rows) == len(want) and any(r.recovered for r in rows) and not all(r.recovered for r in rows)
    got = {r.data_id: (r.outcome, r.recovered, r.partition, r.offset, r.served_url, r.body and bytes(r.body)) for r in rows}
    assert {k: v for k, v in got.items() if k in want} == {k: v for k, v in want.items() if not k.startswith("gen")}

    written = {r.key: json.loads(r.value) for r in spark.read.schema("key string, value string").json(f"{tmp_path}/recovered").collect()}
    assert written.keys() == {r.data_id for r in rows if r.recovered}
    for r in rows:
        if r.recovered:
            content = written[r.data_id]["properties"]["content"]
            assert base64.b64decode(content["value"]) == bytes(r.body) and content["size"] == len(r.body) and written[r.data_id]["links"]
    letters = [json.loads(r.data) for r in spark.read.json(f"{tmp_path}/dead_letters").collect()]
    assert sorted(x["data_id"] for x in letters) == sorted(r.data_id for r in rows if not r.recovered)
    assert all(json.loads(x["notification"])["id"] == x["message_id"] for x in letters)
