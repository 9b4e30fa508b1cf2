"""What the jobs of single stages write besides their rows, read back and compared with plain Python."""

import json
from collections import Counter

import pandas as pd

import brute
from obsflow.plans import jobs


def written(spark, target):
    counts = {r.metric: r.n for r in spark.read.json(f"{target}/counters").collect()}
    letters = spark.read.schema("stage string, reason string, detail string, data string, partition int, offset bigint").json(f"{target}/dead_letters").collect()
    return counts, letters


def test_ingest_and_validation_leave_counts_and_letters(spark, sf01, tmp_path):
    raw = pd.read_parquet(f"{sf01}/raw_messages.parquet")
    blank = sum(brute.is_blank(p) for p in raw.payload)
    status = {(r.partition, r.offset): brute.parse_status(r.payload)[0] for r in raw.itertuples() if not brute.is_blank(r.payload)}
    jobs.drop_blank(spark, sf01, f"{tmp_path}/blank")
    assert {r.metric: r.n for r in spark.read.json(f"{tmp_path}/blank/counters").collect()} == {"nr_emptymessages_total": blank}

    rows = jobs.parse_messages(spark, sf01, f"{tmp_path}/parse")
    counts, letters = written(spark, f"{tmp_path}/parse")
    assert rows.count() == len(status) and counts == {"nr_invalidjson_total": len(letters)}
    assert {(r.partition, r.offset): r.reason for r in letters} == {k: s for k, s in status.items() if s != "ok"}

    ids = jobs.backfill_data_id(spark, sf01, f"{tmp_path}/ids")
    assert spark.read.json(f"{tmp_path}/ids/counters").first().n == ids.where("data_id_generated").count() > 0

    rows = jobs.validate_notifications(spark, sf01, f"{tmp_path}/valid")
    counts, letters = written(spark, f"{tmp_path}/valid")
    bad = {(r.partition, r.offset): ",".join(r.violations) for r in rows.where("not valid").collect()}
    assert {(r.partition, r.offset): r.detail for r in letters} == bad and counts == {"invalid_messages_total": len(bad)}


def test_content_stages_leave_letters(spark, sf01, tmp_path):
    raw, mirror = (pd.read_parquet(f"{sf01}/{t}.parquet").to_dict("records") for t in ("raw_messages", "mirror_files"))
    outcomes = Counter(brute.pipeline(raw, mirror)[1].values())
    jobs.embed_content(spark, sf01, f"{tmp_path}/embed")
    assert spark.read.json(f"{tmp_path}/embed/dead_letters").count() == outcomes.pop("unavailable")
    jobs.verify_integrity(spark, sf01, f"{tmp_path}/integrity")
    counts, letters = written(spark, f"{tmp_path}/integrity")
    del outcomes["ok"]
    assert Counter(r.detail for r in letters) == outcomes and counts == {"integrity_errors_total": len(letters)}
    assert all(json.loads(r.data)["id"] for r in letters)


def test_flattening_leaves_keyed_records_and_letters(spark, sf01, tmp_path):
    rows = jobs.flatten_observation_log(spark, sf01, str(tmp_path))
    counts, letters = written(spark, tmp_path)
    keyed = spark.read.schema("key string, value string").json(f"{tmp_path}/by_key").collect()
    assert sorted(r.key for r in keyed) == sorted(r.record_key for r in rows.collect())
    assert all(len(json.loads(r.value)) == 16 for r in keyed)
    log = len(pd.read_parquet(f"{sf01}/observation_log.parquet"))
    assert counts == {"records_not_parsed_total": len(letters), "records_committed_total": len(keyed)} and len(letters) + len(keyed) == log
    judged = jobs.drop_unparsable(spark, sf01, f"{tmp_path}/judged")
    assert judged.where("not ok").count() == len(letters)


def test_days_and_hours_are_utc_in_any_session(spark, sf001):
    reports = (jobs.station_completeness, jobs.hourly_property_means, jobs.topic_hourly_records, jobs.host_failure_rates, jobs.neighbour_check, jobs.synoptic_table)

    def rows():
        # Timestamps as numbers, which no time zone changes.
        whole = [report(spark, sf001) for report in reports]
        plain = lambda df: df.selectExpr(*[f"unix_micros({c})" if t == "timestamp" else f"cast({c} as string)" for c, t in df.dtypes])
        return [sorted(map(str, plain(df).collect())) for df in whole]

    usual = rows()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert rows() == usual
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
