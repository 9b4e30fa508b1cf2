"""Record-topic reports against pandas over the parsed records."""

import math

import pandas as pd
import pytest

import brute
from obsflow.plans import jobs


@pytest.fixture(scope="module")
def recs(sf01):
    log = pd.read_parquet(f"{sf01}/log_records.parquet")
    rows = []
    for r in log.itertuples():
        p = brute.parse_record(r.value)
        if p is not None:
            rows.append(dict(p, partition=r.partition, offset=r.offset, value=bytes(r.value)))
    return pd.DataFrame(rows)


def _close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (b is None or (isinstance(b, float) and math.isnan(b)))
    return abs(a - b) <= 1e-9 * max(1.0, abs(a))


def test_scan_observation_log(spark, sf01, recs):
    got = {(r.partition, r.offset): r for r in jobs.scan_observation_log(spark, sf01).collect()}
    assert len(got) == len(pd.read_parquet(f"{sf01}/log_records.parquet"))
    for r in recs.head(400).itertuples():
        g = got[(r.partition, r.offset)]
        for k in brute.FLAT_STRINGS + brute.FLAT_TIMES:
            want = getattr(r, k)
            want = None if (want is None or (not isinstance(want, str) and pd.isna(want))) else want
            if isinstance(want, pd.Timestamp):
                want = want.to_pydatetime()
            assert getattr(g, k) == want, k


def test_latest_observation(spark, sf01, recs):
    r = recs.dropna(subset=["wigos_id", "observed_property", "result_time"]).copy()
    r["has_pub"] = r.notification_pubtime.notna()
    r["pub"] = r.notification_pubtime.fillna(pd.Timestamp("1900-01-01"))
    r = r.sort_values(["result_time", "has_pub", "pub", "partition", "offset"])
    want = r.groupby(["wigos_id", "observed_property"]).tail(1)
    got = {(g.wigos_id, g.observed_property): g for g in jobs.latest_observation(spark, sf01).collect()}
    assert len(got) == len(want)
    for w in want.itertuples():
        g = got[(w.wigos_id, w.observed_property)]
        assert g.notification_data_id == w.notification_data_id
        assert _close(g.observed_value, None if pd.isna(w.observed_value) else w.observed_value)


def test_hourly_property_means_drop_repeats(spark, sf01, recs):
    r = recs.sort_values(["partition", "offset"])
    firsts = r.drop_duplicates("value", keep="first")
    firsts = firsts.dropna(subset=["wigos_id", "observed_property", "result_time", "observed_value"]).copy()
    firsts["hour"] = pd.to_datetime(firsts.result_time).dt.floor("h")
    want = firsts.groupby(["wigos_id", "observed_property", "hour"]).observed_value.agg(["count", "mean", "min", "max"])
    got = {(g.wigos_id, g.observed_property, pd.Timestamp(g.hour)): g for g in jobs.hourly_property_means(spark, sf01).collect()}
    assert len(got) == len(want)
    for key, w in want.iterrows():
        g = got[key]
        assert g.n == w["count"] and _close(g.mean_value, w["mean"]) and g.min_value == w["min"] and g.max_value == w["max"]


def test_station_directory_and_completeness(spark, sf01, recs):
    r = recs.dropna(subset=["wigos_id"])
    got = {g.wigos_id: g for g in jobs.station_directory(spark, sf01).collect()}
    assert set(got) == set(r.wigos_id)
    for st, grp in r.groupby("wigos_id"):
        assert got[st].n_records == len(grp)
        pos = grp.dropna(subset=["latitude", "longitude"])[["latitude", "longitude"]].drop_duplicates()
        assert got[st].positions == len(pos)
    c = r.dropna(subset=["result_time"]).copy()
    c["day"] = pd.to_datetime(c.result_time).dt.date
    c["hour"] = pd.to_datetime(c.result_time).dt.hour
    want = c.groupby(["wigos_id", "day"]).agg(hours=("hour", "nunique"), records=("hour", "size"))
    got = {(g.wigos_id, g.day): g for g in jobs.station_completeness(spark, sf01).collect()}
    assert len(got) == len(want)
    for key, w in want.iterrows():
        assert got[key].hours == w.hours and got[key].records == w.records


def test_reporting_gaps(spark, sf01, recs):
    r = recs.dropna(subset=["wigos_id", "result_time"])
    want = set()
    for st, grp in r.groupby("wigos_id"):
        ts = sorted(set(pd.to_datetime(grp.result_time)))
        for a, b in zip(ts, ts[1:]):
            if (b - a) > pd.Timedelta(hours=3):
                want.add((st, a.to_pydatetime(), b.to_pydatetime()))
    got = {(g.wigos_id, g.gap_start, g.gap_end) for g in jobs.reporting_gaps(spark, sf01).collect()}
    assert got == want


def test_unit_audit_and_quantiles(spark, sf01, recs):
    got = {(g.observed_property, g.observed_unit): g for g in jobs.property_unit_audit(spark, sf01).collect()}
    grp = recs.groupby(["observed_property", "observed_unit"], dropna=False).size()
    assert len(got) == len(grp)
    vals = recs.dropna(subset=["observed_property", "observed_value"])
    q = {g.observed_property: g for g in jobs.property_value_quantiles(spark, sf01).collect()}
    for prop, g in vals.groupby("observed_property"):
        s = sorted(g.observed_value)
        n = len(s)
        assert q[prop].n == n
        for qq, v in ((0.5, q[prop].p50), (0.95, q[prop].p95)):
            lo = min(max(math.floor((qq - 0.01) * n), 1), n)
            hi = min(max(math.ceil((qq + 0.01) * n), 1), n)
            assert s[lo - 1] <= v <= s[hi - 1]


def test_dedup_log_records(spark, sf01):
    log = pd.read_parquet(f"{sf01}/log_records.parquet").dropna(subset=["value"])
    log["v"] = log.value.apply(bytes)
    want = log.sort_values(["partition", "offset"]).groupby("v").agg(
        partition=("partition", "first"), offset=("offset", "first"), copies=("offset", "size")
    )
    got = sorted((g.partition, g.offset, g.copies) for g in jobs.dedup_log_records(spark, sf01).collect())
    assert got == sorted(zip(want.partition, want.offset, want.copies))


def test_topic_hours_and_time_series(spark, sf01, recs):
    got = jobs.topic_hourly_records(spark, sf01).collect()
    assert sum(g.records for g in got) == len(recs)
    series = jobs.station_time_series(spark, sf01).collect()
    r = recs[(recs.wigos_id == "0-99912-0-10001") & (recs.observed_property == "air_temperature")].dropna(subset=["result_time"])
    assert len(series) == len(r)
