"""Spark jobs against their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from obsflow.operators import comparisons_sql as CQ
from obsflow.operators import metrics_sql as MQ
from obsflow.operators import reports_sql as Q
from obsflow.operators import weather_sql as WQ
from obsflow.plans import jobs

TABLES = ["raw_messages", "mirror_files", "observation_log", "log_records", "archive_offsets", "fetch_log"]

CASES = {
    "scan_observation_log": Q.SCAN_OBSERVATION_LOG_SQL,
    "parse_timestamps": Q.PARSE_TIMESTAMPS_SQL,
    "station_time_series": Q.STATION_TIME_SERIES_SQL,
    "topic_hourly_records": Q.TOPIC_HOURLY_RECORDS_SQL,
    "latest_observation": Q.LATEST_OBSERVATION_SQL,
    "hourly_property_means": Q.HOURLY_PROPERTY_MEANS_SQL,
    "station_directory": Q.STATION_DIRECTORY_SQL,
    "reporting_gaps": Q.REPORTING_GAPS_SQL,
    "property_unit_audit": Q.PROPERTY_UNIT_AUDIT_SQL,
    "station_completeness": Q.STATION_COMPLETENESS_SQL,
    "export_relational": Q.EXPORT_RELATIONAL_SQL,
    "dedup_log_records": Q.DEDUP_LOG_RECORDS_SQL,
    "join_new_offsets": Q.JOIN_NEW_OFFSETS_SQL,
    "partition_lag": Q.PARTITION_LAG_SQL,
    "count_recent": Q.COUNT_RECENT_SQL,
    "offsets_bootstrap": Q.OFFSETS_BOOTSTRAP_SQL,
    "filter_topics": MQ.FILTER_TOPICS_SQL,
    "broker_throughput": MQ.BROKER_THROUGHPUT_SQL,
    "host_failure_rates": MQ.HOST_FAILURE_RATES_SQL,
    "download_latency": MQ.DOWNLOAD_LATENCY_SQL,
    "cache_reliability": MQ.CACHE_RELIABILITY_SQL,
    "neighbour_check": CQ.NEIGHBOUR_CHECK_SQL,
    "synoptic_table": CQ.SYNOPTIC_TABLE_SQL,
    "contradictory_reports": WQ.CONTRADICTORY_REPORTS_SQL,
    "pressure_map": WQ.PRESSURE_MAP_SQL,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    if isinstance(v, (bytes, bytearray)):
        return ("b", bytes(v))
    if v is None:
        return ("n", "")
    return (type(v).__name__, v)


def _rows(rows):
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    duck = _duck(folder)
    got = getattr(jobs, name)(spark, folder)
    want = duck.execute(CASES[name]).fetchall()
    assert len(got.columns) == len(duck.description)
    assert _rows(got.collect()) == _rows(want)
