"""Offsets, the incremental archive load and its crash safety."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from obsflow import schemas
from obsflow.plans import jobs
from obsflow.sources import tables as T

NOW = dt.datetime(2026, 3, 10, 0, 0, 0)


def _frames(d):
    log = pd.read_parquet(f"{d}/log_records.parquet")
    off = pd.read_parquet(f"{d}/archive_offsets.parquet")
    return log, dict(zip(off.partition_id, off.max_offset))


def _expected_new(d, how="left"):
    log, stored = _frames(d)
    keep = []
    for r in log.itertuples():
        m = stored.get(r.partition)
        if m is None:
            if how == "left":
                keep.append((r.partition, r.offset))
        elif r.offset > m:
            keep.append((r.partition, r.offset))
    return sorted(keep)


def test_join_new_offsets(spark, sf01):
    got = sorted((r.partition, r.offset) for r in jobs.join_new_offsets(spark, sf01).collect())
    assert got == _expected_new(sf01)
    inner = sorted((r.partition, r.offset) for r in jobs.join_new_offsets_inner(spark, sf01).collect())
    assert inner == _expected_new(sf01, "inner")
    assert not [p for p, _ in inner if p in (7, 11)]


def test_archive_replay_replaces_load(spark, sf01):
    rows = jobs.sink_orc_archive(spark, sf01)
    assert rows.count() == pd.read_parquet(f"{sf01}/log_records.parquet").shape[0]


def test_partition_lag_and_count_recent(spark, sf01):
    log, stored = _frames(sf01)
    lag = {r.partition: r for r in jobs.partition_lag(spark, sf01).collect()}
    for p in set(stored) | set(log.partition):
        rows = log[log.partition == p]
        s = stored.get(p)
        pend = rows if s is None else rows[rows.offset > s]
        assert lag[p].pending == len(pend)
        assert lag[p].stored == s
    now = log.timestamp.max()
    cutoff = (now - pd.Timedelta(minutes=10)).floor("s")
    ms = log.timestamp.astype("int64") // 1000
    want = int((ms > cutoff.value // 1_000_000).sum())
    got = jobs.count_recent(spark, sf01).first()
    assert got.n == want


def _sliced(spark, d, tmp_path, n=4):
    """The log as ``n`` folders, each continuing every partition where the one before ended."""
    log = pd.read_parquet(f"{d}/log_records.parquet").sort_values(["partition", "offset"])
    part = log.groupby("partition").cumcount() * n // log.groupby("partition").offset.transform("size")
    frames = []
    for k in range(n):
        keep = {(int(p), int(o)) for p, o in zip(log.partition[part == k], log.offset[part == k])}
        keys = spark.createDataFrame(sorted(keep), "partition int, offset bigint")
        T.read_log(spark, d, "log_records").join(keys, ["partition", "offset"], "left_semi").select(*schemas.LOG.names).write.parquet(f"{tmp_path}/slice{k}")
        frames.append(spark.read.schema(schemas.LOG).parquet(f"{tmp_path}/slice{k}"))
    return frames
