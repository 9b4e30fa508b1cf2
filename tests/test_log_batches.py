"""A log read in bounded batches gives the rows of a single read."""

import pytest

from obsflow.operators.flatten import log_batches
from obsflow.plans import jobs


def test_batches_are_bounded_and_whole(spark, sf001):
    whole = sorted(map(tuple, jobs.scan_json_log(spark, sf001).collect()))
    size = len(whole) // 4 + 1
    rows = jobs.scan_json_log(spark, sf001, max_rows=size)
    assert sorted(tuple(r)[:-1] for r in rows.collect()) == whole
    sizes = [r["count"] for r in rows.groupBy("batch").count().collect()]
    assert len(sizes) >= 4 and max(sizes) <= size


def test_more_partitions_than_rows_in_a_batch(spark):
    log = spark.createDataFrame([(p, o) for p in range(5) for o in (3, 4, 9)], "partition int, offset long")
    parts = [[tuple(r) for r in part.collect()] for part in log_batches(log, 2)]
    assert max(map(len, parts)) <= 2 and sorted(r for part in parts for r in part) == sorted(map(tuple, log.collect()))
    with pytest.raises(ValueError):
        next(log_batches(log, 0))
