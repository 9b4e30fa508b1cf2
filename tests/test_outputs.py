"""Archive by day, topics of each stage, and the correction of exchanged axes."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from obsflow.sinks.daily import read_days, write_days
from obsflow.sources import tables as T

NOW = dt.datetime(2026, 3, 10)


def test_only_chosen_days_are_replaced(spark, tmp_path):
    """The rows are made up for this test."""
    root = str(tmp_path)
    at = lambda day, hour: dt.datetime(2026, 3, day, hour, 59)
    rows = lambda named: spark.createDataFrame(named, "key string, time timestamp")
    stored = lambda: sorted((r.key, r.run) for r in read_days(spark, root).collect())
    assert write_days(rows([("a", at(3, 0)), ("b", at(4, 23)), ("c", at(5, 0)), ("d", None)]), root, "time") == 1
    again = rows([("A", at(3, 1)), ("B", at(4, 0)), ("E", at(4, 5)), ("D", None)])
    assert write_days(again, root, "time", [dt.date(2026, 3, 4), dt.date(2026, 3, 9)]) == 2
    assert stored() == [("B", 2), ("E", 2), ("a", 1), ("c", 1), ("d", 1)]
    # Rows of a run that never got its list of days, as after a crash.
    again.withColumn("day", again.time.cast("date")).write.partitionBy("day").parquet(f"{root}/rows/run=3")
    assert stored() == [("B", 2), ("E", 2), ("a", 1), ("c", 1), ("d", 1)]
    assert write_days(rows([]), root, "time", [dt.date(2026, 3, 5)]) == 3
    assert stored() == [("B", 2), ("E", 2), ("a", 1), ("d", 1)]
