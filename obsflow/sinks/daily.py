"""An archive by day, in which single days can be replaced.

Each write is a run, ``<root>/rows/run=<n>/day=<date>``, followed by the list of
days that it stands for, ``<root>/days/run=<n>``.  Of every day the newest run with
such a list counts.  The list is complete all at once, so a crash leaves the days
as they were, and files of other days are never touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.timestamps import utc_day
from obsflow.session import dirs_with

RUN = "run="


def _runs(spark: SparkSession, root: str) -> list[int]:
    return [int(d[len(RUN) :]) for d in dirs_with(spark, f"{root}/days", RUN)]


def write_days(rows: DataFrame, root: str, time: str, days: list[dt.date] | None = None) -> int:
    """Write the rows of ``days`` by the UTC date of ``time``, in place of what these days held; returns the run.

    A day without rows is empty afterwards.  Without ``days`` the run stands for
    every day that it has rows of, and for the rows without a time.
    """
    spark = rows.sparkSession
    run = max(_runs(spark, root), default=0) + 1
    dated = rows.withColumn("day", utc_day(F.col(time)))
    if days is not None:
        dated = dated.where(F.col("day").isin(days))
    dated.write.mode("overwrite").partitionBy("day").parquet(f"{root}/rows/{RUN}{run}")
    written = spark.read.schema(dated.schema).parquet(f"{root}/rows/{RUN}{run}").select("day").distinct()
    covered = written if days is None else spark.createDataFrame([(d,) for d in days], "day date")
    covered.coalesce(1).write.mode("overwrite").parquet(f"{root}/days/{RUN}{run}")
    return run


def read_days(spark: SparkSession, root: str) -> DataFrame:
    """All current rows with ``run`` and ``day``; other runs of a day are not opened."""
    newest: dict[int, list[dt.date | None]] = {}
    listed = spark.read.parquet(f"{root}/days").where(F.col("run").isin(_runs(spark, root)))
    for day, run in listed.groupBy("day").agg(F.max("run")).collect():  # one row for each day of the calendar
        newest.setdefault(run, []).append(day)
    current: Column = F.lit(False)
    for run, days in newest.items():
        own = F.col("day").isin([d for d in days if d is not None])
        current = current | ((F.col("run") == run) & (own | F.col("day").isNull() if None in days else own))
    return spark.read.parquet(f"{root}/rows").where(current)
