"""The value of each observation as it was known at any time.

An observation (station, property and time of the phenomenon) can be reported
again with a corrected value.  Known is what was published last among all that
the log held by then.  The rows that ever were known are enough to merge a later
load with, whatever its order: a row that another one hides stays hidden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OBSERVATION = ["wigos_id", "observed_property", "phenomenon_time"]
_FACTS = ["timestamp", "partition", "offset", "notification_pubtime", "observed_value", "observed_unit", "notification_data_id"]


def known_rows(records: DataFrame) -> DataFrame:
    """The records that became the known ones when the log received them.

    Of equally late publications the first in the log stays.  Applied to its own
    results for parts of a log, this gives the result for the whole.
    """
    published = F.col("notification_pubtime")
    rank = F.struct(published.isNotNull(), published, -F.col("partition"), -F.col("offset"))
    whole = records.dropna(subset=OBSERVATION)
    moments = whole.groupBy(*OBSERVATION, "timestamp").agg(F.max_by(F.struct(*_FACTS[1:]), rank).alias("r")).select(*OBSERVATION, "timestamp", "r.*")
    before = Window.partitionBy(*OBSERVATION).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    seen = moments.withColumns({"_rows": F.count("*").over(before), "_latest": F.max(published).over(before)})
    newer = (F.col("_rows") == 0) | (published.isNotNull() & (F.col("_latest").isNull() | (published > F.col("_latest"))))
    return seen.where(newer).select(*OBSERVATION, *_FACTS)


def versions(known: DataFrame) -> DataFrame:
    """One row for each span of time over which value and unit stayed the same; ``known_to`` is null for the latest."""
    order = Window.partitionBy(*OBSERVATION).orderBy("timestamp")
    value = F.struct("observed_value", "observed_unit")
    changed = known.withColumn("_before", F.lag(value).over(order)).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(value))
    return changed.select(
        *OBSERVATION, F.col("timestamp").alias("known_from"), F.lead("timestamp").over(order).alias("known_to"), "observed_value", "observed_unit", "notification_data_id"
    )


def add_to_history(records: DataFrame, folder: str) -> None:
    """Take a load into the history stored in ``folder``; the same load again changes nothing."""
    known_rows(records).write.mode("append").parquet(folder)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions, from every load so far."""
    return versions(known_rows(spark.read.parquet(folder)))
