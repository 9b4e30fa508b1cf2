"""The generic stage runner: a user function over a batch or a stream.

A stage function maps a DataFrame to a DataFrame carrying an ``error``
struct (``stage``, ``reason``, ``detail``) that is null on good rows.  The
runner splits its result into good rows with their routing key and error
rows, without running the function twice: both outputs are filters of one
lazy plan, which ``foreachBatch`` can persist once per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_TYPE = "struct<stage: string, reason: string, detail: string>"


@dataclass
class StageResult:
    good: DataFrame
    errors: DataFrame

    def as_frame(self) -> DataFrame:
        """Good and error rows side by side: partition, offset, key, stage, reason, detail."""
        good = self.good.select(
            "partition",
            "offset",
            "key",
            F.lit(None).cast("string").alias("stage"),
            F.lit(None).cast("string").alias("reason"),
            F.lit(None).cast("string").alias("detail"),
        )
        bad = self.errors.select(
            "partition",
            "offset",
            F.lit(None).cast("string").alias("key"),
            "error.stage",
            "error.reason",
            "error.detail",
        )
        return good.unionByName(bad)


def apply_stage(df: DataFrame, fn: Callable[[DataFrame], DataFrame], key: str) -> StageResult:
    """Run ``fn`` and split its rows on ``error``; good rows get ``key`` as text."""
    out = fn(df)
    if "error" not in out.columns:
        out = out.withColumn("error", F.lit(None).cast(ERROR_TYPE))
    good = out.where(F.col("error").isNull()).withColumn("key", F.col(key).cast("string"))
    errors = out.where(F.col("error").isNotNull())
    return StageResult(good=good, errors=errors)
