"""What a stage leaves behind besides its rows: counters, dead letters and rows under their key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.sinks.dead_letters import write_dead_letters
from obsflow.sinks.keyed_json import write_keyed_json


def write_counters(rows: DataFrame, target: str, counters: dict[str, Column]) -> None:
    """``metric`` and ``n`` for each condition: how many of ``rows`` meet it, all in one pass."""
    sums = rows.agg(*[F.count_if(condition).alias(name) for name, condition in counters.items()])
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).alias("n")) for name in counters])).alias("c")
    sums.select(each).select("c.*").write.json(f"{target}/counters")


def finish_stage(
    rows: DataFrame,
    target: str,
    counters: dict[str, Column],
    stage: str,
    rejected: Column,
    reason: Column,
    detail: Column,
    data: Column,
    key: str | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Store the judged ``rows`` of a stage once, and write all else from there.

    Below ``target`` come ``rows``, ``counters``, ``dead_letters`` (one for each
    rejected row) and, with a ``key``, ``by_key``: the other rows as keyed JSON.
    Returns all rows, read back.
    """
    rows.write.parquet(f"{target}/rows")
    stored = rows.sparkSession.read.parquet(f"{target}/rows")
    write_counters(stored, target, counters)
    letters = stored.where(rejected).select(
        F.lit(stage).alias("stage"), reason.alias("reason"), detail.cast("string").alias("detail"), data.alias("data"), "partition", "offset"
    )
    write_dead_letters(letters, f"{target}/dead_letters")
    if key:
        write_keyed_json(stored.where(~rejected), key, f"{target}/by_key", columns=columns)
    return stored
