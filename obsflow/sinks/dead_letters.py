"""One dead-letter table for every stage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from obsflow import schemas


def union_dead_letters(*frames: DataFrame) -> DataFrame:
    """Union per-stage rejects that already have the dead-letter columns."""
    cols = [f.name for f in schemas.DEAD_LETTER.fields]
    out = None
    for f in frames:
        f = f.select(*cols)
        out = f if out is None else out.unionByName(f)
    return out


def write_dead_letters(dead: DataFrame, target: str) -> None:
    """Write dead letters as JSON files, one folder per stage."""
    dead.write.mode("overwrite").partitionBy("stage").json(target)
