"""An archive that lost reports can be given again, from their dead letters alone.

Every run adds a folder of records and a folder of the letters that are still
pending after it.  The letters are written last: a run counts once they are whole,
so a run that breaks off leaves nothing behind that readers would see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.functions import json as J
from obsflow.operators.notifications import with_fields
from obsflow.plans.pipeline import LETTER_TIMES, OBSERVATION_COLUMNS, Pipeline
from obsflow.session import dirs_with

_LETTER = "data_id string, data_id_generated boolean, meta_topic string, meta_broker string, meta_time_received timestamp, cache_links array<string>, notification string"


def reports_of(letters: DataFrame) -> DataFrame:
    """The reports that dead letters of the content stage hold, as the stage received them."""
    held = F.from_json("data", _LETTER, {"timestampFormat": LETTER_TIMES})
    rows = letters.select("partition", "offset", held.alias("r")).select("partition", "offset", "r.*").withColumnRenamed("notification", "source_json")
    return with_fields(J.add_once(rows, "doc", J.parse_object(F.col("source_json")))).drop("doc")


def _runs(spark: SparkSession, folder: str) -> dict[int, str]:
    """The folder name of each finished run, by its number; of several attempts that finished, one."""
    names = (name.removeprefix("letters-") for name in reversed(dirs_with(spark, folder, "letters-")))
    return {int(name.split("-")[0]): name for name in names}


def store_run(chain: Pipeline, folder: str, waiting: DataFrame | None = None) -> int:
    """Add the chain's records to the archive in ``folder`` and its dead letters to the pending ones; returns the run's number."""
    spark = (chain.raw if chain.reports is None else chain.reports).sparkSession
    run = max(_runs(spark, folder), default=0) + 1
    name = f"{run}-{uuid.uuid4().hex[:12]}"
    chain.observations.select(*OBSERVATION_COLUMNS).write.parquet(f"{folder}/records-{name}")
    letters = chain.dead_letters()
    (letters if waiting is None else letters.unionByName(waiting)).write.parquet(f"{folder}/letters-{name}")
    return run


def pending_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters that no run has settled yet."""
    runs = _runs(spark, folder)
    return spark.read.schema(schemas.DEAD_LETTER).parquet(f"{folder}/letters-{runs[max(runs)]}")


def replay(spark: SparkSession, folder: str, responses: DataFrame, **options) -> int:
    """Run every report again that was rejected for its content, and archive the records it now gives.

    Reports that fail again stay pending, and so do the letters of other stages.
    """
    letters = pending_letters(spark, folder)
    again = F.col("stage") == "content"
    return store_run(Pipeline(raw=None, reports=reports_of(letters.where(again)), responses=responses, **options), folder, letters.where(~again))


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """All archived records with the number of the ``run`` that added them."""
    found = None
    for run, name in sorted(_runs(spark, folder).items()):
        rows = spark.read.parquet(f"{folder}/records-{name}").withColumn("run", F.lit(run))
        found = rows if found is None else found.unionByName(rows)
    return found
