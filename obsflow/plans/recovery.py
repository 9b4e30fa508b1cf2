"""Recovery of lost reports as a run with its outputs: notifications to go on with, and dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions import json as J
from obsflow.operators.notifications import embedded, with_keys
from obsflow.operators.recovery import recover_lost
from obsflow.plans.pipeline import Pipeline
from obsflow.sinks.dead_letters import write_dead_letters
from obsflow.sinks.keyed_json import write_keyed_json


def recover_lost_reports(pipeline: Pipeline, target: str) -> DataFrame:
    """Search the copies of all lost reports and write what comes of it below ``target``.

    ``recovered`` holds the notifications of the copies that were good, keyed by
    ``data_id``, with their content embedded in base64; ``dead_letters`` the
    reports that stay lost.  Returns the search's result, read back.
    """
    spark = pipeline.raw.sparkSession
    recover_lost(pipeline.verified, pipeline.valid, pipeline.responses).write.parquet(f"{target}/reports")
    found = spark.read.parquet(f"{target}/reports")

    texts = pipeline.message_texts(found.where("recovered"))
    value = F.to_json(with_keys(J.parse_document(F.col("source_json")), {}, {"content": embedded(F.col("body"))}))
    notifications = found.where("recovered").join(texts, ["partition", "offset"]).select("data_id", value.alias("value"))
    write_keyed_json(notifications, "data_id", f"{target}/recovered", value="value")

    lost = pipeline.verified.join(found.where("not recovered").select("data_id"), "data_id", "left_semi")
    write_dead_letters(pipeline.content_letters(lost), f"{target}/dead_letters")
    return found
