"""What becomes of messages, of their links and of reports without a digest, seen from the end of the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.topics import centre_of, topic_matches
from obsflow.functions.urls import authority
from obsflow.operators.content import UNAVAILABLE
from obsflow.plans.pipeline import ARCHIVED, NO_RECORDS, UNREADABLE, Pipeline

OFF_TOPIC, BLANK, INVALID, DUPLICATE = "off topic", "blank", "invalid", "duplicate"


def message_fates(chain: Pipeline) -> DataFrame:
    """One row for each landed message: its ``fate``, its ``records`` and the copy that was kept in its place.

    A fate is where the message left the chain, ``duplicate`` if another copy of
    its report went on, or ``archived``.  ``kept_partition`` and ``kept_offset`` name
    the copy that went on, for that copy too; only valid messages have one.
    """
    no_copy = [F.lit(0).cast("long").alias("records"), F.lit(None).cast("int").alias("kept_partition"), F.lit(None).cast("long").alias("kept_offset")]
    matches = F.coalesce(topic_matches(F.col("topic"), chain.filters), F.lit(False))
    unread = chain.raw.where(~matches).select("partition", "offset", F.lit(None).cast("string").alias("data_id"), F.lit(OFF_TOPIC).alias("fate"), *no_copy)
    kind = F.col("kind")
    fate = F.when(kind == "blank", F.lit(BLANK)).when(kind == "invalid", F.lit(INVALID)).otherwise(F.col("status"))
    stopped = chain.staged.where(kind != "valid").select("partition", "offset", "data_id", fate.alias("fate"), *no_copy)

    kept = chain.report_results().select("data_id", F.col("partition").alias("kept_partition"), F.col("offset").alias("kept_offset"), "outcome", "records")
    itself = (F.col("partition") == F.col("kept_partition")) & (F.col("offset") == F.col("kept_offset"))
    valid = chain.valid.select("partition", "offset", "data_id").join(kept, "data_id")
    valid = valid.select(
        "partition", "offset", "data_id", F.when(itself, F.col("outcome")).otherwise(F.lit(DUPLICATE)).alias("fate"),
        F.when(itself, F.col("records")).otherwise(F.lit(0)).alias("records"), "kept_partition", "kept_offset",
    )
    return unread.unionByName(stopped).unionByName(valid)


def duplicate_link_health(chain: Pipeline) -> DataFrame:
    """For each host, the links that only a duplicate copy brought to a report: how many, how many never served, how many delivered.

    Reports with their content inside ask for no file and do not count.
    """
    asking = chain.fetched.where("fetched").select("data_id", "partition", "offset", "cache_links", "served_url")
    own = chain.valid.select("partition", "offset", "hrefs")
    link = F.explode(F.array_except("cache_links", F.coalesce("hrefs", F.array().cast("array<string>")))).alias("url")
    merged = asking.join(own, ["partition", "offset"]).select(link, "served_url")
    answers = chain.responses.select("url", "served")
    judged = merged.join(answers, "url", "left").select(
        authority(F.col("url")).alias("host"), F.coalesce("served", F.lit(False)).alias("served"), F.coalesce(F.col("url") == F.col("served_url"), F.lit(False)).alias("delivered")
    )
    return judged.groupBy("host").agg(F.count("*").alias("merged"), F.count_if(~F.col("served")).alias("never_served"), F.count_if("delivered").alias("delivered"))


def unsigned_report_gain(lenient: Pipeline) -> DataFrame:
    """For each centre, the reports lost only for lack of a digest, and what a chain that accepts them gains.

    ``lenient`` is that chain, with ``require_integrity=False``.
    """
    unsigned = lenient.report_results().where(~F.col("integrity_present") & (F.col("outcome") != UNAVAILABLE))
    accepted = F.col("outcome").isin(UNREADABLE, NO_RECORDS, ARCHIVED)
    return unsigned.groupBy(centre_of(F.col("meta_topic")).alias("centre")).agg(
        F.count("*").alias("reports"), F.count_if(accepted).alias("accepted"), F.sum("records").alias("records")
    )
