"""Jobs over a folder of landed tables: one function per report or stage output.

Each job takes a ``SparkSession`` and the folder holding the tables
(``raw_messages``, ``mirror_files``, ``observation_log``, ``log_records``,
``archive_offsets``, ``fetch_log``, one Parquet file each) and returns a
lazy DataFrame.  Jobs that write (archive, offsets, sinks) write below the
session's shared scratch folder and return what they wrote, read back.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.functions import json as J
from obsflow.functions.codecs import decode_content as decode_column
from obsflow.functions.codecs import digest
from obsflow.functions.text import is_blank
from obsflow.functions.timestamps import utc_day
from obsflow.operators import archive as A
from obsflow.operators import comparisons as CP
from obsflow.operators import content as C
from obsflow.operators import decode as D
from obsflow.operators import dedup
from obsflow.operators import flatten as FL
from obsflow.operators import history
from obsflow.operators import ingest as I
from obsflow.operators import metrics as M
from obsflow.operators import records as R
from obsflow.operators import reports as RP
from obsflow.operators import weather
from obsflow.operators.notifications import canonical_links as canonical_column
from obsflow.operators.notifications import with_fields
from obsflow.operators.stage import apply_stage as apply_stage_fn
from obsflow.operators.validate import validate_notifications as validate_fn
from obsflow.plans import fates, recovery, topics
from obsflow.plans.pipeline import OBSERVATION_COLUMNS, Pipeline, pipeline_from_mirror
from obsflow.plans.stage_run import finish_stage, write_counters
from obsflow.session import as_table, run_dir
from obsflow.sinks import archive as SA
from obsflow.sinks.dead_letters import write_dead_letters
from obsflow.sinks.keyed_json import write_keyed_json
from obsflow.sinks.relational import relational_rows
from obsflow.sources import tables as T

# The report series looked up by default: the busiest station's air temperature
# over the whole observation week.
SERIES_STATION = "0-99912-0-10001"
SERIES_PROPERTY = "air_temperature"
SERIES_START = "2026-03-02 00:00:00"
SERIES_END = "2026-03-09 00:00:00"


# --------------------------------------------------------------------- inputs


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return T.scan_raw_messages(spark, d)


def _pipeline(spark: SparkSession, d: str) -> Pipeline:
    """The chain over the folder's messages, with the mirror table standing in for the caches."""
    return pipeline_from_mirror(_raw(spark, d), T.read_mirror_files(spark, d))


def _notifications(spark: SparkSession, d: str) -> DataFrame:
    return I.ingest_notifications(_raw(spark, d)).notifications


def _validated(spark: SparkSession, d: str) -> DataFrame:
    return validate_fn(with_fields(_notifications(spark, d)))


def _valid(spark: SparkSession, d: str) -> DataFrame:
    return _validated(spark, d).where("valid")


def _parsed_ok(spark: SparkSession, d: str) -> DataFrame:
    parsed = I.parse_messages(I.drop_blank(_raw(spark, d)))
    return parsed.where(F.col("status") == I.OK)


def _log(spark: SparkSession, d: str) -> DataFrame:
    return T.read_log(spark, d, "log_records")


def _obs_log(spark: SparkSession, d: str) -> DataFrame:
    return T.read_log(spark, d, "observation_log")


def _latest_log_time(log: DataFrame):
    return log.agg(F.max("timestamp")).first()[0]


# ---------------------------------------------------------------- ingest


def scan_raw_messages(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d)


def filter_topics(spark: SparkSession, d: str) -> DataFrame:
    return I.filter_topics(_raw(spark, d))


def payload_text(spark: SparkSession, d: str) -> DataFrame:
    return I.with_payload_text(_raw(spark, d)).select("partition", "offset", "text", "is_valid")


def drop_blank(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Messages that are not blank; how many are goes to ``target``."""
    write_counters(_raw(spark, d), target or run_dir(spark, "drop-blank"), {"nr_emptymessages_total": is_blank(F.col("payload"))})
    return I.drop_blank(_raw(spark, d))


def parse_messages(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Every message that is not blank with the outcome of parsing it; those that fail are dead letters in ``target``."""
    parsed = I.parse_messages(I.drop_blank(_raw(spark, d))).select("partition", "offset", "status", F.to_json("doc").alias("doc"), "source_json")
    failed, none = F.col("status") != I.OK, F.lit(None)
    counters = {"nr_invalidjson_total": failed}
    stored = finish_stage(parsed, target or run_dir(spark, "parse"), counters, "ingest", failed, F.col("status"), none, F.col("source_json"))
    return stored.drop("source_json")


def backfill_data_id(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """The id of every parsed message; how many had to be made up goes to ``target``."""
    filled = I.backfill_data_id(_parsed_ok(spark, d)).select("partition", "offset", "data_id", "data_id_generated")
    filled = as_table(filled, "data-ids")
    write_counters(filled, target or run_dir(spark, "backfill"), {"nr_messageswithoutdataid_total": F.col("data_id_generated")})
    return filled


def attach_meta(spark: SparkSession, d: str) -> DataFrame:
    return I.attach_meta(_parsed_ok(spark, d)).select(
        "partition",
        "offset",
        F.col("meta_time_received").alias("time_received"),
        F.col("meta_broker").alias("broker"),
        F.col("meta_topic").alias("topic"),
        "had_sender_meta",
    )


def ingest_notifications(spark: SparkSession, d: str) -> DataFrame:
    return _notifications(spark, d).select(*I.NOTIFICATION_COLUMNS)


def canonical_links(spark: SparkSession, d: str) -> DataFrame:
    return _notifications(spark, d).select("partition", "offset", canonical_column(F.col("doc")).alias("hrefs"))


def broker_throughput(spark: SparkSession, d: str) -> DataFrame:
    return M.broker_throughput(_raw(spark, d))


def apply_stage(spark: SparkSession, d: str) -> DataFrame:
    """The parse stage run through the generic stage runner: good rows and errors."""
    result = apply_stage_fn(_raw(spark, d), I.parse_stage, key="data_id")
    return result.as_frame()


# ------------------------------------------------------------ validate, dedup


def validate_notifications(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Every notification with the rules it fails; those that fail any are dead letters in ``target``."""
    checked = _validated(spark, d).select("partition", "offset", "data_id", "valid", "violations", "source_json")
    failed, rules = ~F.col("valid"), F.array_join("violations", ",")
    counters = {"invalid_messages_total": failed}
    stored = finish_stage(checked, target or run_dir(spark, "validate"), counters, "dedup", failed, F.lit("non valid"), rules, F.col("source_json"))
    return stored.drop("source_json")


def rule_failure_counts(spark: SparkSession, d: str) -> DataFrame:
    return M.rule_failure_counts(_validated(spark, d))


def dedup_first(spark: SparkSession, d: str) -> DataFrame:
    return dedup.dedup_first(_valid(spark, d))


def merge_cache_links(spark: SparkSession, d: str) -> DataFrame:
    return dedup.merge_cache_links(_valid(spark, d))


def dedup_notifications(spark: SparkSession, d: str) -> DataFrame:
    return dedup.dedup_notifications(_valid(spark, d)).select(
        "data_id",
        "partition",
        "offset",
        "message_id",
        F.col("meta_time_received").alias("received_at"),
        "cache_links",
        "copies",
    )


def dedup_scoped(spark: SparkSession, d: str) -> DataFrame:
    return dedup.dedup_scoped(_valid(spark, d), ["meta_broker"])


def dedup_scoped_by_day(spark: SparkSession, d: str) -> DataFrame:
    return dedup.dedup_scoped(_valid(spark, d), [utc_day(F.col("meta_time_received"))])


def copy_spread(spark: SparkSession, d: str) -> DataFrame:
    return dedup.copy_spread(_valid(spark, d))


def delivery_delay_by_centre(spark: SparkSession, d: str) -> DataFrame:
    return M.delivery_delay_by_centre(_valid(spark, d))


def receive_delay_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return M.receive_delay_quantiles(_valid(spark, d))


def distinct_stations_approx(spark: SparkSession, d: str) -> DataFrame:
    return M.distinct_stations_approx(_valid(spark, d))


def late_notifications(spark: SparkSession, d: str) -> DataFrame:
    return M.late_notifications(dedup.dedup_notifications(_valid(spark, d)))


# ---------------------------------------------------------------- content


def decode_content(spark: SparkSession, d: str) -> DataFrame:
    n = with_fields(_notifications(spark, d))
    with_content = n.where(J.is_object(J.field(F.col("doc"), "properties", "content")))
    body = decode_column(F.col("content_encoding"), F.col("content_value"))
    return with_content.select(
        "partition",
        "offset",
        F.lower("content_encoding").alias("encoding"),
        body.alias("body"),
        F.length(body).cast("bigint").alias("body_size"),
    )


def content_digest(spark: SparkSession, d: str) -> DataFrame:
    n = with_fields(_notifications(spark, d))
    with_content = n.where(J.is_object(J.field(F.col("doc"), "properties", "content")))
    staged = with_content.withColumn("body", decode_column(F.col("content_encoding"), F.col("content_value")))
    staged = staged.where(F.col("body").isNotNull())
    dg = digest(F.col("integrity_method"), F.col("body"))
    return staged.select(
        "partition",
        "offset",
        F.lower("integrity_method").alias("method"),
        dg.alias("digest"),
        (dg == F.col("integrity_value")).alias("matches"),
    )


def fetch_content(spark: SparkSession, d: str) -> DataFrame:
    return _pipeline(spark, d).fetched.select("data_id", "fetched", "served_url", "attempts", "body")


def fetch_attempts(spark: SparkSession, d: str) -> DataFrame:
    return C.fetch_attempts(_pipeline(spark, d).attempts)


def embed_content(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Content of every report that has any; the others are dead letters in ``target``."""
    chain = _pipeline(spark, d)
    fetched = as_table(chain.fetched, "fetched-reports")
    lost = C.unavailable(fetched).withColumn("outcome", F.lit(C.UNAVAILABLE))
    write_dead_letters(chain.content_letters(lost), f"{target or run_dir(spark, 'embed')}/dead_letters")
    return C.embed_content(fetched).select("data_id", "encoding", "value", "size", "fetched")


def verify_integrity(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """The first check that each report's content fails, if any; such reports are dead letters in ``target``."""
    chain = _pipeline(spark, d)
    checked = C.verify_integrity(C.embed_content(chain.fetched)).select("data_id", "method", "error", "partition", "offset")
    whole = checked.join(chain.message_texts(chain.survivors), ["partition", "offset"], "left")
    failed = F.col("error").isNotNull()
    counters = {"integrity_errors_total": failed}
    stored = finish_stage(
        whole, target or run_dir(spark, "integrity"), counters, "content", failed, F.lit("integrity error"), F.col("error"), F.col("source_json")
    )
    return stored.select("data_id", "method", "error")


def integrity_errors_by_method(spark: SparkSession, d: str) -> DataFrame:
    embedded = C.embed_content(_pipeline(spark, d).fetched)
    checked = C.verify_integrity(embedded)
    return checked.groupBy("method", "error").agg(F.count("*").alias("n"))


def verify_content(spark: SparkSession, d: str) -> DataFrame:
    return _pipeline(spark, d).verified.select("data_id", "outcome", "served_url", "body")


def recover_lost_reports(spark: SparkSession, d: str) -> DataFrame:
    """Every report lost for its content, with the first good content among all its copies and their links."""
    return recovery.recover_lost_reports(_pipeline(spark, d), run_dir(spark, "recovery"))


def cache_host(spark: SparkSession, d: str) -> DataFrame:
    return M.cache_host(T.read_fetch_log(spark, d))


def download_latency(spark: SparkSession, d: str) -> DataFrame:
    return M.download_latency(T.read_fetch_log(spark, d))


def cache_reliability(spark: SparkSession, d: str) -> DataFrame:
    return M.cache_reliability(T.read_fetch_log(spark, d))


def host_failure_rates(spark: SparkSession, d: str) -> DataFrame:
    return M.host_failure_rates(T.read_fetch_log(spark, d))


# ------------------------------------------------------- decode and flatten


def decode_reports(spark: SparkSession, d: str) -> DataFrame:
    return _pipeline(spark, d).decoded.select(
        "key",
        "data_id",
        "position",
        "wigos_station_identifier",
        "name",
        "value",
        "units",
        "result_time",
        "phenomenon_time",
        "coordinates",
    )


def observation_keys(spark: SparkSession, d: str) -> DataFrame:
    return D.observation_keys(_pipeline(spark, d).decoded)


def observations_end_to_end(spark: SparkSession, d: str) -> DataFrame:
    return _pipeline(spark, d).observations.select(*OBSERVATION_COLUMNS)


def station_property_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per station and property: verified unique observations, min and max value."""
    obs = _pipeline(spark, d).observations
    return obs.groupBy("wigos_id", "observed_property").agg(
        F.count("*").alias("n"),
        F.count("observed_value").alias("n_values"),
        F.min("observed_value").alias("min_value"),
        F.max("observed_value").alias("max_value"),
    )


def dead_letters(spark: SparkSession, d: str) -> DataFrame:
    """All dead letters, written by stage below the scratch folder and read back."""
    target = run_dir(spark, "dead-letters")
    write_dead_letters(_pipeline(spark, d).dead_letters(), target)
    return spark.read.schema(schemas.DEAD_LETTER).json(target).select(*[f.name for f in schemas.DEAD_LETTER.fields])


def dead_letter_summary(spark: SparkSession, d: str) -> DataFrame:
    dl = _pipeline(spark, d).dead_letters()
    return (
        dl.groupBy("stage", "reason")
        .agg(F.count("*").alias("n"), F.min(F.struct("partition", "offset")).alias("_first"))
        .select("stage", "reason", "n", F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"))
    )


def publish_stage_topics(spark: SparkSession, d: str) -> DataFrame:
    """What every stage publishes in one run of the chain, read back from its topic."""
    chain, target = _pipeline(spark, d), run_dir(spark, "topics")
    topics.publish_stages(chain, target, "1")
    read = [topics.read_topic(chain, target, stage).select(F.lit(stage).alias("stage"), "key", "value") for stage in topics.STAGES]
    return functools.reduce(DataFrame.unionByName, read)


def message_fates(spark: SparkSession, d: str) -> DataFrame:
    """For senders: what became of each message, and which copy was kept in its place."""
    return fates.message_fates(_pipeline(spark, d))


def duplicate_link_health(spark: SparkSession, d: str) -> DataFrame:
    """For each cache host, how far the links that duplicates add to reports can be relied on."""
    return fates.duplicate_link_health(_pipeline(spark, d))


def unsigned_report_gain(spark: SparkSession, d: str) -> DataFrame:
    """For each centre, what accepting reports without a digest would add."""
    return fates.unsigned_report_gain(pipeline_from_mirror(_raw(spark, d), T.read_mirror_files(spark, d), require_integrity=False))


def stage_counters(spark: SparkSession, d: str) -> DataFrame:
    return _pipeline(spark, d).stage_counters()


def funnel_by_centre(spark: SparkSession, d: str) -> DataFrame:
    return _pipeline(spark, d).funnel_by_centre()


def funnel_by_station(spark: SparkSession, d: str) -> DataFrame:
    """Per reporting station: received, valid, unique, verified and record counts."""
    return _pipeline(spark, d).funnel_by_station()


def scan_json_log(spark: SparkSession, d: str, max_rows: int | None = None) -> DataFrame:
    """The identifying fields of every observation; with ``max_rows``, read and stored in batches of no more rows."""
    log = _obs_log(spark, d)
    if max_rows is None:
        return FL.scan_json_log(FL.parse_values(log))
    target = run_dir(spark, "log-batches")
    for k, batch in enumerate(FL.log_batches(log, max_rows)):
        FL.scan_json_log(FL.parse_values(batch)).write.parquet(f"{target}/batch={k}")
    return spark.read.parquet(target)


def drop_unparsable(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Whether each observation has its three coordinates; those without are dead letters in ``target``."""
    judged = FL.drop_unparsable(FL.parse_values(_obs_log(spark, d))).select("partition", "offset", "ok", "n_coords", F.col("value").cast("string").alias("text"))
    failed = ~F.col("ok")
    counters = {"records_not_parsed_total": failed}
    stored = finish_stage(
        judged, target or run_dir(spark, "coordinates"), counters, "flatten", failed, F.lit("unparsable"), F.col("n_coords"), F.col("text")
    )
    return stored.drop("text")


def record_key(spark: SparkSession, d: str) -> DataFrame:
    return FL.record_keys(FL.parse_values(_obs_log(spark, d)))


def flatten_observation_log(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Flat records of the observation topic, also written under their key; what gives none is a dead letter in ``target``."""
    parsed = FL.drop_unparsable(FL.parse_values(_obs_log(spark, d)))
    fields = FL.flat_text_fields(F.col("doc"))
    flat = parsed.select(
        "partition", "offset", FL.observation_record_key(F.col("doc")).alias("record_key"), *[fields[c].alias(c) for c in FL.FLAT_TEXT_COLUMNS],
        "ok", "n_coords", F.when(~F.col("ok"), F.col("value").cast("string")).alias("text"),
    )
    failed = ~F.col("ok")
    stored = finish_stage(
        flat, target or run_dir(spark, "flatten"), {"records_not_parsed_total": failed, "records_committed_total": F.col("ok")}, "flatten", failed,
        F.lit("unparsable"), F.col("n_coords"), F.col("text"), "record_key", FL.FLAT_TEXT_COLUMNS,
    )
    return stored.where("ok").drop("ok", "n_coords", "text")


# ------------------------------------------------------------ record topic


def scan_observation_log(spark: SparkSession, d: str) -> DataFrame:
    return R.scan_observation_log(_log(spark, d))


def parse_timestamps(spark: SparkSession, d: str) -> DataFrame:
    return R.parse_timestamps(_log(spark, d))


def join_new_offsets(spark: SparkSession, d: str) -> DataFrame:
    return A.join_new_offsets(_log(spark, d), T.read_offsets(spark, d)).select("partition", "offset", "max_offset")


def join_new_offsets_inner(spark: SparkSession, d: str) -> DataFrame:
    return A.join_new_offsets(_log(spark, d), T.read_offsets(spark, d), how="inner").select(
        "partition", "offset", "max_offset"
    )


def offsets_bootstrap(spark: SparkSession, d: str) -> DataFrame:
    """An offsets table that starts every partition from its first row, stored and read back."""
    log, folder = _log(spark, d), run_dir(spark, "offsets")
    SA.sink_offsets(spark, A.offsets_bootstrap(log, F.lit(_latest_log_time(log))), folder, "replace")
    return SA.read_offsets_table(spark, folder)


def offsets_advance(spark: SparkSession, d: str) -> DataFrame:
    """The offsets after a load of all new rows, stored as the next version of the table and read back."""
    log, folder = _log(spark, d), run_dir(spark, "offsets")
    SA.sink_offsets(spark, T.read_offsets(spark, d), folder, "replace")
    offsets = SA.read_offsets_table(spark, folder)
    advanced = A.offsets_advance(A.join_new_offsets(log, offsets), offsets, F.lit(_latest_log_time(log)))
    SA.write_offsets_table(spark, advanced, folder)
    return SA.read_offsets_table(spark, folder)


def count_recent(spark: SparkSession, d: str) -> DataFrame:
    log = _log(spark, d)
    return A.count_recent(log, F.lit(_latest_log_time(log)))


def partition_lag(spark: SparkSession, d: str) -> DataFrame:
    return A.partition_lag(_log(spark, d), T.read_offsets(spark, d))


def dedup_log_records(spark: SparkSession, d: str) -> DataFrame:
    return R.dedup_log_records(_log(spark, d))


def sink_orc_archive(spark: SparkSession, d: str) -> DataFrame:
    """Write the whole record topic as one load twice; the archive keeps one copy."""
    archive = run_dir(spark, "archive")
    rows = R.scan_observation_log(_log(spark, d)).withColumnsRenamed(
        {"partition": "partition_id", "offset": "koffset", "log_ms": "ktimestamp"}
    )
    SA.write_archive(rows, archive, "full")
    SA.write_archive(rows, archive, "full")
    return SA.read_archive(spark, archive)


def sink_offsets(spark: SparkSession, d: str) -> DataFrame:
    """Store the offsets table as a new version and read it back whole."""
    folder = run_dir(spark, "offsets")
    SA.sink_offsets(spark, T.read_offsets(spark, d), folder, "replace")
    return SA.read_offsets_table(spark, folder)


def archive_incremental_load(spark: SparkSession, d: str) -> DataFrame:
    """One incremental load from the stored offsets into a fresh archive."""
    from obsflow.plans.archive_load import ArchiveState, load_once

    state = ArchiveState.create(spark, run_dir(spark, "archive-state"), T.read_offsets(spark, d))
    log = _log(spark, d)
    load_once(state, log, _latest_log_time(log))
    return state.archive()


def export_relational(spark: SparkSession, d: str) -> DataFrame:
    return relational_rows(A.archive_rows(_log(spark, d)))


def sink_keyed_json(spark: SparkSession, d: str) -> DataFrame:
    """Records written as keyed JSON files below the scratch folder, read back."""
    target = run_dir(spark, "keyed-json")
    write_keyed_json(RP.keyed_record_values(_log(spark, d)), "_key", target, columns=schemas.FLAT_COLUMNS)
    return spark.read.schema("key string, value string").json(target)


def station_time_series(spark: SparkSession, d: str) -> DataFrame:
    recs = R.records(_log(spark, d))
    return RP.station_time_series(recs, SERIES_STATION, SERIES_PROPERTY, SERIES_START, SERIES_END)


def topic_hourly_records(spark: SparkSession, d: str) -> DataFrame:
    return RP.topic_hourly_records(R.records(_log(spark, d)))


def latest_observation(spark: SparkSession, d: str) -> DataFrame:
    return RP.latest_observation(R.records(_log(spark, d)))


def hourly_property_means(spark: SparkSession, d: str) -> DataFrame:
    return RP.hourly_property_means(RP.unique_records(_log(spark, d)))


def station_directory(spark: SparkSession, d: str) -> DataFrame:
    return RP.station_directory(R.records(_log(spark, d)))


def reporting_gaps(spark: SparkSession, d: str) -> DataFrame:
    return RP.reporting_gaps(R.records(_log(spark, d)))


def neighbour_check(spark: SparkSession, d: str) -> DataFrame:
    """Daily means of every station beside those of the stations within 1000 km."""
    log = _log(spark, d)
    return CP.neighbour_check(RP.unique_records(log), RP.station_directory(R.records(log)))


def synoptic_table(spark: SparkSession, d: str) -> DataFrame:
    """The main quantities of every station at every third hour, side by side."""
    return CP.synoptic_table(R.records(_log(spark, d)))


def pressure_map(spark: SparkSession, d: str) -> DataFrame:
    """Sea-level pressure every 5 degrees at each synoptic time."""
    recs = R.records(_log(spark, d))
    return weather.pressure_map(CP.synoptic_table(recs), RP.station_directory(recs))


def daily_precipitation(spark: SparkSession, d: str) -> DataFrame:
    """Precipitation of each station and day, no hour counted twice."""
    return weather.daily_precipitation(R.records(_log(spark, d)))


def contradictory_reports(spark: SparkSession, d: str) -> DataFrame:
    """Reports whose quantities contradict each other."""
    return weather.contradictory_reports(R.records(_log(spark, d)))


def observation_versions(spark: SparkSession, d: str) -> DataFrame:
    """Every value an observation had and when it was known: the archived part of the log first, then the rest as a later load."""
    log, folder = _log(spark, d), run_dir(spark, "history")
    stored = T.read_offsets(spark, d).groupBy(F.col("partition_id").alias("partition")).agg(F.max("max_offset").alias("max_offset"))
    archived = F.coalesce(F.col("offset") <= F.col("max_offset"), F.lit(False))
    split = log.join(stored, "partition", "left")
    for load in (archived, ~archived):
        history.add_to_history(R.records(split.where(load)), folder)
    return history.read_history(spark, folder)


def property_unit_audit(spark: SparkSession, d: str) -> DataFrame:
    return RP.property_unit_audit(R.records(_log(spark, d)))


def property_value_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return RP.property_value_quantiles(R.records(_log(spark, d)))


def station_completeness(spark: SparkSession, d: str) -> DataFrame:
    return RP.station_completeness(R.records(_log(spark, d)))
