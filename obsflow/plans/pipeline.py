"""The whole chain from landed broker messages to flat observation records.

    raw ─ ingest ─ validate ─┬─ dedup (1 shuffle on data_id) ─ content ─ decode ─ flatten ─ records
                             └─ dead letters and stage counters from every stage

Each stage is a lazy DataFrame; nothing runs until an output is written or
collected, so Catalyst prunes every column an output does not need.  The same
plan runs on a static frame or inside ``foreachBatch`` of a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions import json as J
from obsflow.functions.keys import record_key
from obsflow.functions.timestamps import parse_iso_timestamp
from obsflow.functions.topics import DEFAULT_FILTERS, centre_of
from obsflow.operators import content as C
from obsflow.operators import decode as D
from obsflow.operators import dedup
from obsflow.operators.fetch import Fetcher, fetch_attempts_live
from obsflow.operators.flatten import coordinates_ok
from obsflow.functions.text import is_blank
from obsflow.operators.ingest import OK, Ingested, attach_meta, backfill_data_id, filter_topics, parse_messages
from obsflow.operators.notifications import with_fields
from obsflow.operators.validate import validate_notifications
from obsflow.session import as_table, cut_lineage
from obsflow.sinks.dead_letters import union_dead_letters

OBSERVATION_COLUMNS = [
    "key",
    "record_key",
    "wigos_id",
    "result_time",
    "phenomenon_time",
    "latitude",
    "longitude",
    "altitude",
    "observed_property",
    "observed_value",
    "observed_unit",
    "notification_data_id",
    "notification_pubtime",
    "notification_datetime",
    "notification_wigos_id",
    "meta_broker",
    "meta_topic",
    "meta_time_received",
]

# Every counter of the funnel report, in stage order.
COUNTERS = [
    ("ingest", "nr_emptymessages_total"),
    ("ingest", "nr_invalidjson_total"),
    ("ingest", "nr_messageswithoutdataid_total"),
    ("dedup", "invalid_messages_total"),
    ("dedup", "duplicate_messages_total"),
    ("content", "content_fetching_errors_total"),
    ("content", "integrity_errors_total"),
    ("decode", "decoding_errors_total"),
    ("flatten", "records_not_parsed_total"),
    ("flatten", "records_committed_total"),
]

# What can become of a report whose content passes all checks.
UNREADABLE, NO_RECORDS, ARCHIVED = "unreadable", "no records", "archived"

# How times are written in dead letters: to the microsecond, so that a replay gets them back whole.
LETTER_TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CARRY = [
    "partition",
    "offset",
    "station",
    "pubtime_text",
    "datetime_text",
    "meta_broker",
    "meta_topic",
    "meta_time_received",
]


def _report_json() -> F.Column:
    """A surviving report as JSON, for dead letters: its notification as sent and all that was added since."""
    return F.to_json(
        F.struct(
            "data_id",
            "data_id_generated",
            "message_id",
            "meta_topic",
            "meta_broker",
            "meta_time_received",
            "pubtime_text",
            "datetime_text",
            "station",
            "integrity_method",
            "integrity_value",
            "content_encoding",
            "content_size",
            "cache_links",
            F.col("source_json").alias("notification"),
        ),
        {"timestampFormat": LETTER_TIMES},
    )


def _lit(v) -> F.Column:
    return F.lit(v) if isinstance(v, str) or v is None else v


def _dead(df: DataFrame, stage, reason, detail, data) -> DataFrame:
    lit = _lit
    return df.select(
        lit(stage).alias("stage"),
        lit(reason).cast("string").alias("reason"),
        lit(detail).cast("string").alias("detail"),
        lit(data).cast("string").alias("data"),
        "partition",
        "offset",
    )


@dataclass
class Pipeline:
    """Lazy frames of one run of the chain over ``raw``.

    Files come from ``responses`` (one row per URL: url, served, served_body,
    elapsed_ms), which :func:`obsflow.operators.content.mirror_by_url` makes of a
    mirror table, or live through ``fetcher``, which makes the function that
    downloads a URL for each task (see :mod:`obsflow.operators.fetch`).

    Content is a JSON list of features unless a ``decoder`` is given, which turns
    a file's bytes into the JSON text of each feature.

    With ``reports``, the chain starts from surviving reports instead of messages
    (see :mod:`obsflow.plans.replay`); ``source_json`` holds their notifications.
    """

    raw: DataFrame | None
    responses: DataFrame | None = None
    fetcher: Callable[[], Fetcher] | None = None
    decoder: Callable[[bytes], Iterable[str]] | None = None
    filters: str = DEFAULT_FILTERS
    require_altitude: bool = True
    # Whether a report without a digest is rejected.
    require_integrity: bool = True
    # Coordinates are longitude, latitude.  An archive filled by a reader that took
    # them the other way round gets matching rows with ``legacy_axis_order``.
    legacy_axis_order: bool = False
    reports: DataFrame | None = None
    # How the parsed messages and the verified reports are kept for the many
    # outputs read from them: "table" (the default: compressed Parquet in the
    # shared scratch folder, which readers can prune to the columns they need),
    # "checkpoint" (reliable RDD checkpoint of whole rows), "persist" (executor
    # memory and disk, released by ``release``) or "none" (recomputed by every
    # output).
    materialize: str = "table"
    # Keep the verified reports as well; several outputs (records, dead
    # letters, counters, funnels) and both failover branches read them.
    keep_verified: bool = True

    def _keep(self, df: DataFrame, label: str) -> DataFrame:
        mode = self.materialize
        if mode == "table":
            return as_table(df, label)
        if mode == "checkpoint":
            return cut_lineage(df)
        if mode == "persist":
            kept = df.persist()
            self._kept.append(kept)
            return kept
        return df

    def __post_init__(self) -> None:
        self._kept: list[DataFrame] = []

    def release(self) -> None:
        """Unpersist what ``materialize="persist"`` kept."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    @cached_property
    def staged(self) -> DataFrame:
        """Every on-topic message, parsed, backfilled, validated and classified once.

        ``kind`` is ``blank``, ``rejected`` (not one JSON object with object
        properties), ``invalid`` (fails a schema rule) or ``valid``.  Every
        output of the run reads this one frame, so no message is parsed twice.
        """
        subscribed = filter_topics(self.raw, self.filters).withColumn("blank", is_blank(F.col("payload")))
        parsed = parse_messages(subscribed)
        ok = ~F.col("blank") & (F.col("status") == OK)
        stamped = attach_meta(backfill_data_id(parsed)).withColumns(
            {
                "data_id_generated": ok & F.col("data_id_generated"),
                "data_id": F.when(ok, F.col("data_id")),
            }
        )
        checked = validate_notifications(with_fields(stamped))
        kind = (
            F.when(F.col("blank"), F.lit("blank"))
            .when(F.col("status") != OK, F.lit("rejected"))
            .when(F.col("valid"), F.lit("valid"))
            .otherwise(F.lit("invalid"))
        )
        return self._keep(checked.drop("doc", "payload").withColumn("kind", kind), "staged-messages")

    @cached_property
    def ingested(self) -> Ingested:
        s = self.staged
        return Ingested(
            notifications=s.where(F.col("kind").isin("valid", "invalid")),
            rejected=s.where(F.col("kind") == "rejected"),
            blank=s.where(F.col("kind") == "blank"),
            subscribed=s,
        )

    @cached_property
    def validated(self) -> DataFrame:
        return self.staged.where(F.col("kind").isin("valid", "invalid"))

    @cached_property
    def valid(self) -> DataFrame:
        return self.staged.where(F.col("kind") == "valid")

    @cached_property
    def survivors(self) -> DataFrame:
        return dedup.dedup_notifications(self.valid) if self.reports is None else self.reports.drop("source_json", "hrefs")

    @cached_property
    def attempts(self) -> DataFrame:
        if self.fetcher:
            return fetch_attempts_live(self.survivors, self.fetcher)
        return C.link_attempts(self.survivors, self.responses)

    @cached_property
    def fetched(self) -> DataFrame:
        return C.fetch_content(self.survivors, self.attempts)

    @cached_property
    def verified(self) -> DataFrame:
        checked = C.verify_content(self.fetched, self.require_integrity)
        return self._keep(checked, "verified-reports") if self.keep_verified else checked

    @cached_property
    def with_features(self) -> DataFrame:
        ok = self.verified.where(F.col("outcome") == C.OK)
        return D.with_features(self._keep(D.decode_with(ok, self.decoder), "decoded-reports") if self.decoder else ok)

    @cached_property
    def features(self) -> DataFrame:
        """One row per decoded feature, with the variant ``_f`` kept for dead letters."""
        return self._features_of(self.with_features)

    def _features_of(self, reports: DataFrame) -> DataFrame:
        ok = reports.where(F.col("features").isNotNull())
        exploded = ok.select("data_id", *_CARRY, F.posexplode("features").alias("position", "_f"))
        fields = D.feature_fields(F.col("_f"))
        return exploded.select(
            F.concat_ws("-", F.col("data_id"), F.col("position").cast("string")).alias("key"),
            "data_id",
            F.col("position").cast("int").alias("position"),
            *[fields[c].alias(c) for c in D.FEATURE_COLUMNS],
            *_CARRY,
            "_f",
        )

    @cached_property
    def decoded(self) -> DataFrame:
        return self.features.drop("_f")

    def _coords_ok(self, feature: F.Column) -> F.Column:
        return coordinates_ok(J.field(feature, "geometry", "coordinates"), self.require_altitude)

    @cached_property
    def flawed(self) -> DataFrame:
        """Verified reports whose content is no list of features, or that have a feature without usable coordinates.

        They are few and kept, so that dead letters decode the content of all reports once.
        """
        flaw = F.col("features").isNull() | F.exists("features", lambda f: ~self._coords_ok(f))
        return self._keep(self.with_features.where(flaw).drop("body"), "flawed-reports")

    @cached_property
    def unparsable(self) -> DataFrame:
        return self._features_of(self.flawed).where(~self._coords_ok(F.col("_f")))

    @cached_property
    def observations(self) -> DataFrame:
        f = self.features.where(self._coords_ok(F.col("_f")))
        c = F.col("coordinates")
        longitude, latitude = (1, 0) if self.legacy_axis_order else (0, 1)
        return f.select(
            "key",
            record_key(F.col("wigos_station_identifier"), F.col("data_id"), F.col("result_time")).alias("record_key"),
            F.col("wigos_station_identifier").alias("wigos_id"),
            parse_iso_timestamp(F.col("result_time")).alias("result_time"),
            "phenomenon_time",
            F.get(c, latitude).alias("latitude"),
            F.get(c, longitude).alias("longitude"),
            F.get(c, 2).alias("altitude"),
            F.col("name").alias("observed_property"),
            F.col("value").alias("observed_value"),
            F.col("units").alias("observed_unit"),
            F.col("data_id").alias("notification_data_id"),
            parse_iso_timestamp(F.col("pubtime_text")).alias("notification_pubtime"),
            parse_iso_timestamp(F.col("datetime_text")).alias("notification_datetime"),
            F.col("station").alias("notification_wigos_id"),
            "meta_broker",
            "meta_topic",
            "meta_time_received",
        )

    def message_texts(self, rows: DataFrame) -> DataFrame:
        """``partition``, ``offset`` and ``source_json`` of the messages that ``rows`` come from.

        Later stages do without the text; the few rows that need it again get it
        from the staged messages.
        """
        messages = self.staged if self.reports is None else self.reports
        wanted = messages.join(rows.select("partition", "offset"), ["partition", "offset"], "left_semi")
        return wanted.groupBy("partition", "offset").agg(F.min("source_json").alias("source_json"))

    def report_results(self) -> DataFrame:
        """What became of each report: ``outcome`` and the number of its ``records``.

        The outcome is that of the content checks; a report that passes them is
        ``unreadable``, has ``no records`` or is ``archived``.
        """
        kept = ["data_id", "partition", "offset", "meta_topic", "integrity_present"]
        usable = F.filter("features", self._coords_ok)
        failed = self.verified.where(F.col("outcome") != C.OK).select(*kept, "outcome", F.lit(0).cast("long").alias("records"))
        passed = self.with_features.select(*kept, F.when(F.col("features").isNotNull(), F.size(usable)).cast("long").alias("n"))
        result = F.when(F.col("n").isNull(), F.lit(UNREADABLE)).when(F.col("n") == 0, F.lit(NO_RECORDS)).otherwise(F.lit(ARCHIVED))
        return failed.unionByName(passed.select(*kept, result.alias("outcome"), F.coalesce("n", F.lit(0)).cast("long").alias("records")))

    def content_letters(self, reports: DataFrame) -> DataFrame:
        """Dead letters of verified reports: a bad outcome, or content that is no list of features."""
        failed = F.col("outcome") != C.OK
        whole = reports.join(self.message_texts(reports), ["partition", "offset"], "left")
        stage = F.when(failed, F.lit("content")).otherwise(F.lit("decode"))
        reason = F.when(failed, F.col("outcome")).otherwise(F.lit("undecodable"))
        return _dead(whole, stage, reason, F.when(failed, F.col("integrity_method")), _report_json())

    def dead_letters(self) -> DataFrame:
        """Rejected rows of every stage with stage, reason, detail and data.

        The data of a report that failed at its content holds its whole
        notification and merged links, so it can be run again from there.
        """
        content = self.verified.where(F.col("outcome") != C.OK)
        undecodable = self.flawed.where(F.col("features").isNull())
        late = [
            self.content_letters(content.drop("body").unionByName(undecodable.drop("features"))),
            _dead(self.unparsable, "flatten", "unparsable", F.col("key"), F.to_json(F.col("_f"))),
        ]
        if self.reports is not None:
            return union_dead_letters(*late)
        invalid = self.validated.where(~F.col("valid"))
        return union_dead_letters(
            _dead(self.ingested.rejected, "ingest", F.col("status"), None, F.col("source_json")),
            _dead(invalid, "dedup", "non valid", F.array_join("violations", ","), F.col("source_json")),
            *late,
        )

    def stage_counters(self) -> DataFrame:
        """The outcome counter of every stage, zero included, from one look at the messages and two at the reports."""

        def totals(df: DataFrame, **counts: F.Column) -> DataFrame:
            return df.agg(*[n.cast("bigint").alias(metric) for metric, n in counts.items()]).unpivot([], list(counts), "metric", "d")

        is_kind = lambda kind: F.count_if(F.col("kind") == kind)
        messages = totals(
            self.staged,
            nr_emptymessages_total=is_kind("blank"),
            nr_invalidjson_total=is_kind("rejected"),
            nr_messageswithoutdataid_total=F.count_if(F.col("kind").isin("valid", "invalid") & F.col("data_id_generated")),
            invalid_messages_total=is_kind("invalid"),
            duplicate_messages_total=is_kind("valid"),
        )
        # Every valid message that is not a report of its own is a copy; every link tried but the one that served failed.
        reports = totals(
            self.verified,
            duplicate_messages_total=-F.count("*"),
            content_fetching_errors_total=F.sum(F.col("attempts") - F.col("served_url").isNotNull().cast("int")),
            integrity_errors_total=F.count_if(F.col("outcome").isin(*C.INTEGRITY_ERRORS)),
        )
        size = lambda features: F.sum(F.when(F.col("features").isNotNull(), F.size(features)))
        usable = size(F.filter("features", self._coords_ok))
        contents = totals(
            self.with_features,
            decoding_errors_total=F.count_if(F.col("features").isNull()),
            records_not_parsed_total=size(F.col("features")) - usable,
            records_committed_total=usable,
        )
        sums = messages.unionByName(reports).unionByName(contents).groupBy("metric").agg(F.sum("d").alias("n"))
        spark = self.raw.sparkSession
        names = spark.createDataFrame(
            [(s, m, i) for i, (s, m) in enumerate(COUNTERS)], "stage string, metric string, ord int"
        )
        return (
            F.broadcast(names)
            .join(sums, "metric", "left")
            .select("stage", "metric", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "ord")
            .orderBy("ord")
            .drop("ord")
        )

    def funnel_by_centre(self) -> DataFrame:
        """Per centre: received, valid, unique, verified and record counts."""
        return self._funnel(
            "centre",
            centre_of(F.col("topic")),
            centre_of(F.col("meta_topic")),
            centre_of(F.col("meta_topic")),
        )

    def funnel_by_station(self) -> DataFrame:
        """The same funnel per reporting station (the notification's station id).

        Messages that never parse have no station and count under null.
        """
        return self._funnel("station", F.col("station"), F.col("station"), F.col("notification_wigos_id"))

    def _funnel(self, name: str, of_message, of_report, of_record) -> DataFrame:
        def flag(df: DataFrame, key, idx: int) -> DataFrame:
            vals = [F.lit(1 if i == idx else 0).alias(n) for i, n in enumerate(_FUNNEL)]
            return df.select(key.alias(name), *vals)

        verified = self.verified.where(F.col("outcome") == C.OK)
        parts = [
            flag(self.ingested.subscribed, of_message, 0),
            flag(self.valid, of_report, 1),
            flag(self.survivors, of_report, 2),
            flag(verified, of_report, 3),
            flag(self.observations, of_record, 4),
        ]
        u = parts[0]
        for p in parts[1:]:
            u = u.unionByName(p)
        return u.groupBy(name).agg(*[F.sum(n).cast("bigint").alias(n) for n in _FUNNEL])


_FUNNEL = ["received", "valid", "survivors", "verified", "records"]


def pipeline_from_mirror(raw: DataFrame, mirror: DataFrame, **options) -> Pipeline:
    """The chain with a mirror table standing in for the caches."""
    return Pipeline(raw=raw, responses=C.mirror_by_url(mirror), **options)
