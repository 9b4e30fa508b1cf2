"""Quality and delivery metrics over notifications and download attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.timestamps import parse_iso_timestamp, utc_day, utc_hour
from obsflow.functions.topics import centre_of
from obsflow.functions.urls import authority

TIMEOUT_MS = 10_000.0
PERCENTILE_ACCURACY = 10_000
# log2 of the HyperLogLog sketch size: about 1.6 % relative error, and
# exact counting while a sketch holds only a few hundred values.
HLL_LG_K = 12


def _seconds(later, earlier) -> F.Column:
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)).cast("double")


def download_latency(attempts: DataFrame) -> DataFrame:
    """Successful downloads per host and overall: count, total and mean ms.

    One ``rollup`` pass: the grand total row (host null) is computed next to
    the per-host rows; successful rows without a host count only there.
    """
    ok = attempts.where(F.col("ok") & F.col("elapsed_ms").isNotNull())
    agg = ok.rollup("host").agg(
        F.grouping("host").alias("_g"), F.count("*").alias("n"), F.sum("elapsed_ms").alias("sum_ms")
    )
    agg = agg.where((F.col("_g") == 1) | F.col("host").isNotNull())
    return agg.select("host", "n", "sum_ms", (F.col("sum_ms") / F.col("n")).alias("avg_ms"))


def cache_reliability(attempts: DataFrame) -> DataFrame:
    """Attempts needed per successful download, per host and overall."""
    ok = attempts.where(F.col("ok"))
    agg = ok.rollup("host").agg(
        F.grouping("host").alias("_g"), F.count("*").alias("n"), F.sum("attempt").cast("bigint").alias("sum_attempts")
    )
    agg = agg.where((F.col("_g") == 1) | F.col("host").isNotNull())
    return agg.select("host", "n", "sum_attempts", (F.col("sum_attempts") / F.col("n")).alias("avg_attempts"))


def host_failure_rates(attempts: DataFrame, timeout_ms: float = TIMEOUT_MS) -> DataFrame:
    failed = ~F.col("ok")
    return (
        attempts.groupBy("host", utc_hour(F.col("fetched_at")).alias("hour"))
        .agg(
            F.count("*").alias("attempts"),
            F.count(F.when(failed, 1)).alias("failures"),
            F.count(F.when(failed & (F.col("elapsed_ms") >= timeout_ms), 1)).alias("timeouts"),
        )
        .withColumn("failure_share", F.col("failures") / F.col("attempts"))
    )


def cache_host(attempts: DataFrame) -> DataFrame:
    return attempts.select("data_id", "attempt", "url", authority(F.col("url")).alias("authority"))


def broker_throughput(raw: DataFrame, duration: str = "60 seconds") -> DataFrame:
    """Messages per broker in epoch-aligned tumbling windows of receive time."""
    return (
        raw.groupBy("broker", F.window("received_at", duration).alias("w"))
        .agg(F.count("*").alias("n"))
        .select(
            "broker",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n",
            (F.col("n") * 1e6 / (F.unix_micros("w.end") - F.unix_micros("w.start"))).alias("per_sec"),
        )
    )


def rule_failure_counts(validated: DataFrame) -> DataFrame:
    """Rows failing each rule per centre, and their share of the centre's rows."""
    exploded = validated.select(
        centre_of(F.col("meta_topic")).alias("centre"), F.posexplode_outer("violations").alias("_pos", "rule")
    )
    per_rule = exploded.groupBy("centre", "rule").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("_pos").isNull() | (F.col("_pos") == 0), 1)).alias("_rows")
    )
    total = F.sum("_rows").over(Window.partitionBy("centre"))
    return (
        per_rule.withColumn("_total", total)
        .where(F.col("rule").isNotNull())
        .select("centre", "rule", "n", (F.col("n") / F.col("_total")).alias("share"))
    )


def delivery_delay_by_centre(valid: DataFrame) -> DataFrame:
    dt = F.when(
        F.col("datetime_text").isNotNull(), parse_iso_timestamp(F.col("datetime_text"))
    ).otherwise(parse_iso_timestamp(F.col("end_datetime_text")))
    pub = parse_iso_timestamp(F.col("pubtime_text"))
    staged = valid.select(
        centre_of(F.col("meta_topic")).alias("centre"),
        _seconds(pub, dt).alias("publish_delay"),
        _seconds(F.col("meta_time_received"), pub).alias("receive_delay"),
    )
    return staged.groupBy("centre").agg(
        F.count("*").alias("n"),
        F.avg("publish_delay").alias("publish_delay_mean_s"),
        F.max("publish_delay").alias("publish_delay_max_s"),
        F.avg("receive_delay").alias("receive_delay_mean_s"),
        F.max("receive_delay").alias("receive_delay_max_s"),
    )


def receive_delay_quantiles(valid: DataFrame) -> DataFrame:
    pub = parse_iso_timestamp(F.col("pubtime_text"))
    staged = valid.select("meta_broker", _seconds(F.col("meta_time_received"), pub).alias("delay_s")).where(
        F.col("delay_s").isNotNull()
    )
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        staged.groupBy(F.col("meta_broker").alias("broker"))
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("broker", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50_s", "p90_s", "p99_s"))])
    )


def distinct_stations_approx(valid: DataFrame) -> DataFrame:
    """Distinct stations per centre and UTC day from mergeable HLL sketches."""
    staged = valid.select(
        centre_of(F.col("meta_topic")).alias("centre"),
        utc_day(F.col("meta_time_received")).alias("day"),
        "station",
    )
    return staged.groupBy("centre", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("station", HLL_LG_K)).cast("double").alias("stations")
    )


def late_notifications(survivors: DataFrame, threshold_s: float = 3600.0) -> DataFrame:
    dt = F.when(
        F.col("datetime_text").isNotNull(), parse_iso_timestamp(F.col("datetime_text"))
    ).otherwise(parse_iso_timestamp(F.col("end_datetime_text")))
    staged = survivors.select(
        "data_id",
        centre_of(F.col("meta_topic")).alias("centre"),
        dt.alias("data_time"),
        F.col("meta_time_received").alias("received_at"),
    ).withColumn("lateness_s", _seconds(F.col("received_at"), F.col("data_time")))
    return staged.where(F.col("lateness_s") > threshold_s)
