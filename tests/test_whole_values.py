"""Values that are large, cut in parts or easily mistaken come through whole."""

import base64
import datetime as dt
import gzip

from pyspark.sql import functions as F

from obsflow.functions.codecs import decode_content
from obsflow.functions.text import payload_text
from obsflow.operators.dedup import dedup_scoped
from obsflow.operators.metrics import broker_throughput
from obsflow.plans import jobs
from obsflow.plans.pipeline import pipeline_from_mirror
from obsflow.sources import tables as T


def test_gzip_of_any_size_and_in_members(spark):
    large = bytes(range(256)) * 8192 + b"end"
    whole, parts = gzip.compress(large), gzip.compress(b"one ") + gzip.compress(b"two")
    rows = [("whole", whole), ("parts", parts), ("cut", whole[:-9]), ("junk", parts + b"junk")]
    df = spark.createDataFrame([(n, base64.b64encode(b).decode()) for n, b in rows], "name string, value string")
    found = {r.name: r.body for r in df.select("name", decode_content(F.lit("gzip"), F.col("value")).alias("body")).collect()}
    assert bytes(found["whole"]) == large and bytes(found["parts"]) == b"one two"
    assert found["cut"] is None and found["junk"] is None


def test_sent_replacement_characters_stay(spark):
    df = spark.createDataFrame([(b"a\xef\xbf\xbdb\xffc",)], "payload binary")
    assert df.select(payload_text(F.col("payload"))).first()[0] == "a�bc"


def test_rate_follows_the_window(spark):
    at = dt.datetime(2026, 3, 2, 10, 1)
    raw = spark.createDataFrame([("b", at)] * 6, "broker string, received_at timestamp")
    assert broker_throughput(raw, "10 minutes").first().per_sec == 6 / 600


def test_empty_scope_is_one_group(spark, sf001):
    p = pipeline_from_mirror(T.scan_raw_messages(spark, sf001), T.read_mirror_files(spark, sf001))
    scoped = dedup_scoped(p.valid, []).select("data_id", "partition", "offset").collect()
    assert sorted(scoped) == sorted(jobs.dedup_first(spark, sf001).select("data_id", "partition", "offset").collect())


def test_streams_read_tables_of_many_files(spark, sf001, tmp_path):
    log = T.read_log(spark, sf001, "observation_log")
    log.repartition(3).write.parquet(f"{tmp_path}/observation_log.parquet")
    stream = T.read_log(spark, str(tmp_path), "observation_log", streaming=True)
    query = stream.writeStream.format("memory").queryName("many_files").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("many_files").count() == log.count()
