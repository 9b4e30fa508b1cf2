"""Readers for landed tables and log topics, batch or streaming.

Every read names its schema.  Batch and streaming reads share that schema, so
the same transformations apply to both.  Landed tables are Parquet; log
topics use the column names of a Kafka source (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``) so that a Kafka reader can replace
the file reader without touching the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from obsflow import schemas
from obsflow.session import list_dirs


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with a fixed schema.

    As a stream, a table that is a folder is watched for part files; otherwise
    ``tables_dir`` is watched for the table's one file.
    """
    if not streaming:
        return spread(spark.read.schema(schema).parquet(table_path(tables_dir, name)))
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if f"{name}.parquet" in list_dirs(spark, tables_dir):
        return reader.parquet(table_path(tables_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than task slots over all of them.

    Parsing and validating JSON costs far more CPU than reading it, so a
    small table held in one or two files would otherwise run on one core.
    A large table already scans as many splits as there are slots and is
    returned unchanged, without an extra shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_stream_folder(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream every Parquet file of ``folder``, a fixed number per trigger."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(folder)


def scan_raw_messages(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    """Landed broker messages, every row as stored (null and empty payloads too)."""
    return read_table(spark, tables_dir, "raw_messages", schemas.RAW_MESSAGES, streaming)


def read_mirror_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mirror_files", schemas.MIRROR_FILES)


def read_log(spark: SparkSession, tables_dir: str, name: str, streaming: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, name, schemas.LOG, streaming)


def read_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offsets table: one row per log partition, so never spread."""
    return spark.read.schema(schemas.OFFSETS).parquet(table_path(tables_dir, "archive_offsets"))


def read_fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_log", schemas.FETCH_LOG)


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    streaming: bool = False,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """A Kafka topic with the log columns the file readers produce.

    Needs the ``spark-sql-kafka`` connector on the cluster.  As a stream,
    ``max_offsets_per_trigger`` bounds each micro-batch; offsets are tracked
    in the stream's checkpoint, so no record is skipped or read twice.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[f.name for f in schemas.LOG.fields])
