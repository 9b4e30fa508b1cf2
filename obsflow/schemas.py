"""Fixed schemas of the landed tables and of the frames the jobs produce.

Nothing is inferred from data: every read names its schema, so a file whose
column has another type fails the read instead of silently giving nulls.
"""

from pyspark.sql import types as T

RAW_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("broker", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

# A log topic landed as files, with the column names of a Kafka source.
LOG = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

MIRROR_FILES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("elapsed_ms", T.DoubleType()),
    ]
)

OFFSETS = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("max_offset", T.LongType()),
        T.StructField("insert_time", T.TimestampType()),
    ]
)

FETCH_LOG = T.StructType(
    [
        T.StructField("data_id", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("elapsed_ms", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# The 16 keys of a flat record, with the type each one has once parsed.
FLAT_FIELDS = [
    ("wigos_id", T.StringType()),
    ("result_time", T.TimestampType()),
    ("phenomenon_time", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("altitude", T.DoubleType()),
    ("observed_property", T.StringType()),
    ("observed_value", T.DoubleType()),
    ("observed_unit", T.StringType()),
    ("notification_data_id", T.StringType()),
    ("notification_pubtime", T.TimestampType()),
    ("notification_datetime", T.TimestampType()),
    ("notification_wigos_id", T.StringType()),
    ("meta_broker", T.StringType()),
    ("meta_topic", T.StringType()),
    ("meta_time_received", T.TimestampType()),
]
FLAT_COLUMNS = [name for name, _ in FLAT_FIELDS]
FLAT_TIME_COLUMNS = [n for n, t in FLAT_FIELDS if isinstance(t, T.TimestampType)]

ARCHIVE_COLUMNS = ["partition_id", "koffset", "ktimestamp", *FLAT_COLUMNS]

ARCHIVE = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("koffset", T.LongType()),
        T.StructField("ktimestamp", T.LongType()),
        *[T.StructField(n, t) for n, t in FLAT_FIELDS],
    ]
)

DEAD_LETTER = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

# Column renames of the relational observation table.
RELATIONAL_RENAMES = {
    "wigos_id": "wigosid",
    "altitude": "elevation",
    "notification_wigos_id": "notification_wigosid",
    "meta_time_received": "meta_received_datetime",
}
