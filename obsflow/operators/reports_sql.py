"""Reference SQL (DuckDB dialect) for the record-topic reports and archive steps.

Each constant states, over the landed tables registered as views under their
own names, what the Spark job of the same name returns.  The tests run both
and compare.  The shared ``RECORDS`` prefix parses each log value the way the
archive does: a JSON object, strict JSON types per key, ISO 8601 times in UTC.
"""

# Text to timestamp: 'YYYY-MM-DD', 'T' or space, 'HH:MM:SS', 1-9 fraction
# digits cut to microseconds, optional 'Z' or '+hh:mm'/'-hh:mm'; else null.
_TIME = (
    "CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})?') "
    "THEN try_cast(substr({s}, 1, 10) || ' ' || substr({s}, 12, 8) || '.' "
    "|| rpad(regexp_extract({s}, '^.{{19}}\\.(\\d{{1,9}})', 1), 6, '0') "
    "|| CASE WHEN regexp_extract({s}, '([+-]\\d{{2}}:\\d{{2}})$', 1) = '' THEN '+00:00' "
    "ELSE regexp_extract({s}, '([+-]\\d{{2}}:\\d{{2}})$', 1) END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
)


def _str(key: str) -> str:
    return f"CASE WHEN json_type(j, '$.{key}') = 'VARCHAR' THEN json_extract_string(j, '$.{key}') END"


def _num(key: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'INTEGER') "
        f"THEN CAST(json_extract(j, '$.{key}') AS DOUBLE) END"
    )


def _time(key: str) -> str:
    return _TIME.format(s=f"({_str(key)})")


_FIELDS = ",\n        ".join(
    [
        f"{_str('wigos_id')} AS wigos_id",
        f"{_time('result_time')} AS result_time",
        f"{_str('phenomenon_time')} AS phenomenon_time",
        f"{_num('latitude')} AS latitude",
        f"{_num('longitude')} AS longitude",
        f"{_num('altitude')} AS altitude",
        f"{_str('observed_property')} AS observed_property",
        f"{_num('observed_value')} AS observed_value",
        f"{_str('observed_unit')} AS observed_unit",
        f"{_str('notification_data_id')} AS notification_data_id",
        f"{_time('notification_pubtime')} AS notification_pubtime",
        f"{_time('notification_datetime')} AS notification_datetime",
        f"{_str('notification_wigos_id')} AS notification_wigos_id",
        f"{_str('meta_broker')} AS meta_broker",
        f"{_str('meta_topic')} AS meta_topic",
        f"{_time('meta_time_received')} AS meta_time_received",
    ]
)

FLAT = (
    "wigos_id, result_time, phenomenon_time, latitude, longitude, altitude, observed_property, observed_value, "
    "observed_unit, notification_data_id, notification_pubtime, notification_datetime, notification_wigos_id, "
    "meta_broker, meta_topic, meta_time_received"
)

RECORDS = f"""
WITH src AS (
    SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS txt FROM log_records
), obj AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS j
    FROM src
), parsed AS (
    SELECT "partition", "offset", "timestamp", value, j IS NOT NULL AS is_record,
        {_FIELDS}
    FROM obj
), records AS (
    SELECT * FROM parsed WHERE is_record
)
"""

SCAN_OBSERVATION_LOG_SQL = RECORDS + f"""
SELECT "partition", "offset", epoch_us("timestamp") // 1000 AS log_ms, {FLAT} FROM parsed
"""

PARSE_TIMESTAMPS_SQL = RECORDS + """
SELECT "partition", "offset", result_time, notification_pubtime, notification_datetime, meta_time_received
FROM records
"""

STATION_TIME_SERIES_SQL = RECORDS + """
SELECT "partition", "offset", result_time, observed_value, observed_unit, notification_data_id
FROM records
WHERE wigos_id = '0-99912-0-10001' AND observed_property = 'air_temperature'
  AND result_time >= TIMESTAMP '2026-03-02 00:00:00' AND result_time < TIMESTAMP '2026-03-09 00:00:00'
"""

TOPIC_HOURLY_RECORDS_SQL = RECORDS + """
SELECT meta_topic, date_trunc('hour', meta_time_received) AS hour, count(*) AS records,
       count(DISTINCT wigos_id) AS stations, count(DISTINCT notification_data_id) AS reports
FROM records GROUP BY ALL
"""

LATEST_OBSERVATION_SQL = RECORDS + """
, latest AS (
    SELECT wigos_id, observed_property,
           arg_max({'t': result_time, 'v': observed_value, 'u': observed_unit, 'd': notification_data_id},
                   (result_time, notification_pubtime IS NOT NULL, notification_pubtime, "partition", "offset")) AS r
    FROM records
    WHERE wigos_id IS NOT NULL AND observed_property IS NOT NULL AND result_time IS NOT NULL
    GROUP BY ALL
)
SELECT wigos_id, observed_property, r.t AS result_time, r.v AS observed_value, r.u AS observed_unit,
       r.d AS notification_data_id
FROM latest
"""

HOURLY_PROPERTY_MEANS_SQL = RECORDS + """
, firsts AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") = 1
)
SELECT wigos_id, observed_property, date_trunc('hour', result_time) AS hour, count(*) AS n,
       avg(observed_value) AS mean_value, min(observed_value) AS min_value, max(observed_value) AS max_value
FROM firsts
WHERE wigos_id IS NOT NULL AND observed_property IS NOT NULL AND result_time IS NOT NULL AND observed_value IS NOT NULL
GROUP BY ALL
"""

STATION_DIRECTORY_SQL = RECORDS + """
, per_station AS (
    SELECT wigos_id, count(*) AS n_records, min(result_time) AS first_seen, max(result_time) AS last_seen,
           arg_max({'lat': latitude, 'lon': longitude, 'alt': altitude},
                   (result_time IS NOT NULL, result_time, "partition", "offset")) AS p,
           count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN (latitude, longitude) END) AS positions
    FROM records WHERE wigos_id IS NOT NULL GROUP BY ALL
)
SELECT wigos_id, n_records, first_seen, last_seen, p.lat AS latitude, p.lon AS longitude, p.alt AS altitude, positions
FROM per_station
"""

REPORTING_GAPS_SQL = RECORDS + """
, times AS (
    SELECT DISTINCT wigos_id, result_time FROM records WHERE wigos_id IS NOT NULL AND result_time IS NOT NULL
), pairs AS (
    SELECT wigos_id, lag(result_time) OVER (PARTITION BY wigos_id ORDER BY result_time) AS gap_start,
           result_time AS gap_end
    FROM times
)
SELECT wigos_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM pairs WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 3 HOUR
"""

PROPERTY_UNIT_AUDIT_SQL = RECORDS + """
, pairs AS (
    SELECT observed_property, observed_unit, count(*) AS records, count(DISTINCT wigos_id) AS stations
    FROM records GROUP BY ALL
)
SELECT *, records / sum(records) OVER (PARTITION BY observed_property) AS share FROM pairs
"""

STATION_COMPLETENESS_SQL = RECORDS + """
SELECT wigos_id, CAST(result_time AS DATE) AS day, CAST(count(DISTINCT hour(result_time)) AS INTEGER) AS hours,
       count(DISTINCT hour(result_time)) / 24.0 AS completeness, count(*) AS records
FROM records WHERE wigos_id IS NOT NULL AND result_time IS NOT NULL GROUP BY ALL
"""

EXPORT_RELATIONAL_SQL = RECORDS + """
SELECT wigos_id AS wigosid, result_time, phenomenon_time, latitude, longitude, altitude AS elevation,
       observed_property, observed_value, observed_unit, notification_data_id, notification_pubtime,
       notification_datetime, notification_wigos_id AS notification_wigosid, meta_broker, meta_topic,
       meta_time_received AS meta_received_datetime
FROM records
"""

DEDUP_LOG_RECORDS_SQL = """
SELECT arg_min("partition", ("partition", "offset")) AS "partition", arg_min("offset", ("partition", "offset")) AS "offset",
       count(*) AS copies
FROM log_records WHERE value IS NOT NULL GROUP BY value
"""

JOIN_NEW_OFFSETS_SQL = """
SELECT l."partition", l."offset", o.max_offset
FROM log_records l LEFT JOIN archive_offsets o ON l."partition" = o.partition_id
WHERE o.max_offset IS NULL OR l."offset" > o.max_offset
"""

PARTITION_LAG_SQL = """
WITH parts AS (
    SELECT DISTINCT "partition" FROM log_records UNION SELECT partition_id FROM archive_offsets
)
SELECT p."partition",
       (SELECT max("offset") FROM log_records l WHERE l."partition" = p."partition") AS log_max,
       o.max_offset AS stored,
       (SELECT count(*) FROM log_records l WHERE l."partition" = p."partition"
          AND (o.max_offset IS NULL OR l."offset" > o.max_offset)) AS pending,
       (SELECT min("timestamp") FROM log_records l WHERE l."partition" = p."partition"
          AND (o.max_offset IS NULL OR l."offset" > o.max_offset)) AS oldest_pending
FROM parts p LEFT JOIN archive_offsets o ON o.partition_id = p."partition"
"""

COUNT_RECENT_SQL = """
WITH c AS (
    SELECT date_trunc('second', max("timestamp") - INTERVAL 10 MINUTE) AS cutoff FROM log_records
)
SELECT c.cutoff, (SELECT count(*) FROM log_records WHERE epoch_us("timestamp") // 1000 > epoch_us(c.cutoff) // 1000) AS n FROM c
"""

OFFSETS_BOOTSTRAP_SQL = """
SELECT "partition" AS partition_id, min("offset") - 1 AS max_offset,
       (SELECT max("timestamp") FROM log_records) AS insert_time
FROM log_records GROUP BY "partition"
"""
