"""Reference SQL (DuckDB dialect) for the comparisons of stations."""

from obsflow.operators.reports_sql import RECORDS

# Every station is compared with every other one here, which the job does not do.
NEIGHBOUR_CHECK_SQL = RECORDS + """
, first_copies AS (
    SELECT min(("partition", "offset")) AS k FROM log_records WHERE value IS NOT NULL GROUP BY value
), daily AS (
    SELECT wigos_id, observed_property, CAST(result_time AS DATE) AS day, avg(observed_value) AS mean_value
    FROM records WHERE ("partition", "offset") IN (SELECT k FROM first_copies)
      AND wigos_id IS NOT NULL AND observed_property IS NOT NULL AND result_time IS NOT NULL AND observed_value IS NOT NULL
    GROUP BY ALL
), stations AS (
    SELECT wigos_id, arg_max({'lat': latitude, 'lon': longitude}, (result_time IS NOT NULL, result_time, "partition", "offset")) AS p
    FROM records WHERE wigos_id IS NOT NULL GROUP BY ALL
), near AS (
    SELECT a.wigos_id, b.wigos_id AS other FROM stations a JOIN stations b ON a.wigos_id <> b.wigos_id
      AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.p.lat - a.p.lat) / 2), 2)
        + cos(radians(a.p.lat)) * cos(radians(b.p.lat)) * pow(sin(radians(b.p.lon - a.p.lon) / 2), 2)))) <= 1000
)
SELECT d.wigos_id, d.observed_property, d.day, any_value(d.mean_value) AS mean_value,
       count(*) AS neighbours, avg(o.mean_value) AS neighbour_mean
FROM daily d JOIN near n USING (wigos_id)
JOIN daily o ON o.wigos_id = n.other AND o.observed_property = d.observed_property AND o.day = d.day
GROUP BY ALL
"""

_COLUMNS = ["air_temperature", "dewpoint_temperature", "relative_humidity", "pressure_reduced_to_mean_sea_level", "wind_direction", "wind_speed"]

SYNOPTIC_TABLE_SQL = RECORDS + """
, placed AS (
    SELECT *, make_timestamp(CAST(ceil(epoch_us(result_time) / 10800000000) AS BIGINT) * 10800000000) AS synoptic_time,
           row_number() OVER (PARTITION BY wigos_id, synoptic_time, observed_property
             ORDER BY result_time DESC, notification_pubtime DESC NULLS LAST, "partition" DESC, "offset" DESC) AS place
    FROM records WHERE wigos_id IS NOT NULL AND result_time IS NOT NULL AND observed_value IS NOT NULL
)
SELECT wigos_id, synoptic_time, """ + ", ".join(f"max(CASE WHEN observed_property = '{c}' THEN observed_value END) AS {c}" for c in _COLUMNS) + """
FROM placed WHERE place = 1 AND observed_property IN (""" + ", ".join(f"'{c}'" for c in _COLUMNS) + """)
GROUP BY ALL
"""
