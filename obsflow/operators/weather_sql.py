"""Reference SQL (DuckDB dialect) for contradictions within reports and for the pressure map."""

from obsflow.operators.comparisons_sql import SYNOPTIC_TABLE_SQL
from obsflow.operators.reports_sql import RECORDS

CONTRADICTORY_REPORTS_SQL = RECORDS + """
, rules(upper_property, lower_property, above) AS (VALUES
    ('air_temperature', 'dewpoint_temperature', NULL),
    ('maximum_wind_gust_speed', 'wind_speed', NULL),
    ('pressure_reduced_to_mean_sea_level', 'non_coordinate_pressure', 0))
SELECT u.wigos_id, u.notification_data_id, u.result_time, upper_property, u.observed_unit,
       min(u.observed_value) AS upper_value, max(l.observed_value) AS lower_value
FROM rules JOIN records u ON u.observed_property = upper_property
JOIN records l ON l.observed_property = lower_property AND l.wigos_id = u.wigos_id AND l.result_time = u.result_time
  AND l.notification_data_id = u.notification_data_id AND l.observed_unit = u.observed_unit
WHERE u.observed_value IS NOT NULL AND l.observed_value IS NOT NULL AND (above IS NULL OR (u.altitude > above AND l.altitude > above))
GROUP BY ALL HAVING min(u.observed_value) < max(l.observed_value)
"""

# Every station is compared with every grid point here, which the job does not do.
PRESSURE_MAP_SQL = "WITH synoptic AS (" + SYNOPTIC_TABLE_SQL + ")" + RECORDS.replace("WITH ", ", ", 1) + """
, stations AS (
    SELECT wigos_id, arg_max({'lat': latitude, 'lon': longitude}, (result_time IS NOT NULL, result_time, "partition", "offset")) AS p
    FROM records WHERE wigos_id IS NOT NULL GROUP BY ALL
), near AS (
    SELECT wigos_id, CAST(g.lat AS DOUBLE) AS latitude, CAST(h.lon AS DOUBLE) AS longitude,
      2 * 6371 * asin(sqrt(least(1, pow(sin(radians(g.lat - p.lat) / 2), 2)
        + cos(radians(p.lat)) * cos(radians(g.lat)) * pow(sin(radians(h.lon - p.lon) / 2), 2)))) AS d
    FROM stations, range(-85, 90, 5) g(lat), range(-180, 180, 5) h(lon) WHERE p.lat BETWEEN -90 AND 90 AND p.lon IS NOT NULL
)
SELECT synoptic_time, latitude, longitude,
       sum(pressure_reduced_to_mean_sea_level * (1e6 - d * d) / (1e6 + d * d)) / sum((1e6 - d * d) / (1e6 + d * d)) AS pressure, count(*) AS stations
FROM synoptic JOIN near USING (wigos_id) WHERE d < 1000 AND pressure_reduced_to_mean_sea_level IS NOT NULL GROUP BY ALL
"""
