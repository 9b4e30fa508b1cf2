"""Reference SQL (DuckDB dialect) for the message and download-log metrics.

Each constant states, over the landed tables registered as views under their
own names, what the Spark job of the same name returns.
"""

FILTER_TOPICS_SQL = """
SELECT * FROM raw_messages WHERE topic = 'cache/a/wis2' OR starts_with(topic, 'cache/a/wis2/')
"""

BROKER_THROUGHPUT_SQL = """
SELECT broker,
       to_timestamp(floor(epoch_us(received_at) / 60000000) * 60) AS window_start,
       to_timestamp(floor(epoch_us(received_at) / 60000000) * 60 + 60) AS window_end,
       count(*) AS n, count(*) / 60.0 AS per_sec
FROM raw_messages GROUP BY ALL
"""

HOST_FAILURE_RATES_SQL = """
SELECT host, date_trunc('hour', fetched_at) AS hour, count(*) AS attempts,
       count(*) FILTER (WHERE NOT ok) AS failures,
       count(*) FILTER (WHERE NOT ok AND elapsed_ms >= 10000) AS timeouts,
       count(*) FILTER (WHERE NOT ok) / count(*) AS failure_share
FROM fetch_log GROUP BY ALL
"""

DOWNLOAD_LATENCY_SQL = """
WITH ok AS (SELECT * FROM fetch_log WHERE ok AND elapsed_ms IS NOT NULL)
SELECT host, count(*) AS n, sum(elapsed_ms) AS sum_ms, sum(elapsed_ms) / count(*) AS avg_ms
FROM ok WHERE host IS NOT NULL GROUP BY host
UNION ALL
SELECT NULL, count(*), sum(elapsed_ms), sum(elapsed_ms) / count(*) FROM ok HAVING count(*) > 0
"""

CACHE_RELIABILITY_SQL = """
WITH ok AS (SELECT * FROM fetch_log WHERE ok)
SELECT host, count(*) AS n, sum(attempt) AS sum_attempts, sum(attempt) / count(*) AS avg_attempts
FROM ok WHERE host IS NOT NULL GROUP BY host
UNION ALL
SELECT NULL, count(*), sum(attempt), sum(attempt) / count(*) FROM ok HAVING count(*) > 0
"""
