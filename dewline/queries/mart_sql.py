"""DuckDB SQL for the queries that build, read and reshape the mart."""

from dewline.queries.common_sql import MART_ROWS, MEASURED_ROWS, RECENT_ROWS
from dewline.queries.ingest_sql import ACCEPTED_MESSAGES, RAW_ROWS, readings

BUCKET = "time_bucket(INTERVAL 15 MINUTE, event_time)"


def bucket_averages(raw_sql: str) -> str:
    """Return SQL that aggregates raw rows into 15-minute averages."""
    return f"""
    SELECT site_id, {BUCKET} AS bucket_15min, clean_sensor_name,
           avg(reading) AS avg_value, count(*) AS reading_count
    FROM ({readings(raw_sql)})
    GROUP BY ALL
    """


def merged_mart(raw_sql: str) -> str:
    """Return SQL for the mart after upserting the bucket averages of the given raw rows."""
    return f"""
    SELECT site_id, bucket_15min, clean_sensor_name,
           coalesce(computed.avg_value, history.avg_value) AS avg_value,
           CASE WHEN computed.site_id IS NULL THEN 'kept'
                WHEN history.site_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin
    FROM (SELECT *, ts AS bucket_15min FROM ({MART_ROWS})) history
    FULL JOIN ({bucket_averages(raw_sql)}) computed USING (site_id, bucket_15min, clean_sensor_name)
    """


def with_row_numbers(mart_sql: str) -> str:
    """Return SQL that numbers mart rows per site, ordered by timestamp and sensor name."""
    return f"""
    SELECT site_id, ts, clean_sensor_name, avg_value,
           row_number() OVER (PARTITION BY site_id ORDER BY ts, clean_sensor_name) AS row_no
    FROM ({mart_sql})
    """


MART_15MIN = bucket_averages(RAW_ROWS)

MART_INCREMENTAL_MERGE = merged_mart(RAW_ROWS)

MART_SCAN = with_row_numbers(RECENT_ROWS)

MART_LATE_REPAIR = f"""
SELECT site_id, bucket_15min, clean_sensor_name, avg(reading) FILTER (NOT late) AS avg_before,
       avg(reading) AS avg_after, count(*) FILTER (late) AS late_readings, count(*) AS reading_count
FROM (SELECT *, {BUCKET} AS bucket_15min, received_at > bucket_15min + INTERVAL 75 MINUTE AS late
      FROM ({readings(ACCEPTED_MESSAGES)}))
GROUP BY ALL
HAVING late_readings > 0
"""

MART_ROLLUP = f"""
SELECT site_id, clean_sensor_name, grain, date_trunc(grain, ts) AS period_start,
       count(*) AS buckets, avg(avg_value) AS mean_value,
       min(avg_value) AS min_value, max(avg_value) AS max_value
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM ({MEASURED_ROWS}))
GROUP BY ALL
"""

SENSOR_PIVOT = f"""
SELECT site_id, ts,
       max(avg_value) FILTER (name = 'keller_temperatur') AS keller_temperatur,
       max(avg_value) FILTER (name = 'keller_luftfeuchtigkeit') AS keller_luftfeuchtigkeit,
       max(avg_value) FILTER (name = 'wohnzimmer_temperatur') AS wohnzimmer_temperatur,
       max(avg_value) FILTER (name = 'wohnzimmer_luftfeuchtigkeit') AS wohnzimmer_luftfeuchtigkeit,
       max(avg_value) FILTER (name = 'keller_batterie') AS keller_batterie,
       count(*) FILTER (name NOT IN (
           'keller_temperatur', 'keller_luftfeuchtigkeit', 'wohnzimmer_temperatur',
           'wohnzimmer_luftfeuchtigkeit', 'keller_batterie')) AS other_sensors
FROM (SELECT *, clean_sensor_name AS name FROM ({MART_ROWS}))
GROUP BY ALL
"""
