"""DuckDB SQL for the scheduled forecast queries."""

from dewline.queries.common_sql import (
    AS_OF,
    MEASURED_ROWS,
    RECENT_ROWS,
    first_sensor,
    utc,
)
from dewline.queries.features_sql import next_non_null, last_non_null

PREPARE_RECENT_HISTORY = f"""
WITH recent AS ({RECENT_ROWS})
SELECT site_id, ts, clean_sensor_name,
       coalesce({last_non_null("avg_value")}, {next_non_null("avg_value")}) AS filled_value,
       avg_value IS NOT NULL AS observed, max(ts) OVER (PARTITION BY site_id) AS latest_ts
FROM (SELECT DISTINCT site_id, ts FROM recent)
JOIN (SELECT DISTINCT site_id, clean_sensor_name FROM recent) USING (site_id)
LEFT JOIN recent USING (site_id, ts, clean_sensor_name)
WINDOW series AS (PARTITION BY site_id, clean_sensor_name ORDER BY ts)
"""

FORECAST_TARGETS = f"""
SELECT site_id, {first_sensor("temp")} AS room_sensor FROM ({RECENT_ROWS})
GROUP BY site_id HAVING room_sensor IS NOT NULL
"""

RECENT_EXTENTS = f"""
SELECT site_id, count(DISTINCT ts) AS recent_buckets, max(ts) AS latest_ts
FROM ({RECENT_ROWS}) GROUP BY site_id
"""

INPUT_GUARDS = f"""
SELECT site_id, site_id IN (SELECT site_id FROM locations) AS listed,
       coalesce(recent_buckets, 0) AS recent_buckets, latest_ts,
       CASE WHEN latest_ts IS NULL THEN 'no_recent_data'
            WHEN room_sensor IS NULL THEN 'no_temp_sensor'
            WHEN value_count = 0 THEN 'no_values'
            WHEN recent_buckets < 2 THEN 'too_short' ELSE 'ok' END AS status
FROM (SELECT site_id FROM locations UNION SELECT site_id FROM sensor_mart)
LEFT JOIN ({RECENT_EXTENTS}) USING (site_id)
LEFT JOIN ({FORECAST_TARGETS}) USING (site_id)
LEFT JOIN (SELECT site_id, clean_sensor_name AS room_sensor, count(avg_value) AS value_count
           FROM ({RECENT_ROWS}) GROUP BY ALL) USING (site_id, room_sensor)
"""

LAGGED_TARGETS = f"""
SELECT site_id, ts, room_sensor, filled_value AS target_temp,
       lag(filled_value) OVER (PARTITION BY site_id ORDER BY ts) AS temp_lag_1,
       ts = latest_ts AS is_latest
FROM ({PREPARE_RECENT_HISTORY}) JOIN ({FORECAST_TARGETS}) USING (site_id)
WHERE clean_sensor_name = room_sensor
"""

LAG_ONE_TRAINING_SET = f"SELECT * FROM ({LAGGED_TARGETS}) WHERE temp_lag_1 IS NOT NULL"

FORECAST_RECORD = f"""
SELECT site_id, {AS_OF} AS created_at, ts + INTERVAL 15 MINUTE AS target_timestamp, room_sensor,
       printf('%.2f', target_temp)::DOUBLE AS predicted_temp, 0e0 AS predicted_hum
FROM ({LAG_ONE_TRAINING_SET}) WHERE is_latest
"""

FORECAST_SINK = f"SELECT * FROM forecast_log UNION ALL {FORECAST_RECORD}"

FORECAST_VS_ACTUAL = f"""
SELECT log.site_id, created_at, target_timestamp, room_sensor, predicted_temp, min(ts) AS actual_ts,
       arg_min(avg_value, ts) AS actual_temp,
       round(abs(actual_temp - predicted_temp), 9) AS abs_error
FROM (SELECT *, row_number() OVER () AS entry FROM forecast_log) log
LEFT JOIN ({MEASURED_ROWS}) mart ON mart.site_id = log.site_id AND clean_sensor_name = room_sensor
 AND ts >= target_timestamp AND ts < target_timestamp + INTERVAL 1 HOUR
GROUP BY entry, log.site_id, created_at, target_timestamp, room_sensor, predicted_temp
"""

FORECAST_ACCURACY_TREND = f"""
WITH dated AS (SELECT *, target_timestamp::DATE AS target_date FROM ({FORECAST_VS_ACTUAL}))
SELECT site_id, target_date, count(*) AS forecasts, count(abs_error) AS scored,
       avg(abs_error) AS mae, max(weekly) AS mae_7d
FROM (SELECT *, avg(abs_error) OVER (PARTITION BY site_id ORDER BY target_date
                    RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS weekly
      FROM dated)
GROUP BY ALL
"""

_SCHEDULED_RUNS = f"""
SELECT {utc("timezone('Europe/Berlin', local_time)")} AS run_at,
       row_number() OVER (ORDER BY local_time) AS run_no
FROM (SELECT unnest(generate_series(min(created_at)::DATE - INTERVAL 18 HOUR,
                                    greatest(max(created_at), {AS_OF}) + INTERVAL 1 DAY,
                                    INTERVAL 12 HOUR)) AS local_time
      FROM forecast_log)
"""

FORECAST_LOG_DEDUP = f"""
SELECT site_id, run_at, created_at, target_timestamp, room_sensor, predicted_temp, predicted_hum,
       count(*) OVER run AS attempts
FROM forecast_log ASOF JOIN ({_SCHEDULED_RUNS}) ON created_at >= run_at
WINDOW run AS (PARTITION BY site_id, run_at)
QUALIFY row_number() OVER (run ORDER BY created_at DESC, target_timestamp DESC, room_sensor DESC,
                                        predicted_temp DESC, predicted_hum DESC) = 1
"""

FORECAST_MISSED_RUNS = f"""
WITH served AS ({FORECAST_LOG_DEDUP}), missed AS (
    SELECT site_id, run_at, run_no - row_number() OVER (PARTITION BY site_id ORDER BY run_no) AS gap
    FROM (SELECT site_id, min(run_at) AS first_run FROM served GROUP BY site_id)
    JOIN ({_SCHEDULED_RUNS}) ON run_at >= first_run AND run_at < {AS_OF}
    ANTI JOIN served USING (site_id, run_at)
)
SELECT site_id, min(run_at) AS first_missed, max(run_at) AS last_missed, count(*) AS missed_runs
FROM missed GROUP BY site_id, gap
"""
