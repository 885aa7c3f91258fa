"""DuckDB SQL for the final results of the streaming jobs after all input is processed."""

from dewline.queries.common_sql import ROOM_SETTINGS, absolute_humidity
from dewline.queries.ingest_sql import (
    ACCEPTED_MESSAGES,
    LANDED_ROWS,
    PARSED_MESSAGES,
    SENSOR_READINGS,
    readings,
)
from dewline.queries.mart_sql import BUCKET, MART_15MIN, bucket_averages
from dewline.queries.weather_sql import LATEST_SLOTS

STREAM_INGEST = LANDED_ROWS

STREAM_DEDUP = f"SELECT DISTINCT * FROM ({LANDED_ROWS})"

MART_15MIN_STREAM = MART_15MIN

STREAM_EVENTS_TO_MART = bucket_averages(LANDED_ROWS)

_IS_LATE_ARRIVAL = f"received_at > {BUCKET} + INTERVAL 75 MINUTE"
_IS_EARLY_ARRIVAL = "received_at < event_time - INTERVAL 5 MINUTE"
_MESSAGES = f"SELECT * FROM ({ACCEPTED_MESSAGES})"
_ON_TIME_MESSAGES = f"{_MESSAGES} WHERE NOT ({_IS_LATE_ARRIVAL} OR {_IS_EARLY_ARRIVAL})"

STREAM_CLOSED_BUCKETS = f"""
SELECT *, if(bucket_15min + INTERVAL 80 MINUTE
             <= (SELECT max(event_time) FROM ({readings(_ON_TIME_MESSAGES)})),
             'closed', 'open') AS state
FROM ({bucket_averages(_ON_TIME_MESSAGES)})
UNION ALL SELECT *, 'late' FROM ({bucket_averages(f"{_MESSAGES} WHERE {_IS_LATE_ARRIVAL}")})
UNION ALL SELECT *, 'early' FROM ({bucket_averages(f"{_MESSAGES} WHERE {_IS_EARLY_ARRIVAL}")})
"""

STREAM_LATEST_VALUES = f"""
SELECT site_id, clean_sensor_name, max(event_time) AS last_seen,
       last(reading ORDER BY event_time, reading) AS last_reading, count(*) AS reading_count
FROM ({SENSOR_READINGS}) GROUP BY ALL
"""

STREAM_HUMIDITY_ALERTS = f"""
SELECT room_id, site_id, {BUCKET} - to_minutes(earlier) AS window_start,
       avg(reading) AS mean_hum, count(*) AS reading_count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM ({SENSOR_READINGS}))
JOIN ({ROOM_SETTINGS}) USING (site_id)
WHERE clean_sensor_name = hum_sensor
GROUP BY ALL
HAVING round(mean_hum, 6) > max(rh_threshold)
"""

STREAM_READING_PAIRS = f"""
WITH usable AS MATERIALIZED (
    SELECT message_id, site_id, received_at, event_time, clean_sensor_name, reading
    FROM ({readings(ACCEPTED_MESSAGES)})
)
SELECT room_id, t.message_id AS temp_message_id, h.message_id AS hum_message_id,
       greatest(t.event_time, h.event_time) AS event_time, t.reading AS indoor_temp,
       h.reading AS indoor_hum, {absolute_humidity("t.reading", "h.reading")} AS abs_humidity
FROM rooms
JOIN usable t ON t.site_id = rooms.site_id AND t.clean_sensor_name = temp_sensor
JOIN usable h ON h.site_id = rooms.site_id AND h.clean_sensor_name = hum_sensor
WHERE abs(epoch_us(t.event_time) - epoch_us(h.event_time)) <= 60000000
  AND abs(epoch_us(t.received_at) - epoch_us(h.received_at)) <= 3600000000
"""

STREAM_SITE_SESSIONS = f"""
WITH moments AS (
    SELECT site_id, received_at, count(*) AS messages,
           received_at <= INTERVAL 30 MINUTE
               + lag(received_at) OVER (PARTITION BY site_id ORDER BY received_at) AS goes_on
    FROM ({PARSED_MESSAGES}) GROUP BY site_id, received_at
)
SELECT site_id, min(received_at) AS session_start, max(received_at) AS session_end,
       sum(messages)::BIGINT AS messages
FROM (SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY site_id ORDER BY received_at) AS number
      FROM moments)
GROUP BY site_id, number
"""

STREAM_INGEST_MONITOR = f"""
SELECT site_id, date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, count(reason) AS rejected,
       count(*) FILTER (reason IS NULL AND stated IS NULL) AS defaulted_time,
       count(*) FILTER (reason IS NULL AND received_at > event_time + INTERVAL 1 HOUR) AS late
FROM ({PARSED_MESSAGES}) GROUP BY ALL
"""

WEATHER_HISTORY_UPSERT = f"""
SELECT site_id, ts, response_id, outdoor_temp, outdoor_humidity, solar_radiation,
       ts > fetched_at AS is_forecast
FROM ({LATEST_SLOTS})
"""
