"""DuckDB SQL for the room climate, mold risk and ventilation queries."""

from dewline.queries.common_sql import (
    AS_OF,
    MART_ROWS,
    MEASURED_ROWS,
    ROOM_SETTINGS,
    absolute_humidity,
    dew_point,
    finite,
    saturation_pressure,
    utc,
    vapor_pressure,
)
from dewline.queries.features_sql import last_non_null
from dewline.queries.weather_sql import WEATHER_SERIES

_ROOM_WINDOW = "WINDOW series AS (PARTITION BY room_id ORDER BY ts)"

OUTDOOR_AIR = f"""
SELECT site_id, ts, {absolute_humidity("outdoor_temp", "outdoor_humidity")} AS outdoor_abs_humidity,
       {dew_point("outdoor_temp", "outdoor_humidity")} AS outdoor_dew_point
FROM ({WEATHER_SERIES})
"""

ROOM_HUMIDITY = f"""
SELECT room_id, site_id, ts, avg_value, round(avg_value, 6) > rh_threshold AS damp
FROM ({ROOM_SETTINGS}) JOIN ({MEASURED_ROWS}) USING (site_id)
WHERE clean_sensor_name = hum_sensor
"""

ROOM_CONDITIONS = f"""
WITH own AS (
    SELECT room_id, site_id, ts, max(avg_value) FILTER (clean_sensor_name = temp_sensor) AS temp,
           max(avg_value) FILTER (clean_sensor_name = hum_sensor) AS hum
    FROM rooms JOIN ({MEASURED_ROWS}) USING (site_id)
    WHERE clean_sensor_name IN (temp_sensor, hum_sensor)
    GROUP BY ALL
)
SELECT *, {saturation_pressure("indoor_temp")} AS saturation_pressure,
       {vapor_pressure("indoor_temp", "indoor_hum")} AS vapor_pressure,
       {absolute_humidity("indoor_temp", "indoor_hum")} AS abs_humidity,
       {dew_point("indoor_temp", "indoor_hum")} AS dew_point
FROM (SELECT room_id, site_id, ts, {last_non_null("temp")} AS indoor_temp,
             {last_non_null("hum")} AS indoor_hum
      FROM own {_ROOM_WINDOW})
"""

_CONDITIONS_WITH_SETTINGS = (
    f"SELECT * FROM ({ROOM_CONDITIONS}) JOIN ({ROOM_SETTINGS}) USING (room_id, site_id)"
)
_IMPLIED_RH = finite(
    "100 * abs_humidity * (273.15e0 + indoor_temp)"
    f" / (216.7e0 * {saturation_pressure('indoor_temp')})"
)
_HAS_CONDENSATION_RISK = (
    "round(outdoor_dew_point, 6) >= round(indoor_temp - wall_offset_c, 6)"
)
_IS_OUTDOOR_DRIER = "round(outdoor_abs_humidity, 6) < round(abs_humidity, 6)"

MOLD_ALERT = f"""
SELECT room_id, site_id, ts, ts + INTERVAL 1 HOUR AS target_timestamp,
       round({_IMPLIED_RH}, 6) AS predicted_rh, rh_threshold
FROM ({_CONDITIONS_WITH_SETTINGS})
WHERE predicted_rh > rh_threshold
"""

MOLD_ALERT_BACKTEST = f"""
WITH cases AS (
    SELECT room_id, site_id, predicted_rh IS NOT NULL AS alerted, damp
    FROM ({ROOM_CONDITIONS})
    JOIN (SELECT room_id, ts - INTERVAL 1 HOUR AS ts, damp FROM ({ROOM_HUMIDITY}))
         USING (room_id, ts)
    LEFT JOIN ({MOLD_ALERT}) USING (room_id, site_id, ts)
    WHERE abs_humidity IS NOT NULL
)
SELECT room_id, site_id, count(*) FILTER (alerted AND damp) AS hits,
       count(*) FILTER (alerted AND NOT damp) AS false_alarms,
       count(*) FILTER (NOT alerted AND damp) AS misses,
       count(*) FILTER (NOT alerted AND NOT damp) AS quiet,
       hits / nullif(hits + false_alarms, 0) AS alert_precision,
       hits / nullif(hits + misses, 0) AS alert_recall
FROM cases GROUP BY room_id, site_id
"""

MOLD_RISK_RANKING = f"""
SELECT *, rank() OVER (PARTITION BY site_id ORDER BY damp_buckets DESC) AS site_rank,
       rank() OVER (ORDER BY damp_buckets DESC) AS overall_rank
FROM (SELECT room_id, site_id, count(*) AS observed_buckets, count(*) FILTER (damp) AS damp_buckets,
             count(DISTINCT ts::DATE) FILTER (damp) AS damp_days
      FROM ({ROOM_HUMIDITY}) WHERE ts > {AS_OF} - INTERVAL 30 DAY GROUP BY ALL)
"""

HUMIDITY_EPISODES = f"""
WITH marked AS (
    SELECT *, lag(damp) OVER series AND ts <= lag(ts) OVER series + INTERVAL 1 HOUR AS goes_on
    FROM ({ROOM_HUMIDITY}) {_ROOM_WINDOW}
)
SELECT room_id, site_id, min(ts) AS episode_start, max(ts) + INTERVAL 15 MINUTE AS episode_end,
       count(*) AS damp_buckets, max(avg_value) AS peak_hum
FROM (SELECT *, sum(if(goes_on, 0, 1)) OVER series AS episode FROM marked {_ROOM_WINDOW})
WHERE damp
GROUP BY room_id, site_id, episode
"""

AIRING_EVENTS = f"""
WITH conditions AS ({ROOM_CONDITIONS})
SELECT later.room_id, later.site_id, later.ts, earlier.indoor_temp - later.indoor_temp AS temp_drop,
       earlier.abs_humidity - later.abs_humidity AS humidity_drop
FROM conditions later
JOIN conditions earlier
  ON earlier.room_id = later.room_id AND earlier.ts = later.ts - INTERVAL 15 MINUTE
WHERE round(temp_drop, 6) >= 0.5 AND round(humidity_drop, 6) >= 0.5
"""

CONDENSATION_SHIELD = f"""
SELECT room_id, site_id, ts, indoor_temp - wall_offset_c AS wall_temp, outdoor_dew_point,
       {_HAS_CONDENSATION_RISK} AS blocked
FROM ({_CONDITIONS_WITH_SETTINGS}) LEFT JOIN ({OUTDOOR_AIR}) USING (site_id, ts)
WHERE is_cold_room
"""

VENTILATION_ADVICE = f"""
SELECT room_id, site_id, ts, abs_humidity AS indoor_abs_humidity, outdoor_abs_humidity,
       CASE WHEN indoor_hum IS NULL THEN 'unknown'
            WHEN round(indoor_hum, 6) <= round(rh_threshold, 6) THEN 'ok'
            WHEN abs_humidity IS NULL OR outdoor_abs_humidity IS NULL THEN 'unknown'
            WHEN is_cold_room AND {_HAS_CONDENSATION_RISK} THEN 'condensation_risk'
            WHEN {_IS_OUTDOOR_DRIER} THEN 'ventilate'
            ELSE 'outdoor_too_humid' END AS advice
FROM ({_CONDITIONS_WITH_SETTINGS}) LEFT JOIN ({OUTDOOR_AIR}) USING (site_id, ts)
"""

AIRING_EFFECT = f"""
WITH reports AS (
    SELECT room_id, contact_sensor, {utc("event_time")} AS moment, bool_or(is_open) AS is_open
    FROM window_events WHERE is_open IS NOT NULL GROUP BY ALL
),
states AS (
    SELECT asked.room_id, asked.moment, bool_or(is_open) AS is_open
    FROM (SELECT * FROM (SELECT DISTINCT room_id, moment FROM reports)
          JOIN (SELECT DISTINCT room_id, contact_sensor FROM reports) USING (room_id)) asked
    ASOF JOIN reports USING (room_id, contact_sensor, moment)
    GROUP BY ALL
),
turns AS (
    SELECT * FROM states
    QUALIFY is_open <> lag(is_open, 1, false) OVER (PARTITION BY room_id ORDER BY moment)
),
airings AS (
    SELECT room_id, site_id, moment AS opened_at,
           lead(moment) OVER (PARTITION BY room_id ORDER BY moment) AS closed_at
    FROM turns JOIN rooms USING (room_id) QUALIFY is_open
),
air AS (
    SELECT room_id, ts, indoor_temp, abs_humidity, advice
    FROM ({ROOM_CONDITIONS}) JOIN ({VENTILATION_ADVICE}) USING (room_id, ts)
)
SELECT DISTINCT ON (airings.room_id, opened_at) airings.*,
       round(later.indoor_temp - earlier.indoor_temp, 6) AS temp_change,
       round(later.abs_humidity - earlier.abs_humidity, 6) AS humidity_change, earlier.advice
FROM airings
LEFT JOIN air earlier ON earlier.room_id = airings.room_id
     AND earlier.ts BETWEEN opened_at - INTERVAL 75 MINUTE AND opened_at - INTERVAL 15 MINUTE
LEFT JOIN air later ON later.room_id = airings.room_id
     AND later.ts BETWEEN closed_at AND closed_at + INTERVAL 60 MINUTE
ORDER BY earlier.ts DESC, later.ts
"""

ROOM_DISCOVERY = f"""
WITH sensors AS (
    SELECT site_id, clean_sensor_name AS name, min(ts) AS first_ts,
           string_split(lower(name), '_') AS parts,
           if(contains(lower(name), 'temperatur'), 'temperatur', 'feuchtigkeit') AS word
    FROM ({MART_ROWS}) GROUP BY site_id, name
),
found AS (
    SELECT site_id, coalesce(array_to_string(parts[:place - 1], '_'), '') AS room_name,
           first(name ORDER BY first_ts, name) FILTER (word = 'temperatur') AS temp_sensor,
           first(name ORDER BY first_ts, name) FILTER (word = 'feuchtigkeit') AS hum_sensor
    FROM (SELECT *, list_max([i FOR part, i IN parts IF contains(part, word)]) AS place
          FROM sensors)
    WHERE place IS NOT NULL GROUP BY ALL
),
matched AS (
    SELECT found.*, min(room_id) AS by_either,
           min(room_id) FILTER (rooms.temp_sensor = found.temp_sensor
                                AND rooms.hum_sensor = found.hum_sensor) AS by_both
    FROM found LEFT JOIN rooms ON rooms.site_id = found.site_id
         AND (rooms.temp_sensor = found.temp_sensor OR rooms.hum_sensor = found.hum_sensor)
    GROUP BY ALL
)
SELECT * EXCLUDE (by_either, by_both),
       CASE WHEN temp_sensor IS NULL OR hum_sensor IS NULL THEN 'incomplete'
            WHEN by_both IS NOT NULL THEN 'configured'
            WHEN by_either IS NOT NULL THEN 'differs'
            ELSE 'new' END AS status,
       if(status = 'incomplete', NULL, coalesce(by_both, by_either)) AS room_id
FROM matched
"""

ADVICE_NOTIFICATIONS = f"""
SELECT *, lead(ts) OVER series AS valid_until
FROM (SELECT room_id, site_id, ts, advice, lag(advice, 1, 'ok') OVER series AS previous_advice
      FROM ({VENTILATION_ADVICE}) WHERE advice <> 'unknown' {_ROOM_WINDOW})
WHERE advice <> previous_advice
{_ROOM_WINDOW}
"""

ADVICE_FOLLOW_UP = f"""
SELECT told.room_id, told.site_id, told.ts AS advised_at, advice, count(aired.ts) AS airings,
       date_diff('minute', told.ts, min(aired.ts)) AS minutes_to_airing
FROM ({ADVICE_NOTIFICATIONS}) told
LEFT JOIN ({AIRING_EVENTS}) aired ON aired.room_id = told.room_id
 AND aired.ts > told.ts AND aired.ts <= coalesce(valid_until, 'infinity')
GROUP BY told.room_id, told.site_id, told.ts, advice
"""

_SURFACE_HUMIDITY = finite(
    f"100 * vapor_pressure / {saturation_pressure('(indoor_temp - wall_offset_c)')}"
)

WALL_DAMPNESS_DAILY = f"""
SELECT room_id, site_id, ts::DATE AS bucket_date, count(*) AS buckets,
       count(*) FILTER (surface >= 80) AS mold_buckets,
       count(*) FILTER (surface >= 100) AS wet_buckets
FROM (SELECT *, round({_SURFACE_HUMIDITY}, 6) AS surface FROM ({_CONDITIONS_WITH_SETTINGS}))
WHERE surface IS NOT NULL
GROUP BY ALL
"""

VENTILATION_WINDOWS = f"""
WITH states AS (
    SELECT * FROM ({_CONDITIONS_WITH_SETTINGS}) WHERE ts <= {AS_OF}
    QUALIFY ts = max(ts) OVER (PARTITION BY room_id)
), suitable AS (
    SELECT room_id, site_id, slot.ts, abs_humidity - outdoor_abs_humidity AS drying
    FROM states JOIN ({OUTDOOR_AIR}) slot USING (site_id)
    WHERE states.ts >= {AS_OF} - INTERVAL 24 HOUR AND slot.ts > {AS_OF}
      AND {_IS_OUTDOOR_DRIER} AND (is_cold_room AND {_HAS_CONDENSATION_RISK}) IS NOT TRUE
)
SELECT room_id, site_id, min(ts) AS window_start, max(ts) + INTERVAL 15 MINUTE AS window_end,
       avg(drying) AS mean_drying
FROM (SELECT *, epoch(ts) - 900 * row_number() OVER series AS run FROM suitable {_ROOM_WINDOW})
GROUP BY room_id, site_id, run
"""
