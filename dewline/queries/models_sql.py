"""DuckDB SQL for the model queries with deterministic results."""

from dewline.queries.common_sql import MEASURED_ROWS
from dewline.queries.features_sql import SPLIT_MATRIX
from dewline.queries.weather_sql import WEATHER_SERIES

_ROOM_TEMPERATURES = f"""
SELECT room_id, site_id, ts, avg_value FROM rooms JOIN ({MEASURED_ROWS}) USING (site_id)
WHERE clean_sensor_name = temp_sensor
"""

FORECAST_METRICS = f"""
SELECT site_id, count(*) AS test_rows, avg(abs(error)) AS mae,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN count(DISTINCT target_temp_1h) = 1 THEN if(max(abs(error)) = 0, 1, 0)
            ELSE 1 - sum(error * error) / sum(deviation * deviation) END AS r2
FROM (SELECT *, target_temp_1h - indoor_temp AS error,
             target_temp_1h - avg(target_temp_1h) OVER (PARTITION BY site_id) AS deviation
      FROM ({SPLIT_MATRIX}) WHERE NOT is_train)
GROUP BY site_id
"""

SMOOTHING_BASELINE = f"""
WITH histories AS (
    SELECT room_id, site_id, count(*) AS buckets, unnest([20, 50, 80]) AS alpha_percent,
           list({{'level': avg_value, 'missed': 0e0}} ORDER BY ts) AS points
    FROM ({_ROOM_TEMPERATURES}) GROUP BY room_id, site_id HAVING count(*) >= 2
)
SELECT room_id, site_id, alpha_percent, buckets, smoothed.level AS predicted_temp,
       round(smoothed.missed / (buckets - 1), 9) AS mae
FROM (SELECT *, list_reduce(points, lambda so_far, point: {{
                 'level': so_far.level + alpha_percent / 100 * (point.level - so_far.level),
                 'missed': so_far.missed + abs(point.level - so_far.level)}}) AS smoothed
      FROM histories)
"""

THERMAL_LAG = f"""
WITH shifted AS (
    SELECT room_id, site_id, lag_minutes::INT AS lag_minutes, avg_value,
           ts - to_minutes(lag_minutes) AS ts
    FROM (SELECT *, unnest(range(0, 361, 15)) AS lag_minutes FROM ({_ROOM_TEMPERATURES}))
    WHERE avg_value BETWEEN 5 AND 40
), lags AS (
    SELECT room_id, site_id, lag_minutes, corr(avg_value, outdoor_temp) AS correlation,
           count(*) AS pairs
    FROM shifted JOIN ({WEATHER_SERIES}) USING (site_id, ts)
    WHERE outdoor_temp IS NOT NULL
    GROUP BY ALL
    HAVING pairs >= 96 AND min(avg_value) < max(avg_value) AND min(outdoor_temp) < max(outdoor_temp)
)
SELECT * FROM lags
QUALIFY rank() OVER (PARTITION BY room_id ORDER BY round(correlation, 6) DESC, lag_minutes) = 1
"""
