"""DuckDB SQL for the sensor health queries."""

from dewline.queries.common_sql import AS_OF, MART_ROWS, MEASURED_ROWS, SITE_BUCKETS

_SENSOR_WINDOW = (
    "WINDOW sensor AS (PARTITION BY site_id, clean_sensor_name ORDER BY ts)"
)

_CLIMATE_VALUES = f"""
SELECT * FROM ({MEASURED_ROWS})
WHERE regexp_matches(lower(clean_sensor_name), 'temperatur|feuchtigkeit')
"""

SENSOR_GAPS = f"""
WITH gaps AS (
    SELECT site_id, clean_sensor_name, lag(ts) OVER sensor AS last_before, ts AS first_after
    FROM ({MEASURED_ROWS}) {_SENSOR_WINDOW}
    QUALIFY first_after > last_before + INTERVAL 1 HOUR
)
SELECT *, date_diff('minute', last_before, first_after) // 15 - 1 AS missing_buckets,
       (SELECT count(*) FROM ({SITE_BUCKETS}) site
        WHERE site.site_id = gaps.site_id AND ts > last_before AND ts < first_after) AS site_buckets
FROM gaps
"""

SENSOR_COVERAGE_DAILY = f"""
WITH lifetimes AS (
    SELECT site_id, clean_sensor_name,
           unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts
    FROM ({MART_ROWS})
    GROUP BY site_id, clean_sensor_name
)
SELECT site_id, clean_sensor_name, ts::DATE AS bucket_date, count(*) AS expected_buckets,
       count(avg_value) AS reported_buckets, count(avg_value) / count(*) AS coverage
FROM lifetimes LEFT JOIN ({MART_ROWS}) USING (site_id, clean_sensor_name, ts)
GROUP BY ALL
"""

STUCK_SENSOR_RUNS = f"""
SELECT site_id, clean_sensor_name, min(ts) AS first_bucket, max(ts) AS last_bucket,
       count(*) AS buckets, min(avg_value) AS stuck_value
FROM (
    SELECT *, row_number() OVER sensor - row_number() OVER (
               PARTITION BY site_id, clean_sensor_name, exact_value ORDER BY ts) AS run
    FROM ({_CLIMATE_VALUES}) {_SENSOR_WINDOW}
)
GROUP BY site_id, clean_sensor_name, exact_value, run
HAVING count(*) >= 24
"""

SENSOR_SPIKES = f"""
SELECT site_id, ts AS bucket_15min, clean_sensor_name, avg_value, around[3]::DOUBLE AS local_median
FROM (
    SELECT *, list_sort(list(exact_value) OVER (
               sensor ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)) AS around
    FROM ({_CLIMATE_VALUES}) {_SENSOR_WINDOW}
)
WHERE len(around) = 5
  AND abs(exact_value - around[3]) > if(contains(lower(clean_sensor_name), 'temperatur'), 5, 25)
"""

ACTIVE_SENSORS_EXACT = f"""
WITH seen AS (
    SELECT ts::DATE AS day, (site_id, clean_sensor_name) AS sensor, count(*) AS buckets
    FROM ({MEASURED_ROWS}) GROUP BY ALL
), days AS (
    SELECT day AS bucket_date, sum(buckets)::BIGINT AS buckets, count(*) AS sensors_day
    FROM seen GROUP BY ALL
)
SELECT *, (SELECT count(DISTINCT sensor) FROM seen
           WHERE day BETWEEN bucket_date - 29 AND bucket_date) AS sensors_30d
FROM days
"""

ROOM_SENSOR_STATUS = f"""
WITH wanted AS (
    SELECT room_id, site_id, unnest(['temperature', 'humidity']) AS sensor_role,
           unnest([temp_sensor, hum_sensor]) AS sensor_name
    FROM rooms
), seen AS (
    SELECT site_id, clean_sensor_name AS sensor_name,
           max(ts) AS last_seen, arg_max(avg_value, ts) AS last_reading
    FROM ({MEASURED_ROWS}) WHERE ts <= {AS_OF} GROUP BY ALL
)
SELECT *, CASE WHEN sensor_name IS NULL THEN 'unset'
               WHEN last_seen IS NULL THEN 'never_seen'
               WHEN last_seen < {AS_OF} - INTERVAL 2 HOUR THEN 'stale' ELSE 'live' END AS status
FROM wanted LEFT JOIN seen USING (site_id, sensor_name)
"""
