"""DuckDB reference SQL for the queries that build and analyze the training matrix."""

from dewline.queries.common_sql import (
    MART_ROWS,
    RECENT_ROWS,
    SITE_BUCKETS,
    absolute_humidity,
    first_sensor,
)
from dewline.queries.health_sql import SENSOR_SPIKES
from dewline.queries.ingest_sql import LANDED_ROWS, RAW_ROWS
from dewline.queries.mart_sql import merged_mart
from dewline.queries.weather_sql import WEATHER_SERIES

MEASURES = (
    "indoor_temp",
    "indoor_hum",
    "outdoor_temp",
    "outdoor_humidity",
    "solar_radiation",
)
FEATURES = """indoor_temp, indoor_abs_humidity, outdoor_temp, outdoor_abs_humidity,
              solar_radiation, indoor_temp_lag_1h, indoor_hum_lag_1h"""
HAS_FEATURES = f"list_count([{FEATURES}]) = 7"


def climate_sensors(mart_sql: str) -> str:
    """Return SQL that selects each site's primary temperature and humidity sensors."""
    return f"""
    SELECT site_id, {first_sensor("temperatur")} AS temp_sensor,
           {first_sensor("feuchtigkeit")} AS hum_sensor
    FROM ({mart_sql}) GROUP BY site_id
    """


def site_measures(mart_sql: str, dense: bool = False) -> str:
    """Return SQL that joins each site's primary sensors to the weather, without filling nulls."""
    dense_grid = "unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE))"
    timestamps = dense_grid if dense else "unnest(list(DISTINCT ts))"
    return f"""
    WITH mart AS MATERIALIZED ({mart_sql})
    SELECT sites.site_id, timeline.ts, temp_sensor, hum_sensor, t.avg_value AS indoor_temp,
           h.avg_value AS indoor_hum, outdoor_temp, outdoor_humidity, solar_radiation
    FROM ({climate_sensors("FROM mart")}) sites
    JOIN (SELECT site_id, {timestamps} AS ts FROM mart GROUP BY site_id) timeline USING (site_id)
    JOIN ({WEATHER_SERIES}) USING (site_id, ts)
    LEFT JOIN mart t
      ON t.site_id = sites.site_id AND t.ts = timeline.ts AND t.clean_sensor_name = temp_sensor
    LEFT JOIN mart h
      ON h.site_id = sites.site_id AND h.ts = timeline.ts AND h.clean_sensor_name = hum_sensor
    WHERE temp_sensor IS NOT NULL AND hum_sensor IS NOT NULL
    """


def last_non_null(column: str) -> str:
    """Return SQL that forward-fills ``column`` over the ``series`` window."""
    return f"last_value({column} IGNORE NULLS) OVER (series ROWS UNBOUNDED PRECEDING)"


def next_non_null(column: str) -> str:
    """Return SQL that backward-fills ``column`` over the ``series`` window."""
    frame = "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    return f"first_value({column} IGNORE NULLS) OVER (series {frame})"


def feature_rows(measures_sql: str, partition_key: str) -> str:
    """Return SQL that imputes missing measures and adds absolute humidity, lags and targets."""
    window_clause = f"WINDOW series AS (PARTITION BY {partition_key} ORDER BY ts)"
    fill_exprs = ", ".join(
        f"coalesce({last_non_null(m)}, {next_non_null(m)}) AS {m}" for m in MEASURES
    )
    return f"""
    SELECT *, lag(indoor_temp, 4) OVER series AS indoor_temp_lag_1h,
           lag(indoor_hum, 4) OVER series AS indoor_hum_lag_1h,
           lead(indoor_temp, 4) OVER series AS target_temp_1h,
           lead(indoor_abs_humidity, 4) OVER series AS target_hum_1h
    FROM (SELECT *, {absolute_humidity("indoor_temp", "indoor_hum")} AS indoor_abs_humidity,
                 {absolute_humidity("outdoor_temp", "outdoor_humidity")} AS outdoor_abs_humidity
          FROM (SELECT * REPLACE ({fill_exprs}) FROM ({measures_sql}) {window_clause}))
    {window_clause}
    """


def filter_complete(features_sql: str) -> str:
    """Return SQL that drops feature rows missing a value required by the training matrix."""
    return f"""
    SELECT * FROM ({features_sql})
    WHERE list_count([indoor_temp, outdoor_temp, indoor_temp_lag_1h, target_temp_1h]) = 4
    """


def site_matrix(mart_sql: str, dense: bool = False) -> str:
    """Return SQL for the training matrix of the sites in ``mart_sql``."""
    return filter_complete(feature_rows(site_measures(mart_sql, dense), "site_id"))


SITE_FEATURE_ROWS = feature_rows(site_measures(MART_ROWS), "site_id")

FEATURE_MATRIX = site_matrix(MART_ROWS)

FEATURE_MATRIX_DENSE = site_matrix(MART_ROWS, dense=True)

FEATURE_MATRIX_DESPIKED = site_matrix(f"""
    SELECT site_id, ts, clean_sensor_name, if(local_median IS NULL, avg_value, NULL) AS avg_value
    FROM ({MART_ROWS})
    LEFT JOIN (SELECT * EXCLUDE (avg_value), bucket_15min AS ts FROM ({SENSOR_SPIKES}))
         USING (site_id, ts, clean_sensor_name)
    """)

_ROOM_MEASURES = f"""
SELECT * FROM (
    SELECT room_id, site_id, ts,
           max(avg_value) FILTER (clean_sensor_name = temp_sensor) AS indoor_temp,
           max(avg_value) FILTER (clean_sensor_name = hum_sensor) AS indoor_hum
    FROM rooms JOIN ({MART_ROWS}) USING (site_id)
    WHERE clean_sensor_name IN (temp_sensor, hum_sensor)
      AND temp_sensor IS NOT NULL AND hum_sensor IS NOT NULL
    GROUP BY ALL
) JOIN ({WEATHER_SERIES}) USING (site_id, ts)
"""

ROOM_FEATURE_ROWS = feature_rows(_ROOM_MEASURES, "room_id")

ROOM_FEATURE_MATRIX = filter_complete(ROOM_FEATURE_ROWS)

_EARLIER_MART = (
    f"SELECT * FROM ({MART_ROWS}) WHERE ts < TIMESTAMP '2025-06-30 16:00:00'"
)

FEATURE_MATRIX_INCREMENTAL = f"""
SELECT whole.*, earlier.site_id IS NULL AS is_new
FROM ({FEATURE_MATRIX}) whole LEFT JOIN ({site_matrix(_EARLIER_MART)}) earlier USING (site_id, ts)
"""

_MERGED_MART = merged_mart(f"{RAW_ROWS} UNION ALL {LANDED_ROWS}")

EVENTS_TO_FEATURES = site_matrix(f"SELECT *, bucket_15min AS ts FROM ({_MERGED_MART})")

SENSOR_ROLE_DETECT = f"""
SELECT * FROM ({climate_sensors(MART_ROWS)})
LEFT JOIN (SELECT site_id, {first_sensor("temp")} AS forecast_target
           FROM ({RECENT_ROWS}) GROUP BY site_id) USING (site_id)
"""


def _site_count(relation: str) -> str:
    return f"(SELECT count(*) FROM {relation} WHERE site_id = sites.site_id)"


STAGE_ROW_COUNTS = f"""
WITH indoor AS ({SITE_BUCKETS}), weather AS ({WEATHER_SERIES}), matrix AS ({FEATURE_MATRIX})
SELECT site_id, {_site_count("sensor_mart")} AS mart_rows, {_site_count("indoor")} AS indoor_rows,
       {_site_count("weather")} AS weather_rows,
       {_site_count("indoor JOIN weather USING (site_id, ts)")} AS joined_rows,
       {_site_count("matrix")} AS feature_rows
FROM (SELECT site_id FROM sensor_mart UNION SELECT site_id FROM weather_responses) sites
"""

SPLIT_MATRIX = f"""
SELECT *, row_no <= last_train_row AS is_train
FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY ts) AS row_no,
             count(*) OVER (PARTITION BY site_id) * 4 // 5 AS last_train_row
      FROM ({FEATURE_MATRIX}))
"""

CHRONOLOGICAL_SPLIT = f"""
SELECT site_id, ts, row_no, if(is_train, 'train', 'test') AS subset,
       is_train AND row_no + 4 > last_train_row AS label_in_test
FROM ({SPLIT_MATRIX})
"""

_AUDITED_ROWS = feature_rows(
    f"""
    SELECT *, date_diff('minute', lag(ts, 4) OVER series, ts) AS lag_minutes,
           date_diff('minute', ts, lead(ts, 4) OVER series) AS horizon_minutes,
           lead(indoor_temp, 4) OVER series IS NULL AS target_is_filled
    FROM ({site_measures(MART_ROWS)}) WINDOW series AS (PARTITION BY site_id ORDER BY ts)
    """,
    "site_id",
)

FEATURE_GAP_AUDIT = f"""
SELECT site_id, count(*) AS feature_rows, count(*) FILTER (lag_minutes = 60) AS exact_lags,
       count(*) FILTER (horizon_minutes = 60) AS exact_targets,
       max(horizon_minutes) AS max_horizon_minutes,
       count(*) FILTER (target_is_filled) AS filled_targets
FROM ({filter_complete(_AUDITED_ROWS)})
GROUP BY site_id
"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT site_id, is_train, feature, amount
    FROM ({SPLIT_MATRIX}) UNPIVOT (amount FOR feature IN ({FEATURES}))
), trained AS (
    SELECT site_id, feature, count(*) AS train_values, avg(amount) AS train_mean,
           min(amount) AS lowest, max(amount) AS highest
    FROM cells WHERE is_train GROUP BY ALL
)
SELECT site_id, feature, train_values, count(*) AS test_values, train_mean,
       avg(amount) AS test_mean,
       count(*) FILTER (amount < lowest OR amount > highest) AS outside_range
FROM cells JOIN trained USING (site_id, feature)
WHERE NOT is_train
GROUP BY ALL
"""
