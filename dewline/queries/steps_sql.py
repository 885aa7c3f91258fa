"""DuckDB SQL for the individual pipeline steps."""

from dewline.queries import common_sql, features_sql, forecasts_sql
from dewline.queries.common_sql import (
    MART_ROWS,
    MEASURED_ROWS,
    RECENT_ROWS,
    SITE_BUCKETS,
)
from dewline.queries.features_sql import FEATURE_MATRIX, MEASURES, SITE_FEATURE_ROWS
from dewline.queries.ingest_sql import (
    ACCEPTED_MESSAGES,
    PARSED_MESSAGES,
    RAW_ROWS,
    parse_raw_rows,
)
from dewline.queries.mart_sql import with_row_numbers
from dewline.queries.models_sql import FORECAST_METRICS
from dewline.queries.weather_sql import ALL_SLOTS, WEATHER_SERIES

_MART_COLUMNS = "site_id, ts AS bucket_15min, clean_sensor_name, avg_value"
_OUTDOOR_AIR_COLUMNS = ("outdoor_temp", "outdoor_humidity")


def _outdoor_air_with(expression: str, alias: str) -> str:
    return f"SELECT * EXCLUDE (solar_radiation), {expression} AS {alias} FROM ({WEATHER_SERIES})"


SENSOR_EVENT_STREAM = (
    f"SELECT message_id, site_id, received_at, payload FROM ({PARSED_MESSAGES})"
)

EVENT_TIME_DEFAULT = f"""
SELECT message_id, received_at, stated IS NOT NULL AS time_stated, event_time
FROM ({ACCEPTED_MESSAGES})
"""

SENSOR_ID_RESOLVE = f"SELECT message_id, site_id, sensor_id FROM ({ACCEPTED_MESSAGES})"

METRIC_UNWRAP = f"SELECT message_id, payload, metric FROM ({ACCEPTED_MESSAGES})"

METRIC_VALUE_EXTRACT = (
    f"SELECT * EXCLUDE (clean_sensor_name) FROM ({parse_raw_rows(RAW_ROWS)})"
)

CLEAN_SENSOR_NAME = f"""
SELECT DISTINCT site_id, sensor_id, clean_sensor_name FROM ({parse_raw_rows(RAW_ROWS)})
"""

LOOKBACK_FILTER = f"SELECT {_MART_COLUMNS} FROM ({RECENT_ROWS})"

DECIMALS_TO_DOUBLE = f"SELECT {_MART_COLUMNS} FROM ({MART_ROWS})"

ROUND_PREDICTION = f"""
SELECT {_MART_COLUMNS}, printf('%.2f', avg_value)::DOUBLE AS rounded_value FROM ({MEASURED_ROWS})
"""

STRIP_TIME_ZONE = f"SELECT site_id, ts AS bucket_15min, ts FROM ({SITE_BUCKETS})"

TIME_ORDER = with_row_numbers(MART_ROWS)

EPOCH_TO_TIMESTAMP = """
SELECT response_id, make_timestamp(start_epoch * 1000000) AS range_start,
       make_timestamp(end_epoch * 1000000) AS range_end
FROM weather_responses
"""

TIME_GRID = f"SELECT site_id, ts FROM ({WEATHER_SERIES})"

WEATHER_ARRAYS_TO_ROWS = f"SELECT * EXCLUDE (fetched_at) FROM ({ALL_SLOTS})"

SATURATION_VAPOR_PRESSURE = _outdoor_air_with(
    common_sql.saturation_pressure("outdoor_temp"), "saturation_pressure"
)

VAPOR_PRESSURE = _outdoor_air_with(
    common_sql.vapor_pressure(*_OUTDOOR_AIR_COLUMNS), "vapor_pressure"
)

ABSOLUTE_HUMIDITY = _outdoor_air_with(
    common_sql.absolute_humidity(*_OUTDOOR_AIR_COLUMNS), "abs_humidity"
)

DEW_POINT = _outdoor_air_with(common_sql.dew_point(*_OUTDOOR_AIR_COLUMNS), "dew_point")

INDOOR_WEATHER_JOIN = f"""
SELECT * EXCLUDE (temp_sensor, hum_sensor) FROM ({features_sql.site_measures(MART_ROWS)})
"""

FORWARD_FILL = f"""
SELECT site_id, ts, {", ".join(f"{features_sql.last_non_null(m)} AS {m}" for m in MEASURES)}
FROM ({INDOOR_WEATHER_JOIN}) WINDOW series AS (PARTITION BY site_id ORDER BY ts)
"""

BACKWARD_FILL = f"""
SELECT site_id, ts, {", ".join(f"{features_sql.next_non_null(m)} AS {m}" for m in MEASURES)}
FROM ({INDOOR_WEATHER_JOIN}) WINDOW series AS (PARTITION BY site_id ORDER BY ts)
"""

LAG_FEATURES = f"""
SELECT site_id, ts, indoor_temp, indoor_hum, indoor_temp_lag_1h, indoor_hum_lag_1h
FROM ({SITE_FEATURE_ROWS})
"""

LEAD_TARGETS = f"""
SELECT site_id, ts, indoor_temp, indoor_abs_humidity, target_temp_1h, target_hum_1h
FROM ({SITE_FEATURE_ROWS})
"""

DROP_INCOMPLETE_ROWS = f"""
SELECT site_id, ts, indoor_temp, outdoor_temp, indoor_temp_lag_1h, target_temp_1h
FROM ({FEATURE_MATRIX})
"""

FEATURE_LABEL_SELECT = f"""
SELECT site_id, ts, {features_sql.FEATURES}, target_temp_1h
FROM ({FEATURE_MATRIX}) WHERE {features_sql.HAS_FEATURES}
"""

FORECAST_MAE = f"SELECT site_id, test_rows, mae FROM ({FORECAST_METRICS})"

FORECAST_R2 = f"SELECT site_id, test_rows, r2 FROM ({FORECAST_METRICS})"

FORECAST_TARGET_DETECT = forecasts_sql.FORECAST_TARGETS

LATEST_TIMESTAMP = forecasts_sql.RECENT_EXTENTS

TARGET_TIMESTAMP = f"""
SELECT site_id, latest_ts, latest_ts + INTERVAL 15 MINUTE AS target_timestamp
FROM ({LATEST_TIMESTAMP})
"""

LAG_ONE_STEP = f"SELECT * EXCLUDE (is_latest) FROM ({forecasts_sql.LAGGED_TARGETS})"

DROP_ANY_NULL_ROWS = (
    f"SELECT * EXCLUDE (is_latest) FROM ({forecasts_sql.LAG_ONE_TRAINING_SET})"
)

LATEST_ROW = f"{DROP_ANY_NULL_ROWS} WHERE is_latest"
