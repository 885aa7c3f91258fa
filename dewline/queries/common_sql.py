"""DuckDB SQL fragments shared across query modules. All timestamps are timezone-naive UTC."""

AS_OF = "TIMESTAMP '2025-07-01 04:00:00'"


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def finite(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def _magnus(temp: str) -> str:
    return f"(17.67e0 * {temp} / nullif(243.5e0 + {temp}, 0))"


def saturation_pressure(temp: str) -> str:
    """Return SQL for the saturation vapor pressure."""
    return finite(f"6.112e0 * exp({_magnus(temp)})")


def vapor_pressure(temp: str, humidity: str) -> str:
    """Return SQL for the vapor pressure at the given temperature and relative humidity."""
    return finite(f"6.112e0 * exp({_magnus(temp)}) * {humidity} / 100")


def absolute_humidity(temp: str, humidity: str) -> str:
    """Return SQL for the absolute humidity in grams per cubic metre."""
    return finite(f"216.7e0 * {vapor_pressure(temp, humidity)} / (273.15e0 + {temp})")


def dew_point(temp: str, humidity: str) -> str:
    """Return SQL for the dew point."""
    exponent = (
        f"(ln(CASE WHEN {humidity} > 0 THEN {humidity} / 100 END) + {_magnus(temp)})"
    )
    return finite(f"243.5e0 * {exponent} / (17.67e0 - {exponent})")


MART_ROWS = f"""
SELECT site_id, {utc("bucket_15min")} AS ts, clean_sensor_name,
       avg_value::VARCHAR::DOUBLE AS avg_value, avg_value AS exact_value
FROM sensor_mart
"""

MEASURED_ROWS = f"SELECT * FROM ({MART_ROWS}) WHERE avg_value IS NOT NULL"

RECENT_ROWS = f"SELECT * FROM ({MART_ROWS}) WHERE ts > {AS_OF} - INTERVAL 30 DAY"

SITE_BUCKETS = f"SELECT DISTINCT site_id, ts FROM ({MART_ROWS})"

ROOM_SETTINGS = """
SELECT room_id, site_id, temp_sensor, hum_sensor, coalesce(is_cold_room, false) AS is_cold_room,
       coalesce(wall_offset_c, 3) AS wall_offset_c, coalesce(rh_threshold, 70) AS rh_threshold
FROM rooms
"""


def first_sensor(keyword: str) -> str:
    """Return a SQL aggregate over mart rows for the earliest sensor name containing ``keyword``."""
    return f"""first(clean_sensor_name ORDER BY ts, clean_sensor_name)
               FILTER (contains(lower(clean_sensor_name), '{keyword}'))"""
