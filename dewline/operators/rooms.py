"""Compute climate conditions for configured rooms from their assigned sensors."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions import moisture
from dewline.functions.numbers import reaches
from dewline.functions.times import BUCKET, as_utc, timestamp_literal
from dewline.operators import roles, series
from dewline.operators.mart import get_latest_measurements, filter_measured
from dewline.operators.raw import SENSOR_KEY

ROOM_KEY = ("room_id", "site_id")
SENSOR_ROLES = {"temperature": "temp_sensor", "humidity": "hum_sensor"}
DEFAULT_SETTINGS = {"is_cold_room": False, "wall_offset_c": 3.0, "rh_threshold": 70.0}
STALE_AFTER = timedelta(hours=2)
# Minimum drop in both temperature (°C) and absolute humidity (g/m³) that indicates an open window.
AIRING_DROP = 0.5


def with_defaults(rooms: DataFrame) -> DataFrame:
    """Fill null alert settings with their defaults."""
    return rooms.fillna(DEFAULT_SETTINGS)


def with_settings(df: DataFrame, rooms: DataFrame) -> DataFrame:
    """Add the alert settings of each row's room."""
    return df.join(with_defaults(rooms).select("room_id", *DEFAULT_SETTINGS), "room_id")


def wall_temp(indoor_temp: Column) -> Column:
    """Estimate a room's coldest wall temperature as the air temperature minus ``wall_offset_c``."""
    return indoor_temp - F.col("wall_offset_c")


def join_rooms_by_sensor(df: DataFrame, rooms: DataFrame, sensor_col: str) -> DataFrame:
    """Join each row to every room whose ``sensor_col`` matches its sensor, adding room settings."""
    room_sensors = with_defaults(rooms).withColumn(
        "clean_sensor_name", F.col(sensor_col)
    )
    return df.join(
        room_sensors.select("room_id", *SENSOR_KEY, *DEFAULT_SETTINGS), list(SENSOR_KEY)
    )


def compute_conditions(mart: DataFrame, rooms: DataFrame) -> DataFrame:
    """Compute each room's climate conditions for every bucket where either sensor has a value.

    The other sensor's value is forward-filled with no age limit. ``measured_hum`` holds the
    bucket's humidity value before filling.
    """
    room_series = roles.build_room_series(filter_measured(mart), rooms).withColumn(
        "measured_hum", F.col("indoor_hum")
    )
    temp = F.col("indoor_temp")
    humidity = F.col("indoor_hum")
    return series.fill_forward(
        room_series, "room_id", list(roles.CLIMATE_ROLES)
    ).withColumns(
        {
            "saturation_pressure": moisture.saturation_pressure(temp),
            "vapor_pressure": moisture.vapor_pressure(temp, humidity),
            "abs_humidity": moisture.absolute_humidity(temp, humidity),
            "dew_point": moisture.dew_point(temp, humidity),
        }
    )


def compute_conditions_as_of(
    mart: DataFrame, rooms: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute only the latest :func:`compute_conditions` row for each room, up to ``as_of``."""
    return series.latest(
        compute_conditions(get_latest_measurements(mart, as_of), rooms), ["room_id"]
    )


def is_airing(temp_drop: Column, humidity_drop: Column) -> Column:
    """Check whether temperature and humidity both dropped enough to indicate an open window."""
    return reaches(temp_drop, F.lit(AIRING_DROP)) & reaches(
        humidity_drop, F.lit(AIRING_DROP)
    )


def detect_airing_events(room_conditions: DataFrame) -> DataFrame:
    """Detect likely airing events by comparing each bucket with the immediately preceding one."""
    lag_cols = {
        "ts_before": "ts",
        "temp_before": "indoor_temp",
        "humidity_before": "abs_humidity",
    }
    return (
        series.with_lags(room_conditions, "room_id", lag_cols, 1)
        .filter(F.col("ts_before") + F.lit(BUCKET) == F.col("ts"))
        .select(
            *ROOM_KEY,
            "ts",
            (F.col("temp_before") - F.col("indoor_temp")).alias("temp_drop"),
            (F.col("humidity_before") - F.col("abs_humidity")).alias("humidity_drop"),
        )
        .filter(is_airing(F.col("temp_drop"), F.col("humidity_drop")))
    )


def check_sensor_status(
    mart: DataFrame,
    rooms: DataFrame,
    as_of: datetime,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Classify each room's two sensors as ``unset``, ``never_seen``, ``stale`` or ``live``."""
    status = (
        F.when(F.col("clean_sensor_name").isNull(), "unset")
        .when(F.col("bucket_15min").isNull(), "never_seen")
        .when(
            F.col("bucket_15min") < timestamp_literal(as_utc(as_of) - stale_after),
            "stale",
        )
        .otherwise("live")
    )
    return (
        roles.unpivot_roles(rooms, SENSOR_ROLES, "room_id")
        .join(get_latest_measurements(mart, as_of), list(SENSOR_KEY), "left")
        .select(
            *ROOM_KEY,
            "sensor_role",
            F.col("clean_sensor_name").alias("sensor_name"),
            F.col("bucket_15min").alias("last_seen"),
            F.col("avg_value").alias("last_reading"),
            status.alias("status"),
        )
    )
