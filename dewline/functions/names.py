"""Sensor name normalization and keyword-based detection of sensor types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that identify the sensor type. Sensor names are mostly German.
TEMPERATURE_KEYWORD = "temperatur"
HUMIDITY_KEYWORD = "feuchtigkeit"
FORECAST_TARGET_KEYWORD = "temp"


def clean_name(sensor_id: Column) -> Column:
    """Normalize a sensor id, e.g. ``Sensor.Bad / Temperatur`` becomes ``bad_temperatur``."""
    unprefixed = F.regexp_replace(F.lower(F.trim(sensor_id)), r"^sensor\.", "")
    return F.regexp_replace(unprefixed, r"[^\p{L}\p{N}]+", "_")


def sensor_name_contains(keyword: str) -> Column:
    """Check whether ``clean_sensor_name`` contains ``keyword``, ignoring case."""
    return F.lower("clean_sensor_name").contains(keyword.lower())
