"""Room discovery from sensor names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.names import (
    HUMIDITY_KEYWORD,
    TEMPERATURE_KEYWORD,
    sensor_name_contains,
)
from dewline.operators.raw import SENSOR_KEY


def discover_rooms(mart: DataFrame) -> DataFrame:
    """Infer each site's rooms, with the first temperature and humidity sensors to report in each.

    The room name is the prefix before the last sensor name segment containing the role keyword, so
    ``Gaeste_WC_Luftfeuchtigkeit_2`` maps to ``gaeste_wc``. A name containing both keywords is
    treated as a temperature sensor.
    """

    def extract_prefix(keyword: str) -> Column:
        return F.regexp_extract(
            F.lower("clean_sensor_name"), rf"(?s)^(?:(.*)_)?[^_]*{keyword}", 1
        )

    def get_earliest_sensor(has_role: Column) -> Column:
        candidate = F.when(has_role, F.struct("first_bucket", "clean_sensor_name"))
        return F.min(candidate)["clean_sensor_name"]

    is_temperature = sensor_name_contains(TEMPERATURE_KEYWORD)
    room_name = F.when(is_temperature, extract_prefix(TEMPERATURE_KEYWORD)).otherwise(
        extract_prefix(HUMIDITY_KEYWORD)
    )
    return (
        mart.filter(is_temperature | sensor_name_contains(HUMIDITY_KEYWORD))
        .groupBy(*SENSOR_KEY)
        .agg(F.min("bucket_15min").alias("first_bucket"))
        .groupBy("site_id", room_name.alias("room_name"))
        .agg(
            get_earliest_sensor(is_temperature).alias("temp_sensor"),
            get_earliest_sensor(~is_temperature).alias("hum_sensor"),
        )
    )


def compare_with_settings(discovered: DataFrame, rooms: DataFrame) -> DataFrame:
    """Add a ``status`` and the lowest matching configured ``room_id`` to each discovered room.

    The status is ``incomplete`` if either sensor is missing, ``configured`` if a configured room
    matches both sensors, ``differs`` if one matches a single sensor in its role, or else ``new``.
    """
    join_keys = {
        "by_both": ["temp_sensor", "hum_sensor"],
        "by_temp": ["temp_sensor"],
        "by_hum": ["hum_sensor"],
    }
    joined = discovered
    for match_col, sensor_cols in join_keys.items():
        room_lookup = rooms.groupBy("site_id", *sensor_cols).agg(
            F.min("room_id").alias(match_col)
        )
        joined = joined.join(room_lookup, ["site_id", *sensor_cols], "left")

    is_complete = F.col("temp_sensor").isNotNull() & F.col("hum_sensor").isNotNull()
    partial_match_id = F.least("by_temp", "by_hum")
    status = (
        F.when(~is_complete, "incomplete")
        .when(F.col("by_both").isNotNull(), "configured")
        .when(partial_match_id.isNotNull(), "differs")
        .otherwise("new")
    )
    room_id = F.when(is_complete, F.coalesce("by_both", partial_match_id))
    return joined.select(
        *discovered.columns, status.alias("status"), room_id.alias("room_id")
    )
