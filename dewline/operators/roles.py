"""Assign sensors to roles and pivot their values into one column per role.

For a site, each role is assigned to the earliest-reporting sensor whose name contains the role's
keyword, with ties broken by ascending name. Rooms configure their sensors explicitly.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.names import (
    FORECAST_TARGET_KEYWORD,
    HUMIDITY_KEYWORD,
    TEMPERATURE_KEYWORD,
    sensor_name_contains,
)
from dewline.functions.times import BUCKET_SECONDS
from dewline.operators.mart import MART_KEY, is_recent, with_naive_timestamp
from dewline.operators.raw import SENSOR_KEY
from dewline.session import materialize

# Maps each output value column to the column that holds its sensor's name.
CLIMATE_ROLES = {"indoor_temp": "temp_sensor", "indoor_hum": "hum_sensor"}
# Buckets per chunk. Larger chunks mean fewer groups, but more aggregates to update per row.
STRETCH_BUCKETS = 8

_BUCKET_MICROS = BUCKET_SECONDS * 1_000_000


def _first_matching_sensor(keyword: str, first_bucket_col: str) -> Column:
    """Aggregate a site's sensors to the earliest-reporting sensor name containing ``keyword``."""
    is_candidate = sensor_name_contains(keyword) & F.col(first_bucket_col).isNotNull()
    sort_key = F.when(is_candidate, F.struct(first_bucket_col, "clean_sensor_name"))
    return F.min_by("clean_sensor_name", sort_key)


def detect_role_sensors(mart: DataFrame, **role_keywords: str) -> DataFrame:
    """Return each site's sensor for each role in ``role_keywords``, or null if no name matches."""
    sensors = mart.groupBy(*SENSOR_KEY).agg(F.min("bucket_15min").alias("first_bucket"))
    agg_exprs = [
        _first_matching_sensor(keyword, "first_bucket").alias(role)
        for role, keyword in role_keywords.items()
    ]
    return sensors.groupBy("site_id").agg(*agg_exprs)


def detect_climate_sensors(mart: DataFrame) -> DataFrame:
    """Return ``temp_sensor`` and ``hum_sensor`` for sites with both. Their rooms may differ."""
    return detect_role_sensors(
        mart, temp_sensor=TEMPERATURE_KEYWORD, hum_sensor=HUMIDITY_KEYWORD
    ).dropna()


def forecast_targets(recent_mart: DataFrame) -> DataFrame:
    """Return ``room_sensor``, the scheduled forecast's target, for each site that has one."""
    return detect_role_sensors(
        recent_mart, room_sensor=FORECAST_TARGET_KEYWORD
    ).dropna()


def detect_all_roles(mart: DataFrame, as_of: datetime) -> DataFrame:
    """Detect all three roles for every site in a single mart scan. Unmatched roles are null."""
    sensors = mart.groupBy(*SENSOR_KEY).agg(
        F.min("bucket_15min").alias("first_bucket"),
        F.min(F.when(is_recent(as_of), F.col("bucket_15min"))).alias(
            "first_recent_bucket"
        ),
    )
    return sensors.groupBy("site_id").agg(
        _first_matching_sensor(TEMPERATURE_KEYWORD, "first_bucket").alias(
            "temp_sensor"
        ),
        _first_matching_sensor(HUMIDITY_KEYWORD, "first_bucket").alias("hum_sensor"),
        _first_matching_sensor(FORECAST_TARGET_KEYWORD, "first_recent_bucket").alias(
            "forecast_target"
        ),
    )


def unpivot_roles(
    df: DataFrame, roles: Mapping[str, str], *keep_cols: str
) -> DataFrame:
    """Unpivot each site or room to one row per role, with ``sensor_role`` and ``clean_sensor_name``.

    Joining readings to the result on site and sensor name, rather than on site alone, avoids skew
    from large sites.
    """
    role_structs = [
        F.struct(
            F.lit(role).alias("sensor_role"),
            F.col(sensor_col).alias("clean_sensor_name"),
        )
        for role, sensor_col in roles.items()
    ]
    return df.select("site_id", *keep_cols, F.inline(F.array(*role_structs)))


def _map_values_to_roles(
    mart: DataFrame, role_assignments: DataFrame, roles: Mapping[str, str], how: str
) -> DataFrame:
    """Add one column per role, holding the row's value for its own role and null for the others."""
    values = mart.select(*MART_KEY, F.col("avg_value").cast("double"))
    role_exprs = {
        role: F.when(F.col("sensor_role") == role, F.col("avg_value")) for role in roles
    }
    return values.join(role_assignments, list(SENSOR_KEY), how).withColumns(role_exprs)


def build_site_series(
    mart: DataFrame, role_sensors: DataFrame, roles: Mapping[str, str]
) -> DataFrame:
    """Pivot the values of each site's ``role_sensors`` to one row per bucket of its timeline.

    Buckets in which only other sensors reported are kept, because lags and targets use row
    offsets. Sites without assigned sensors are also kept, until the caller joins ``role_sensors``
    to get the sensor names.

    Adjacent buckets are grouped and shuffled as one chunk, with a bitmask of the buckets present.
    Chunks are exploded back into rows only after the repartition by site that downstream windows
    require.
    """
    micros = F.unix_micros("bucket_15min")
    slot = F.col("slot")
    slots = list(range(STRETCH_BUCKETS))
    offset = slot.cast("bigint") * _BUCKET_MICROS
    index_in_chunk = (
        F.pmod(micros, F.lit(STRETCH_BUCKETS * _BUCKET_MICROS)) / _BUCKET_MICROS
    )
    presence_mask = F.bit_or(F.call_function("shiftleft", F.lit(1), slot)).alias(
        "present"
    )

    def collect_slot_values(role: str) -> Column:
        return F.array([F.max(F.when(slot == n, F.col(role))) for n in slots]).alias(
            role
        )

    chunks = (
        _map_values_to_roles(mart, unpivot_roles(role_sensors, roles), roles, "left")
        # Rows with a null timestamp are grouped into one bucket per site.
        .withColumn("slot", F.coalesce(index_in_chunk.cast("int"), F.lit(0)))
        .groupBy("site_id", (micros - offset).alias("start"))
        .agg(presence_mask, *map(collect_slot_values, roles))
    )
    bucket = F.timestamp_micros(F.col("start") + offset).alias("bucket_15min")
    return with_naive_timestamp(
        chunks.repartition("site_id")
        .withColumn("slot", F.explode(F.lit(slots)))
        .filter(F.getbit("present", slot) == 1)
        .select("site_id", bucket, *(F.get(role, slot).alias(role) for role in roles))
    )


def build_room_series(mart: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return ``indoor_temp`` and ``indoor_hum`` per room and bucket where either sensor has a row."""
    role_assignments = unpivot_roles(rooms, CLIMATE_ROLES, "room_id")
    # Repartition by room so that this aggregation and downstream windows share one shuffle.
    return with_naive_timestamp(
        _map_values_to_roles(mart, role_assignments, CLIMATE_ROLES, "inner")
        .repartition("room_id")
        .groupBy("room_id", "site_id", "bucket_15min")
        .agg(*(F.max(role).alias(role) for role in CLIMATE_ROLES))
    )


def materialize_room_spans(mart: DataFrame, rooms: DataFrame) -> DataFrame:
    """Materialize ``first_epoch`` and ``last_epoch`` for each room with data in the mart."""
    epoch = F.unix_seconds("bucket_15min")
    sensor_spans = mart.groupBy(*SENSOR_KEY).agg(
        F.min(epoch).alias("first"), F.max(epoch).alias("last")
    )
    return materialize(
        sensor_spans.join(
            unpivot_roles(rooms, CLIMATE_ROLES, "room_id"), list(SENSOR_KEY)
        )
        .groupBy("room_id", "site_id")
        .agg(F.min("first").alias("first_epoch"), F.max("last").alias("last_epoch"))
    )
