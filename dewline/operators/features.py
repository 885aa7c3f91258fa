"""Feature engineering for the one-hour models.

Indoor series are joined with weather data, gap-filled, and enriched with absolute humidities, lags
and targets. The ``build_*_features`` functions return every joined bucket, including the latest
ones, which have no target yet and are used for inference. :func:`training_matrix` keeps only the
rows usable for training.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from dewline.functions.moisture import absolute_humidity
from dewline.functions.times import BUCKETS_PER_HOUR, to_plain
from dewline.operators import roles, series, weather
from dewline.session import materialize

# Lags and targets use row offsets, so they span more than an hour across site-wide data gaps.
LAG_ROWS = BUCKETS_PER_HOUR
HORIZON_ROWS = BUCKETS_PER_HOUR

MEASURES = (*roles.CLIMATE_ROLES, *weather.VARIABLES)
LAGS = {"indoor_temp_lag_1h": "indoor_temp", "indoor_hum_lag_1h": "indoor_hum"}
TARGETS = {"target_temp_1h": "indoor_temp", "target_hum_1h": "indoor_abs_humidity"}
REQUIRED_COLUMNS = (
    "indoor_temp",
    "outdoor_temp",
    "indoor_temp_lag_1h",
    "target_temp_1h",
)

# Input features of the one-hour models.
FEATURES = (
    "indoor_temp",
    "indoor_abs_humidity",
    "outdoor_temp",
    "outdoor_abs_humidity",
    "solar_radiation",
    "indoor_temp_lag_1h",
    "indoor_hum_lag_1h",
)


def derive_features(
    joined: DataFrame, partition_key: str, horizon_rows: int = HORIZON_ROWS
) -> DataFrame:
    """Fill gaps in each indoor and outdoor series, then add absolute humidities, lags and targets.

    ``temp_observed`` distinguishes measured indoor temperatures from imputed ones. All steps share
    one shuffle and one sort.
    """
    other_cols = [name for name in joined.columns if name not in MEASURES]
    is_observed = F.col("indoor_temp").isNotNull().alias("temp_observed")
    df = series.fill_gaps(
        joined.select(*other_cols, is_observed, *MEASURES), partition_key, MEASURES
    )
    df = df.withColumns(
        {
            "indoor_abs_humidity": absolute_humidity(df.indoor_temp, df.indoor_hum),
            "outdoor_abs_humidity": absolute_humidity(
                df.outdoor_temp, df.outdoor_humidity
            ),
        }
    )
    df = series.with_lags(df, partition_key, LAGS, LAG_ROWS)
    return series.with_leads(df, partition_key, TARGETS, horizon_rows)


def site_measures(
    mart: DataFrame,
    responses: DataFrame,
    chosen: DataFrame | None = None,
    indoor_count: Observation | None = None,
) -> DataFrame:
    """Inner join each site's primary sensor series with weather by bucket, without filling gaps.

    Sensors are detected by name unless ``chosen`` specifies them; its columns are preserved.
    ``indoor_count`` records the indoor row count as ``rows``, before the joins drop any.
    """
    chosen = materialize(
        roles.detect_climate_sensors(mart) if chosen is None else chosen
    )
    indoor = roles.build_site_series(mart, chosen, roles.CLIMATE_ROLES)
    if indoor_count is not None:
        indoor = indoor.observe(indoor_count, F.count("*").alias("rows"))
    with_sensor_names = indoor.join(chosen, "site_id")
    return weather.with_weather(
        with_sensor_names, weather.current(responses), "site_id"
    )


def build_site_features(
    mart: DataFrame,
    responses: DataFrame,
    horizon_rows: int = HORIZON_ROWS,
    chosen: DataFrame | None = None,
) -> DataFrame:
    """Build features for each site that has both a temperature and a humidity sensor."""
    return derive_features(
        site_measures(mart, responses, chosen), "site_id", horizon_rows
    )


def build_dense_site_features(mart: DataFrame, responses: DataFrame) -> DataFrame:
    """Like :func:`build_site_features`, but on a dense 15-minute grid over each site's history.

    Lags and targets are then offset by exactly one hour. The grid is derived from the weather data,
    so a bucket from a faulty sensor clock cannot extend it by years.
    """
    sensors = materialize(roles.detect_climate_sensors(mart))
    time_ranges = mart.groupBy("site_id").agg(
        F.unix_seconds(F.min("bucket_15min")).alias("first_epoch"),
        to_plain(F.max("bucket_15min")).alias("last_ts"),
    )
    sites = (
        weather.current(responses).join(time_ranges, "site_id").join(sensors, "site_id")
    )
    sliced = weather.slice_responses(
        sites.filter(weather.is_on_quarter_hours()), F.col("first_epoch")
    )
    slots = weather.decode(sliced, "temp_sensor", "hum_sensor", "last_ts")
    grid = slots.filter(F.col("ts") <= F.col("last_ts")).drop("last_ts")
    indoor = roles.build_site_series(mart, sensors, roles.CLIMATE_ROLES)
    return derive_features(grid.join(indoor, ["site_id", "ts"], "left"), "site_id")


def room_measures(mart: DataFrame, rooms: DataFrame, responses: DataFrame) -> DataFrame:
    """Join sensor and weather data for rooms with both sensors configured, without filling gaps."""
    configured = rooms.dropna(subset=list(roles.CLIMATE_ROLES.values()))
    indoor = roles.build_room_series(mart, configured)
    outdoor = weather.slice_responses_per_room(
        roles.materialize_room_spans(mart, configured), weather.current(responses)
    )
    return weather.with_weather(indoor, outdoor, "room_id")


def build_room_features(
    mart: DataFrame, rooms: DataFrame, responses: DataFrame
) -> DataFrame:
    """Build features for each room that has both sensors configured."""
    return derive_features(room_measures(mart, rooms, responses), "room_id")


def training_matrix(df: DataFrame) -> DataFrame:
    """Keep rows that have both temperatures, a lag and a target. Humidity may still be null."""
    return df.dropna(subset=list(REQUIRED_COLUMNS)).drop("temp_observed")


def site_training_matrix(
    mart: DataFrame, responses: DataFrame, chosen: DataFrame | None = None
) -> DataFrame:
    """Build the training matrix for all sites. See :func:`site_measures` for ``chosen``."""
    return training_matrix(build_site_features(mart, responses, chosen=chosen))


def filter_complete_rows(df: DataFrame, *label_cols: str) -> DataFrame:
    """Drop rows with a null or NaN in any model feature or any of ``label_cols``."""
    return df.dropna(subset=[*FEATURES, *label_cols])


def has_all_features(*label_cols: str) -> Column:
    """Return a predicate matching the rows that :func:`filter_complete_rows` keeps."""
    return reduce(
        and_, (F.isnotnull(name) & ~F.isnan(name) for name in (*FEATURES, *label_cols))
    )
