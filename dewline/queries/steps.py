"""Queries that expose individual pipeline steps, with inputs alongside outputs.

Use them to trace an incorrect feature or forecast to the step that caused it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.functions import moisture, numbers
from dewline.functions.times import plain_from_epoch, to_plain
from dewline.models import next_step
from dewline.models.one_hour import TEMP_LABEL, Holdout
from dewline.operators import (
    features,
    forecast_log,
    mart,
    messages,
    raw,
    recent_history,
    roles,
    series,
    weather,
)
from dewline.queries import AS_OF
from dewline.queries.features import feature_matrix
from dewline.queries.forecasts import lag_one_training_set
from dewline.queries.models import forecast_metrics
from dewline.session import materialize, ensure_min_partitions
from dewline.sources.dataset import Dataset
from dewline.sources.store import Store
from dewline.sources.tables import MESSAGE_ARCHIVE
from dewline.streaming.ingest import start_archive
from dewline.streaming.runner import AVAILABLE_NOW


def _accepted_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.filter_accepted(
        messages.normalise(ensure_min_partitions(Dataset(spark, folder).messages))
    )


def _site_measures(spark: SparkSession, folder: str) -> DataFrame:
    dataset = Dataset(spark, folder)
    joined_df = features.site_measures(dataset.mart, dataset.responses)
    return joined_df.select("site_id", "ts", *features.MEASURES)


def _site_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    return features.derive_features(_site_measures(spark, folder), "site_id")


def _outdoor_air(spark: SparkSession, folder: str) -> DataFrame:
    return weather.build_series(Dataset(spark, folder).responses).drop(
        "solar_radiation"
    )


def sensor_event_stream(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Consume the topic and archive its messages unchanged."""
    store = store or Store.scratch(spark)
    events_df = Dataset(spark, folder).stream("raw_sensor_events")
    start_archive(store, events_df, AVAILABLE_NOW).awaitTermination()
    return store.read(MESSAGE_ARCHIVE)


def event_time_default(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accepted message's event time, flagged as explicit or defaulted to arrival."""
    accepted_df = _accepted_messages(spark, folder)
    return accepted_df.select("message_id", "received_at", "time_stated", "event_time")


def sensor_id_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each accepted message's sensor ID, using the source sensor for bridged messages."""
    return _accepted_messages(spark, folder).select(
        "message_id", "site_id", "sensor_id"
    )


def metric_unwrap(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the innermost metrics of each accepted message as a canonical string."""
    return _accepted_messages(spark, folder).select("message_id", "payload", "metric")


def metric_value_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Add the numeric reading parsed from each raw row's metric, or null if there is none."""
    return raw.with_reading(ensure_min_partitions(Dataset(spark, folder).raw))


def clean_sensor_name(spark: SparkSession, folder: str) -> DataFrame:
    """Map each site's distinct raw sensor IDs to their cleaned names."""
    return raw.with_clean_name(
        Dataset(spark, folder).raw.select("site_id", "sensor_id").distinct()
    )


def lookback_filter(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Filter the mart to the scheduled forecast's lookback window."""
    return mart.decimals_to_double(
        mart.filter_recent(Dataset(spark, folder).mart, as_of)
    )


def decimals_to_double(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the mart's decimal columns to double."""
    return mart.decimals_to_double(Dataset(spark, folder).mart)


def strip_time_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's buckets with their timezone-naive UTC timestamps."""
    return mart.site_buckets(Dataset(spark, folder).mart).withColumn(
        "ts", to_plain("bucket_15min")
    )


def time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full mart with each site's rows numbered in time order."""
    return mart.build_ordered_extract(Dataset(spark, folder).mart)


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each weather response's epoch range to timezone-naive UTC timestamps."""
    return Dataset(spark, folder).responses.select(
        "response_id",
        plain_from_epoch("start_epoch").alias("range_start"),
        plain_from_epoch("end_epoch").alias("range_end"),
    )


def time_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15-minute time grid of each site's current weather series."""
    return weather.build_series(Dataset(spark, folder).responses).select(
        "site_id", "ts"
    )


def weather_arrays_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explode every well-formed response, not just each site's latest, into one row per slot."""
    return weather.decode(
        weather.filter_well_formed(Dataset(spark, folder).responses), "response_id"
    )


def saturation_vapor_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the outdoor saturation vapor pressure."""
    air_df = _outdoor_air(spark, folder)
    return air_df.withColumn(
        "saturation_pressure", moisture.saturation_pressure(air_df.outdoor_temp)
    )


def vapor_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the outdoor vapor pressure."""
    air_df = _outdoor_air(spark, folder)
    pressure = moisture.vapor_pressure(air_df.outdoor_temp, air_df.outdoor_humidity)
    return air_df.withColumn("vapor_pressure", pressure)


def absolute_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the outdoor absolute humidity in grams per cubic metre."""
    air_df = _outdoor_air(spark, folder)
    abs_humidity = moisture.absolute_humidity(
        air_df.outdoor_temp, air_df.outdoor_humidity
    )
    return air_df.withColumn("abs_humidity", abs_humidity)


def dew_point(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the outdoor dew point."""
    air_df = _outdoor_air(spark, folder)
    return air_df.withColumn(
        "dew_point", moisture.dew_point(air_df.outdoor_temp, air_df.outdoor_humidity)
    )


def indoor_weather_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each site's primary sensor readings with the weather, without filling nulls."""
    return _site_measures(spark, folder)


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill nulls in the joined series."""
    return series.fill_forward(
        _site_measures(spark, folder), "site_id", features.MEASURES
    )


def backward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Backward-fill nulls in the joined series."""
    return series.fill_backward(
        _site_measures(spark, folder), "site_id", features.MEASURES
    )


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return indoor temperature and humidity with their four-row lag features."""
    lags = features.LAGS
    return _site_feature_rows(spark, folder).select(
        "site_id", "ts", *lags.values(), *lags
    )


def lead_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return indoor temperature and absolute humidity with their four-row lead targets."""
    targets = features.TARGETS
    return _site_feature_rows(spark, folder).select(
        "site_id", "ts", *targets.values(), *targets
    )


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four required training columns for rows where all are non-null."""
    return feature_matrix(spark, folder).select(
        "site_id", "ts", *features.REQUIRED_COLUMNS
    )


def feature_label_select(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-hour model's exact input: seven features and a label, without nulls."""
    complete_df = features.filter_complete_rows(feature_matrix(spark, folder))
    return complete_df.select("site_id", "ts", *features.FEATURES, TEMP_LABEL)


def train_temp_1h(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the one-hour model and return its learning curve (training error after each tree)."""
    holdout = Holdout.of(feature_matrix(spark, folder))
    return holdout.fit().learning_curve(holdout.train)


def forecast_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's holdout mean absolute error for the persistence baseline."""
    return forecast_metrics(spark, folder).drop("r2")


def forecast_r2(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's holdout R-squared for the persistence baseline."""
    return forecast_metrics(spark, folder).drop("mae")


def forecast_target_detect(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the scheduled forecast's target sensor for each site that has one."""
    return roles.forecast_targets(lookback_filter(spark, folder, as_of))


def latest_timestamp(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each site's bucket count and latest timestamp in the lookback window."""
    return recent_history.get_timeline_extents(lookback_filter(spark, folder, as_of))


def target_timestamp(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the target bucket of each site's next scheduled forecast."""
    latest_df = latest_timestamp(spark, folder, as_of).select("site_id", "latest_ts")
    return latest_df.withColumn(
        "target_timestamp", forecast_log.next_bucket(latest_df.latest_ts)
    )


def lag_one_step(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each forecast target with its one-step lag, including rows with nulls."""
    return recent_history.build_lagged_targets(
        lookback_filter(spark, folder, as_of)
    ).drop("is_latest")


def drop_any_null_rows(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Drop lagged forecast target rows that contain any null."""
    return lag_one_step(spark, folder, as_of).dropna()


def latest_row(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return each site's latest complete row, which the scheduled forecast scores."""
    return series.latest(drop_any_null_rows(spark, folder, as_of), ["site_id"])


def train_lag_one(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit the next-step model and return its learning curve (training error after each tree)."""
    training_df = materialize(lag_one_training_set(spark, folder, as_of))
    return next_step.fit(training_df).learning_curve(training_df)


def predict_next(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the next-step model's unrounded prediction for each site."""
    training_df = materialize(lag_one_training_set(spark, folder, as_of))
    scored_df = next_step.score_latest(next_step.fit(training_df), training_df)
    return scored_df.select(
        "site_id", "ts", "room_sensor", "input_temp", "predicted_temp"
    )


def round_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Add each mart value rounded to two decimal places, as the forecast log would store it."""
    measured_df = mart.filter_measured(Dataset(spark, folder).mart)
    return measured_df.withColumn(
        "rounded_value", numbers.round_prediction(measured_df.avg_value)
    )
