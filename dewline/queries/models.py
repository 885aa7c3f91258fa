"""Queries that train, evaluate and apply models."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.times import DAY
from dewline.models import clusters, drift, inertia, one_hour, selection
from dewline.models.one_hour import HUMIDITY_LABEL, TEMP_LABEL, Holdout
from dewline.operators import evaluation, features, roles
from dewline.plans import alerts, training
from dewline.queries import AS_OF
from dewline.queries.features import feature_matrix
from dewline.session import materialize
from dewline.sources.dataset import Dataset
from dewline.sources.store import Store
from dewline.sources.weather_service import SavedReplies

BACKTEST_ORIGINS = tuple(AS_OF - days * DAY for days in (3, 2, 1))


def train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Train the one-hour temperature model and report its holdout error per site."""
    dataset = Dataset(spark, folder)
    return training.train_and_evaluate(dataset.mart, dataset.responses)


def fetch_and_train_job(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Fetch weather data, train the one-hour model, and report row counts and errors per site."""
    dataset = Dataset(spark, folder)
    store = store or Store.scratch(spark)
    return training.fetch_and_train(
        store, dataset.mart, dataset.locations, SavedReplies(dataset.responses)
    )


def score_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-hour temperature model's prediction for every holdout row."""
    holdout = Holdout.of(feature_matrix(spark, folder))
    predictions_df = holdout.score(holdout.fit())
    return predictions_df.select(
        "site_id", "ts", "indoor_temp", TEMP_LABEL, "predicted_temp"
    )


def humidity_forecast_1h(spark: SparkSession, folder: str) -> DataFrame:
    """Train a one-hour absolute humidity model and score the holdout set."""
    holdout = Holdout.of(feature_matrix(spark, folder), HUMIDITY_LABEL)
    return holdout.score(holdout.fit()).select(
        "site_id", "ts", "indoor_abs_humidity", HUMIDITY_LABEL, "predicted_abs_humidity"
    )


def saved_model_forecast(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Train and save the one-hour model, then reload it to forecast each site's next hour."""
    dataset = Dataset(spark, folder)
    store = store or Store.scratch(spark)
    climate_sensors_df = materialize(roles.detect_climate_sensors(dataset.mart))
    training.train_and_save(
        store, dataset.mart, dataset.responses, as_of, chosen=climate_sensors_df
    )
    return training.forecast_with_saved_model(
        store, dataset.mart, dataset.responses, climate_sensors_df
    )


def ventilation_alert_job(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Generate alerts and ventilation advice from a one-hour forecast for each room."""
    dataset = Dataset(spark, folder)
    store = store or Store.scratch(spark)
    return alerts.run(store, dataset.mart, dataset.rooms, dataset.responses)


def unventilated_drift_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each room's climate drift over the next hour, assuming no ventilation."""
    dataset = Dataset(spark, folder)
    features_df = features.build_room_features(
        dataset.mart, dataset.rooms, dataset.responses
    )
    return drift.unventilated_forecast(features_df, dataset.rooms)


def rolling_backtest(
    spark: SparkSession, folder: str, origins: Sequence[datetime] = BACKTEST_ORIGINS
) -> DataFrame:
    """Backtest the one-hour model with daily retraining and report the error per day."""
    return selection.backtest(feature_matrix(spark, folder), origins)


def hyperparameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Compare learning rates and tree counts using only the training set."""
    return selection.search(
        Holdout.of_split(one_hour.split(feature_matrix(spark, folder))).train
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute feature importances for the one-hour model."""
    holdout = Holdout.of(feature_matrix(spark, folder))
    return selection.importance(holdout, holdout.fit())


def per_site_models(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Fit and evaluate a separate one-hour model for every site."""
    features_df = materialize(feature_matrix(spark, folder))
    return training.score_own_models(store or Store.scratch(spark), features_df)


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute holdout MAE and R-squared of the persistence baseline, for model comparison."""
    test_df = evaluation.held_out(feature_matrix(spark, folder))
    return evaluation.site_scores(test_df, F.col(TEMP_LABEL), F.col("indoor_temp"))


def forecast_error_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 90% persistence forecast error bands by hour of day and check holdout coverage."""
    errors_df = evaluation.hourly_errors(
        feature_matrix(spark, folder), F.col("indoor_temp")
    )
    return evaluation.error_bands(materialize(errors_df))


def smoothing_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast room temperatures by exponential smoothing, a cheap baseline for tree models."""
    dataset = Dataset(spark, folder)
    return inertia.exponential_smoothing(dataset.mart, dataset.rooms)


def thermal_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Find the lag that maximizes each room's indoor-outdoor temperature correlation."""
    dataset = Dataset(spark, folder)
    return inertia.thermal_lag(dataset.mart, dataset.rooms, dataset.responses)


def thermal_response_fit(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Fit a robust model of each site's thermal response to outdoor air and solar radiation."""
    features_df = materialize(feature_matrix(spark, folder))
    return training.fit_thermal_responses(store or Store.scratch(spark), features_df)


def room_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster rooms by their daily humidity profile."""
    dataset = Dataset(spark, folder)
    return clusters.cluster_profiles(
        clusters.humidity_profiles(dataset.mart, dataset.rooms)
    )
