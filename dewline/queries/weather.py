"""Queries that fetch, validate and analyse weather data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import weather_history
from dewline.operators.weather import build_series
from dewline.plans import weather
from dewline.queries import AS_OF
from dewline.session import new_scratch_dir
from dewline.sources.dataset import Dataset
from dewline.sources.store import Store
from dewline.sources.weather_files import write_archive
from dewline.sources.weather_service import SavedReplies


def weather_source(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Fetch each location's weather with retries, replaying saved responses offline."""
    dataset = Dataset(spark, folder)
    store = store or Store.scratch(spark)
    return weather.fetch_all(store, dataset.locations, SavedReplies(dataset.responses))


def weather_series(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each site's latest well-formed response into one row per 15-minute slot."""
    return build_series(Dataset(spark, folder).responses)


def weather_refresh(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Check the freshness of each location's cached weather and queue any requests due."""
    dataset = Dataset(spark, folder)
    store = store or Store.scratch(spark)
    return weather.plan_refresh(store, dataset.locations, dataset.responses, as_of)


def weather_response_import(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Import saved responses into a store via a JSON archive, quarantining invalid ones."""
    store = store or Store.scratch(spark)
    archive_dir = new_scratch_dir(spark)
    write_archive(Dataset(spark, folder).responses, archive_dir)
    return weather.import_archive(store, archive_dir)


def weather_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Join each indoor bucket to its point-in-time weather forecast for one hour ahead."""
    dataset = Dataset(spark, folder)
    return weather_history.join_point_in_time_weather(dataset.mart, dataset.responses)


def weather_forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weather forecast errors by variable and lead time."""
    return weather_history.compute_forecast_errors(Dataset(spark, folder).responses)
