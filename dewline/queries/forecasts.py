"""Queries for the scheduled forecast's inputs, runs and log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.models import next_step
from dewline.operators import forecast_log, recent_history
from dewline.operators.mart import filter_recent
from dewline.plans import scheduled
from dewline.queries import AS_OF
from dewline.session import materialize
from dewline.sources.dataset import Dataset
from dewline.sources.store import Store
from dewline.sources.tables import FORECAST_LOG


def prepare_recent_history(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last 30 days of readings for every sensor at each site, aligned and imputed."""
    return scheduled.prepare_history(Dataset(spark, folder).mart, as_of)


def input_guards(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check whether the scheduled forecast can run for each site, and report the reason if not."""
    dataset = Dataset(spark, folder)
    recent_mart = filter_recent(dataset.mart, as_of)
    return recent_history.check_all_sites_readiness(
        dataset.locations, dataset.mart, recent_mart
    )


def lag_one_training_set(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the scheduled model's training set, pairing each temperature with its lag-1 value."""
    return recent_history.build_training_set(
        filter_recent(Dataset(spark, folder).mart, as_of)
    )


def forecast_job(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Run the scheduled forecast and append it to the forecast log."""
    dataset = Dataset(spark, folder)
    store = store or Store.scratch(spark)
    scheduled.import_log(store, dataset.forecast_log)
    return scheduled.run(store, dataset.mart, as_of)


def recursive_forecast_1h(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast one hour ahead by applying the next-step model recursively to its own output."""
    training_set = materialize(lag_one_training_set(spark, folder, as_of))
    return next_step.roll_forward(next_step.fit(training_set), training_set)


def forecast_record(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build each site's log record for a persistence forecast (no change in temperature)."""
    latest_rows = lag_one_training_set(spark, folder, as_of).filter("is_latest")
    return forecast_log.records(latest_rows, F.col("target_temp"), as_of)


def forecast_sink(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Append a run of persistence forecasts to the log and return the full log."""
    store = store or Store.scratch(spark)
    scheduled.import_log(store, Dataset(spark, folder).forecast_log)
    scheduled.append_run(store, forecast_record(spark, folder, as_of), as_of)
    return store.read(FORECAST_LOG)


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Join every logged forecast to the actual measured temperature."""
    dataset = Dataset(spark, folder)
    return forecast_log.with_actuals(dataset.forecast_log, dataset.mart)


def forecast_accuracy_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's daily and trailing-week forecast error to detect model degradation."""
    return forecast_log.accuracy_trend(forecast_vs_actual(spark, folder))


def forecast_log_dedup(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Deduplicate the log to one forecast per site and scheduled run."""
    store = store or Store.scratch(spark)
    return scheduled.reduce_log(store, Dataset(spark, folder).forecast_log)


def forecast_missed_runs(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find ranges of consecutive scheduled runs with no logged forecast for a site."""
    return forecast_log.missed_runs(Dataset(spark, folder).forecast_log, as_of)
