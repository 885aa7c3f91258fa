"""Sensor health and data quality queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import rooms, sensor_health
from dewline.queries import AS_OF
from dewline.sources.dataset import Dataset


def sensor_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensor data gaps longer than an hour and show whether they were site-wide."""
    return sensor_health.detect_gaps(Dataset(spark, folder).mart)


def sensor_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of expected buckets with a value, per sensor and day."""
    return sensor_health.compute_daily_coverage(Dataset(spark, folder).mart)


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a temperature or humidity sensor is stuck at one value."""
    return sensor_health.detect_stuck_runs(Dataset(spark, folder).mart)


def sensor_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect isolated outliers that would distort imputed values, labels and alerts."""
    return sensor_health.detect_spikes(Dataset(spark, folder).mart)


def active_sensors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active sensor counts per day and over a trailing 30-day window."""
    return sensor_health.estimate_active_sensors(Dataset(spark, folder).mart)


def room_sensor_status(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify the sensors used for each room's alerts as unset, never seen, stale or live."""
    dataset = Dataset(spark, folder)
    return rooms.check_sensor_status(dataset.mart, dataset.rooms, as_of)
