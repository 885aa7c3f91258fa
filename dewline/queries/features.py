"""Queries that build and analyze the training matrix."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.schedule import TWICE_DAILY
from dewline.functions.times import timestamp_literal
from dewline.operators import feature_checks, features, roles, sensor_health
from dewline.plans import features as feature_jobs
from dewline.plans import ingest, mart
from dewline.queries import AS_OF
from dewline.session import run_concurrently
from dewline.sources.dataset import Dataset
from dewline.sources.store import Store
from dewline.sources.tables import FEATURES

PREVIOUS_RUN = AS_OF - timedelta(hours=TWICE_DAILY.every_hours)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build each site's imputed indoor and outdoor features, with lags and one-hour targets."""
    dataset = Dataset(spark, folder)
    return features.site_training_matrix(dataset.mart, dataset.responses)


def feature_matrix_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training matrix on a dense time grid, with exact one-hour lags and targets."""
    dataset = Dataset(spark, folder)
    return features.training_matrix(
        features.build_dense_site_features(dataset.mart, dataset.responses)
    )


def feature_matrix_despiked(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training matrix with spikes masked and imputed, to keep them out of the labels."""
    dataset = Dataset(spark, folder)
    return features.site_training_matrix(
        sensor_health.mask_spikes(dataset.mart), dataset.responses
    )


def room_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build each configured room's training matrix from its temperature and humidity sensors."""
    dataset = Dataset(spark, folder)
    return features.training_matrix(
        features.build_room_features(dataset.mart, dataset.rooms, dataset.responses)
    )


def feature_matrix_incremental(
    spark: SparkSession,
    folder: str,
    since: datetime = PREVIOUS_RUN,
    store: Store | None = None,
) -> DataFrame:
    """Store the matrix as of the previous run, then update it with buckets from ``since`` on."""
    dataset = Dataset(spark, folder)
    store = store or Store.scratch(spark)
    previous_mart = dataset.mart.filter(
        F.col("bucket_15min") < timestamp_literal(since)
    )
    known_sensors = feature_jobs.store_initial_matrix(
        store, previous_mart, dataset.responses
    )
    feature_jobs.update(store, dataset.mart, dataset.responses, since, known_sensors)
    is_new = F.col("added_since").eqNullSafe(timestamp_literal(since))
    return store.read(FEATURES).withColumn("is_new", is_new).drop("added_since")


def events_to_features(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Process pending messages through the raw table and the mart into the training matrix."""
    dataset = Dataset(spark, folder)
    store = store or Store.scratch(spark)
    run_concurrently(
        spark,
        partial(ingest.import_raw, store, dataset.raw),
        partial(mart.import_history, store, dataset.mart),
    )
    return feature_jobs.run_from_topic(
        store, dataset.stream("raw_sensor_events"), dataset.responses
    )


def sensor_role_detect(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect each site's primary temperature and humidity sensors and its forecast target."""
    return roles.detect_all_roles(Dataset(spark, folder).mart, as_of)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each site's rows after every feature pipeline stage to show where rows are dropped."""
    dataset = Dataset(spark, folder)
    return feature_checks.stage_counts(
        dataset.mart, dataset.responses, feature_matrix(spark, folder)
    )


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each site's feature rows by time into 80% for training and 20% for testing."""
    return feature_checks.split_report(feature_matrix(spark, folder))


def feature_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often gaps extend a site's one-hour horizon or result in an imputed label."""
    dataset = Dataset(spark, folder)
    return feature_checks.audit_gaps(
        features.build_site_features(dataset.mart, dataset.responses)
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature drift between each site's training and test periods."""
    return feature_checks.drift(feature_matrix(spark, folder))
