"""Ingestion queries over topic messages and the raw table."""

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import messages, payload_fields, raw
from dewline.plans import ingest
from dewline.session import ensure_min_partitions
from dewline.sources.dataset import Dataset
from dewline.sources.store import Store


def ingest_rejects(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Quarantine invalid messages with their rejection reasons."""
    store = store or Store.scratch(spark)
    return ingest.quarantine(store, Dataset(spark, folder).messages)


def sensor_data_sink(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Append the message backlog to the raw table and reconcile row counts per site and day."""
    dataset = Dataset(spark, folder)
    store = store or Store.scratch(spark)
    ingest.import_raw(store, dataset.raw)
    return ingest.load_backlog(store, dataset.messages)


def sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract typed numeric readings from the raw table, with normalized sensor names."""
    return raw.readings(ensure_min_partitions(Dataset(spark, folder).raw))


def sensor_data_dedup(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Deduplicate the raw table and flag conflicting rows."""
    store = store or Store.scratch(spark)
    return ingest.compact(store, Dataset(spark, folder).raw)


def sensor_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List each sensor with counts of its raw ID variants and usable rows."""
    return raw.build_sensor_catalog(ensure_min_partitions(Dataset(spark, folder).raw))


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile payload fields and their types to detect schema drift."""
    return payload_fields.profile(
        ensure_min_partitions(Dataset(spark, folder).messages)
    )


def ingest_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly ingestion delay quantiles to show how long buckets receive late data."""
    return messages.compute_delay_quantiles(
        ensure_min_partitions(Dataset(spark, folder).messages)
    )
