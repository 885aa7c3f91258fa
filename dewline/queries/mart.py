"""Queries that build, read and reshape the mart."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import wide
from dewline.operators.mart import MART_KEY, build_ordered_extract, rollup
from dewline.plans import mart
from dewline.queries import AS_OF
from dewline.sources.dataset import Dataset
from dewline.sources.store import Store
from dewline.sources.tables import MART

PIVOT_SENSORS = (
    "keller_temperatur",
    "keller_luftfeuchtigkeit",
    "wohnzimmer_temperatur",
    "wohnzimmer_luftfeuchtigkeit",
    "keller_batterie",
)


def mart_15min(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Build the mart of 15-minute averages from the raw table."""
    store = store or Store.scratch(spark)
    mart.rebuild(store, Dataset(spark, folder).raw)
    return store.read(MART).select(*MART_KEY, "avg_value", "reading_count")


def mart_incremental_merge(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Upsert bucket averages from the raw table into the existing mart."""
    dataset = Dataset(spark, folder)
    store = store or Store.scratch(spark)
    mart.import_history(store, dataset.mart)
    mart.upsert(store, dataset.raw)
    return store.read(MART).select(*MART_KEY, "avg_value", "origin")


def mart_late_repair(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Recompute closed buckets with late-arriving readings and return old and new averages."""
    store = store or Store.scratch(spark)
    return mart.build_and_repair(store, Dataset(spark, folder).messages)


def mart_scan(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    store: Store | None = None,
) -> DataFrame:
    """Write the mart partitioned by day and read the last 30 days, numbering rows by time."""
    store = store or Store.scratch(spark)
    mart.import_history(store, Dataset(spark, folder).mart)
    return build_ordered_extract(mart.read_recent(store, as_of))


def mart_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each sensor's values by hour and by day for long-range dashboards."""
    return rollup(Dataset(spark, folder).mart)


def sensor_pivot(
    spark: SparkSession, folder: str, sensors: Sequence[str] = PIVOT_SENSORS
) -> DataFrame:
    """Pivot the mart to wide format with one column per requested sensor."""
    return wide.pivot(Dataset(spark, folder).mart, sensors)


def sensor_pivot_all(
    spark: SparkSession, folder: str, store: Store | None = None
) -> DataFrame:
    """Export each site's pivoted data as CSV to a new folder under the store's ``exports``."""
    store = store or Store.scratch(spark)
    export_number = len(store.files.names(f"{store.root}/exports")) + 1
    return mart.export_wide(
        store, Dataset(spark, folder).mart, f"wide_frames_{export_number}"
    )
