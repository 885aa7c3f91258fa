"""Jobs that build and update the training matrix."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.times import as_utc
from dewline.operators import feature_updates, features, roles
from dewline.session import materialize
from dewline.sources.store import Store
from dewline.sources.tables import FEATURES, MART, RAW
from dewline.streaming.ingest import start_ingest
from dewline.streaming.mart import start_mart_refresh
from dewline.streaming.runner import AVAILABLE_NOW


def catch_up(store: Store, topic: DataFrame) -> None:
    """Ingest the topic's pending messages, then merge all unprocessed raw rows into the mart."""
    start_ingest(store, topic, AVAILABLE_NOW).awaitTermination()
    start_mart_refresh(store, store.stream(RAW), AVAILABLE_NOW).awaitTermination()


def run_from_topic(store: Store, topic: DataFrame, responses: DataFrame) -> DataFrame:
    """Run every stage from the topic to the training matrix, resuming each where it stopped."""
    catch_up(store, topic)
    # Detection uses only sensor names and first buckets, so row versions need not be merged first.
    climate_sensors = roles.detect_climate_sensors(store.read_versions(MART))
    return features.site_training_matrix(store.read(MART), responses, climate_sensors)


def store_initial_matrix(
    store: Store, mart: DataFrame, responses: DataFrame
) -> DataFrame:
    """Write the training matrix if it does not exist, and return each sensor's first bucket."""
    first_buckets = materialize(feature_updates.first_buckets(mart))
    matrix = features.site_training_matrix(
        mart, responses, roles.detect_climate_sensors(first_buckets)
    )
    store.create(
        FEATURES, matrix.withColumn("added_since", F.lit(None).cast("timestamp"))
    )
    return first_buckets


def update(
    store: Store,
    mart: DataFrame,
    responses: DataFrame,
    since: datetime,
    known_sensors: DataFrame | None = None,
) -> None:
    """Incrementally update the stored matrix with the mart's buckets from ``since`` onward.

    Only new or changed rows are upserted, so most daily partitions are untouched and reruns are
    idempotent. Pass the sensors' first buckets before ``since`` as ``known_sensors`` to avoid a
    scan of the mart's history.
    """
    store.finish_merge(FEATURES)
    recent_rows = store.read_since(FEATURES, as_utc(since) - feature_updates.OVERLAP)
    affected_rows = feature_updates.affected_rows(
        recent_rows, mart, responses, since, known_sensors
    )
    recomputed_rows = materialize(affected_rows)
    stored_rows = store.read_partitions_of(FEATURES, recomputed_rows)
    changes = materialize(
        feature_updates.differences(recomputed_rows, stored_rows, since)
    )
    replaced_keys = materialize(
        changes.filter("replaces").select(*feature_updates.MATRIX_KEY)
    )
    store.upsert(
        FEATURES, changes.drop("replaces"), feature_updates.MATRIX_KEY, replaced_keys
    )
