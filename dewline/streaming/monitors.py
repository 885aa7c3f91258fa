"""Topic monitoring: message volume, data quality and gateway online sessions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dewline.operators import messages
from dewline.session import ensure_min_partitions
from dewline.sources.store import Store
from dewline.sources.tables import INGEST_COUNTS, SITE_SESSIONS
from dewline.streaming.runner import (
    EVERY_MINUTE,
    TriggerInterval,
    start_incremental_merge,
)


def start_ingest_monitor(
    store: Store, topic: DataFrame, trigger_interval: TriggerInterval = EVERY_MINUTE
) -> StreamingQuery:
    """Count messages, bytes, rejects, missing timestamps and late arrivals per site and hour."""

    def compute_counts(batch_df: DataFrame) -> DataFrame:
        return messages.compute_hourly_counts(ensure_min_partitions(batch_df))

    return start_incremental_merge(
        store, INGEST_COUNTS, topic, compute_counts, trigger_interval
    )


def start_site_sessions(
    store: Store, topic: DataFrame, trigger_interval: TriggerInterval = EVERY_MINUTE
) -> StreamingQuery:
    """Track each site's online sessions. An out-of-order message can merge two sessions."""
    arrivals = topic.select("site_id", "received_at")
    return start_incremental_merge(
        store, SITE_SESSIONS, arrivals, messages.activity_spans, trigger_interval
    )


def site_sessions(store: Store) -> DataFrame:
    """Read the stored sessions, merging those that span midnight."""
    return messages.merge_spans(store.read(SITE_SESSIONS))
