"""Room climate from live readings, without waiting for the mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dewline.operators import dampness, pairs, raw
from dewline.session import cached, ensure_min_partitions
from dewline.sources.store import Store
from dewline.sources.tables import HUMIDITY_ALERTS, READING_PAIRS, ROOM_READINGS
from dewline.streaming.runner import (
    EVERY_MINUTE,
    TriggerInterval,
    for_each_batch,
    start_incremental_merge,
)


def start_humidity_alerts(
    store: Store,
    raw_stream: DataFrame,
    rooms: DataFrame,
    trigger_interval: TriggerInterval = EVERY_MINUTE,
) -> StreamingQuery:
    """Alert while a room's mean humidity over a one-hour sliding window exceeds its threshold.

    Windows below the threshold are stored too, as later readings can still push them above it.
    """

    def aggregate_windows(batch_df: DataFrame) -> DataFrame:
        return dampness.hourly_windows(
            raw.readings(ensure_min_partitions(batch_df)), rooms
        )

    return start_incremental_merge(
        store, HUMIDITY_ALERTS, raw_stream, aggregate_windows, trigger_interval
    )


def get_active_humidity_alerts(store: Store) -> DataFrame:
    """Return the stored alerts that have not been retracted."""
    mean_humidity = dampness.window_mean().alias("mean_hum")
    active_alerts = store.read(HUMIDITY_ALERTS).filter("raised")
    return active_alerts.select(
        "room_id", "site_id", "window_start", mean_humidity, "reading_count"
    )


def start_reading_pairs(
    store: Store,
    topic: DataFrame,
    rooms: DataFrame,
    trigger_interval: TriggerInterval = EVERY_MINUTE,
) -> StreamingQuery:
    """Pair each room's temperature and humidity messages, regardless of processing order."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            pairs.room_readings(ensure_min_partitions(batch_df), rooms)
        ) as new_readings:
            candidates = _read_join_candidates(store, new_readings)
            # Write pairs first, so a replayed batch is never joined with its own stored readings.
            store.add_changes(
                READING_PAIRS, pairs.find_new_pairs(new_readings, candidates), batch_id
            )
            store.add_changes(ROOM_READINGS, new_readings, batch_id)

    return for_each_batch(
        store, READING_PAIRS.name, topic, process_batch, trigger_interval
    )


def _read_join_candidates(store: Store, new_readings: DataFrame) -> DataFrame:
    """Read stored readings whose arrival time is within the join range of ``new_readings``."""
    if not store.exists(ROOM_READINGS):
        return store.read(ROOM_READINGS)
    bounds_df = pairs.get_match_arrival_bounds(new_readings)
    received_micros = F.unix_micros("received_at")
    bounds = bounds_df.agg(F.min(received_micros), F.max(received_micros)).first()
    in_range = F.col("received_at").between(
        *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
    )
    return store.read_partitions_of(ROOM_READINGS, bounds_df).filter(in_range)
