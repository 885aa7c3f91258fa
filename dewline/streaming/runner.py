"""Helpers for starting streaming queries with exactly-once semantics."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dewline.session import scratch_scope
from dewline.sources.store import Store
from dewline.sources.tables import Table

log = logging.getLogger(__name__)

# How often a stream polls for new rows. AVAILABLE_NOW processes all available data and then stops.
TriggerInterval = timedelta | None
EVERY_MINUTE: TriggerInterval = timedelta(seconds=60)
AVAILABLE_NOW: TriggerInterval = None


def _start_query(
    store: Store, name: str, writer: DataStreamWriter, trigger_interval: TriggerInterval
) -> StreamingQuery:
    """Start ``writer`` with the checkpoint ``name`` in the store."""
    if trigger_interval is AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.option(
        "checkpointLocation", f"{store.root}/checkpoints/{name}"
    ).start()


def append(
    store: Store,
    table: Table,
    stream: DataFrame,
    trigger_interval: TriggerInterval,
    target: Column | None = None,
) -> StreamingQuery:
    """Append a stream to a day-partitioned table using Spark's file sink.

    ``target`` can route each row to another table that shares the sink. Each micro-batch is
    committed atomically across all of its target tables.
    """
    routed_df = stream.withColumns(
        {
            "target": F.lit(table.name) if target is None else target,
            "day": table.partitioning.value(),
        }
    )
    writer = routed_df.writeStream.format("parquet").partitionBy("target", "day")
    return _start_query(
        store,
        table.sink,
        writer.option("path", store.sink_path(table)),
        trigger_interval,
    )


def for_each_batch(
    store: Store,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    trigger_interval: TriggerInterval,
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and an id that is stable across replays.

    The id includes the query id, because batch numbers restart at 0 with a new checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(store.spark):
            batch_handler(batch_df, f"{query_id}-{batch_number}")
        log.info("Stream %s has stored batch %d.", name, batch_number)

    return _start_query(
        store, name, stream.writeStream.foreachBatch(process_batch), trigger_interval
    )


def start_incremental_merge(
    store: Store,
    table: Table,
    stream: DataFrame,
    compute_changes: Callable[[DataFrame], DataFrame],
    trigger_interval: TriggerInterval,
) -> StreamingQuery:
    """Incrementally update ``table`` with the result of ``compute_changes`` on each micro-batch."""

    def write_changes(batch_df: DataFrame, batch_id: str) -> None:
        store.add_changes(table, compute_changes(batch_df), batch_id)

    return for_each_batch(store, table.name, stream, write_changes, trigger_interval)
