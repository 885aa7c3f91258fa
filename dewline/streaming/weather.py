"""Build a deduplicated weather history from a stream of overlapping responses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dewline.operators import weather_history
from dewline.sources.store import Store
from dewline.sources.tables import WEATHER_HISTORY
from dewline.streaming.runner import (
    EVERY_MINUTE,
    TriggerInterval,
    start_incremental_merge,
)


def start_weather_history(
    store: Store, responses: DataFrame, trigger_interval: TriggerInterval = EVERY_MINUTE
) -> StreamingQuery:
    """Upsert forecasts into the history. A late-arriving response never overwrites a newer one."""
    return start_incremental_merge(
        store,
        WEATHER_HISTORY,
        responses,
        weather_history.contending_slots,
        trigger_interval,
    )
