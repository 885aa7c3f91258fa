"""Next-step forecasts for temperature readings as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.numbers import round_prediction
from dewline.functions.times import BUCKET, period_start, shift_timestamp
from dewline.models import next_step, registry
from dewline.operators import raw
from dewline.sources.store import Store
from dewline.sources.tables import FORECAST_TARGETS, LIVE_FORECASTS
from dewline.streaming.runner import EVERY_MINUTE, TriggerInterval, append


def start_scoring(
    store: Store,
    raw_stream: DataFrame,
    trigger_interval: TriggerInterval = EVERY_MINUTE,
) -> StreamingQuery:
    """Score each reading of a site's target sensor with the saved next-step model.

    The model and target sensors are loaded at startup, so stop the stream before retraining.
    """
    model = registry.load_latest(store, registry.NEXT_STEP)
    readings = raw.readings(raw_stream).withColumnsRenamed(
        {"clean_sensor_name": "room_sensor", "reading": "input_temp"}
    )
    inputs = readings.join(store.read(FORECAST_TARGETS), ["site_id", "room_sensor"])
    forecasts = next_step.predict(model, inputs, "input_temp", "predicted_temp").select(
        "site_id",
        "room_sensor",
        "event_time",
        shift_timestamp(period_start("event_time", BUCKET), BUCKET).alias(
            "target_timestamp"
        ),
        "input_temp",
        round_prediction(F.col("predicted_temp")).alias("predicted_temp"),
    )
    return append(store, LIVE_FORECASTS, forecasts, trigger_interval)
