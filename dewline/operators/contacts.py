"""Ventilation periods from window and door contact sensors, and their effect on room climate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.times import (
    BUCKET,
    BUCKET_SECONDS,
    BUCKETS_PER_HOUR,
    DAY,
    HOUR,
    epoch_seconds,
    period_start,
    plain_from_epoch,
    shift_timestamp,
    to_plain,
)
from dewline.operators.rooms import ROOM_KEY
from dewline.operators.skew import with_previous, with_running_sum
from dewline.session import materialize

# Baseline conditions come from the hour that ends this long before ventilation starts. A later
# bucket could already contain readings taken with the window open.
LEAD_TIME = BUCKET


def ventilation_periods(events: DataFrame) -> DataFrame:
    """Return maximal periods in which any contact in a room was open; ``closed_at`` may be null.

    A contact keeps the state of its latest event, and open takes precedence on timestamp ties.
    Window functions are partitioned by day so that a flapping sensor does not skew one task.
    """
    contact_key = ["room_id", "contact_sensor"]
    day = period_start("event_time", DAY)
    valid = events.dropna(subset=["event_time", "is_open"])
    states = valid.select(
        *contact_key, "event_time", F.col("is_open").cast("int").alias("state")
    )
    # Open events sort last on timestamp ties, so the summed deltas leave the contact open.
    states = with_previous(states, contact_key, day, "event_time", "state")
    deltas = states.withColumn(
        "step", F.col("state") - F.coalesce("previous", F.lit(0))
    )
    grouped_deltas = deltas.filter("step != 0").groupBy("room_id", "event_time")
    net_deltas = materialize(
        grouped_deltas.agg(F.sum("step").alias("step")).filter("step != 0")
    )

    open_counts = with_running_sum(net_deltas, ["room_id"], day, "event_time", "step")
    transitions = materialize(open_counts.filter("running_sum IN (0, step)"))
    lagged = with_previous(transitions, ["room_id"], day, "event_time", "event_time")
    closings = lagged.filter("running_sum = 0").select(
        "room_id",
        F.col("previous").alias("opened_at"),
        F.col("event_time").alias("closed_at"),
    )
    openings = transitions.filter("running_sum > 0").select(
        "room_id", F.col("event_time").alias("opened_at")
    )
    return openings.join(closings, ["room_id", "opened_at"], "left")


def ventilated_rooms(periods: DataFrame, rooms: DataFrame) -> DataFrame:
    """Materialize the rooms that have at least one ventilation period."""
    return materialize(
        rooms.join(periods.select("room_id").distinct(), "room_id", "left_semi")
    )


def comparison_buckets(periods: DataFrame) -> DataFrame:
    """Return the distinct ``(room_id, ts)`` pairs that :func:`ventilation_effects` may read."""
    return periods.select(
        "room_id", F.explode(_before_and_after_buckets()).alias("ts")
    ).distinct()


def ventilation_effects(
    periods: DataFrame, rooms: DataFrame, room_advice: DataFrame
) -> DataFrame:
    """Return temperature and humidity changes and prior advice for each period in a known room.

    Changes are in degrees Celsius and g/m^3. ``room_advice`` holds conditions and advice per room
    and bucket. The last bucket in the hour ending ``LEAD_TIME`` before the opening is compared with
    the first in the hour after the closing. The join key is room and day, so a period is usually
    shuffled as a single row and compared with only one day's buckets.
    """
    conditions = F.struct("ts", "indoor_temp", "abs_humidity", "advice").alias("air")
    ts = F.col("air.ts")
    epoch = epoch_seconds("air.ts")
    is_aligned = ts == plain_from_epoch(epoch - epoch % BUCKET_SECONDS)
    buckets = room_advice.select(F.col("room_id").alias("air_room"), conditions).filter(
        is_aligned
    )

    is_before, is_after = (
        ts.between(to_plain(start), to_plain(shift_timestamp(start, HOUR)))
        for start in _comparison_hour_starts()
    )
    same_room_and_day = (F.col("room_id") == F.col("air_room")) & (
        F.col("day") == ts.cast("date")
    )

    def compute_change(measure: str) -> Column:
        return F.round(F.col("after")[measure] - F.col("before")[measure], 6)

    return (
        periods.join(rooms.select(*ROOM_KEY), "room_id")
        .withColumn(
            "day",
            F.explode(
                F.array_distinct(_before_and_after_buckets().cast("array<date>"))
            ),
        )
        .join(buckets, same_room_and_day & (is_before | is_after), "left")
        .groupBy(*ROOM_KEY, "opened_at", "closed_at")
        .agg(
            F.max(F.when(is_before, F.col("air"))).alias("before"),
            F.min(F.when(is_after, F.col("air"))).alias("after"),
        )
        .select(
            *ROOM_KEY,
            "opened_at",
            "closed_at",
            compute_change("indoor_temp").alias("temp_change"),
            compute_change("abs_humidity").alias("humidity_change"),
            "before.advice",
        )
    )


def _comparison_hour_starts() -> tuple[Column, Column]:
    """Return the start times of the comparison hours before and after a ventilation period."""
    return shift_timestamp("opened_at", -LEAD_TIME - HOUR), F.col("closed_at")


def _before_and_after_buckets() -> Column:
    """Return an array of the buckets in both comparison hours."""
    return F.concat(*map(_buckets_in_hour, _comparison_hour_starts()))


def _buckets_in_hour(start: Column) -> Column:
    """Return the bucket starts in ``[start, start + 1 hour]`` as naive timestamps."""
    steps = range(BUCKETS_PER_HOUR + 1)
    buckets = F.array(
        *(shift_timestamp(period_start(start, BUCKET), step * BUCKET) for step in steps)
    )
    return F.transform(F.filter(buckets, lambda bucket: bucket >= start), to_plain)
