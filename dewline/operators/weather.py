"""Validation, decoding and value lookups for weather responses.

A response holds three parallel arrays. Element ``i`` belongs to the slot ``start_epoch + 900 * i``
and ``end_epoch`` is exclusive. The arrays are much smaller than their decoded rows, so responses
are filtered, sliced and joined as arrays and exploded as late as possible.
"""

from datetime import datetime, timedelta
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.numbers import finite_or_null
from dewline.functions.times import (
    BUCKET_SECONDS,
    BUCKETS_PER_DAY,
    DAY_SECONDS,
    HOUR,
    epoch_seconds,
    timestamp_literal,
    plain_from_epoch,
)
from dewline.operators.series import latest
from dewline.operators.skew import salted_join

# Maps each output column name to the weather service's variable name.
VARIABLES = {
    "outdoor_temp": "temperature_2m",
    "outdoor_humidity": "relative_humidity_2m",
    "solar_radiation": "direct_radiation",
}
# Sort columns that order responses from oldest to newest.
RECENCY_ORDER = ("fetched_at", "response_id")

DEFAULT_PAST_DAYS = 90
DEFAULT_FORECAST_DAYS = 2
MAX_RESPONSE_AGE = HOUR
# Approximate number of rooms that share one replica of a site's response in the salted join.
ROOMS_PER_COPY = 32


def expected_slots() -> Column:
    """Return the slot count of a response's range, or null if it is missing, empty or reversed."""
    seconds = F.try_subtract("end_epoch", "start_epoch")
    return F.when(seconds > 0, F.ceil(seconds / BUCKET_SECONDS))


def response_status() -> Column:
    """Return ``ok`` for a well-formed response, otherwise its first validation error."""
    array_cols = VARIABLES.values()
    is_missing = [
        F.col(name).isNull() for name in ("start_epoch", "end_epoch", *array_cols)
    ]
    has_bad_length = [~F.size(name).eqNullSafe(expected_slots()) for name in array_cols]
    return (
        F.when(reduce(or_, is_missing), "missing_field")
        .when(F.col("end_epoch") <= F.col("start_epoch"), "bad_range")
        .when(reduce(or_, has_bad_length), "bad_length")
        .otherwise("ok")
    )


def missing_values() -> Column:
    """Count the null, NaN and infinite elements in a response's arrays."""
    missing_arrays = [
        F.filter(name, lambda value: finite_or_null(value).isNull())
        for name in VARIABLES.values()
    ]
    return reduce(
        add, (F.coalesce(F.array_size(array), F.lit(0)) for array in missing_arrays)
    ).cast("bigint")


def is_on_quarter_hours() -> Column:
    """Check whether a response's slots align with the mart's buckets."""
    return F.col("start_epoch") % BUCKET_SECONDS == 0


def filter_well_formed(responses: DataFrame) -> DataFrame:
    """Keep responses whose array lengths match their range, without padding or truncating any."""
    return responses.filter(response_status() == "ok")


def current(responses: DataFrame) -> DataFrame:
    """Return the latest well-formed response for each site."""
    return latest(filter_well_formed(responses), ["site_id"], RECENCY_ORDER)


def slice_responses(
    responses: DataFrame, from_epoch: Column, max_slots: Column | int | None = None
) -> DataFrame:
    """Slice well-formed responses from ``from_epoch`` onward, up to ``max_slots`` if given."""
    size = F.size(VARIABLES["outdoor_temp"])
    offset = F.ceil((from_epoch - F.col("start_epoch")) / BUCKET_SECONDS)
    start_index = F.least(F.greatest(offset, F.lit(0)), size)
    length = size if max_slots is None else F.lit(max_slots)
    start_epoch = F.col("start_epoch") + start_index * BUCKET_SECONDS
    return responses.withColumns(
        {
            "start_epoch": start_epoch,
            "end_epoch": F.least("end_epoch", start_epoch + length * BUCKET_SECONDS),
            **{
                name: F.slice(name, (start_index + 1).cast("int"), length)
                for name in VARIABLES.values()
            },
        }
    )


def split_by_day(responses: DataFrame) -> DataFrame:
    """Split well-formed responses into one row per UTC day."""
    first_day = F.floor(F.col("start_epoch") / DAY_SECONDS)
    last_day = F.floor((F.col("end_epoch") - 1) / DAY_SECONDS)
    daily_responses = responses.withColumn(
        "day", F.explode(F.sequence(first_day, last_day))
    )
    return slice_responses(
        daily_responses, F.col("day") * DAY_SECONDS, BUCKETS_PER_DAY
    ).drop("day")


def value_at(variable: str, position: Column) -> Column:
    """Return a variable's element at ``position`` as a double, or null if missing or not finite."""
    return finite_or_null(F.get(VARIABLES[variable], position))


def decode(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode well-formed responses into one row per slot, passing through ``extra_cols``."""
    zipped = F.arrays_zip(*VARIABLES.values())
    slots = responses.select("*", F.posexplode(zipped).alias("position", "slot"))
    return slots.select(
        "site_id",
        plain_from_epoch(
            F.col("start_epoch") + F.col("position") * BUCKET_SECONDS
        ).alias("ts"),
        *(
            finite_or_null(F.col("slot")[array_col]).alias(variable)
            for variable, array_col in VARIABLES.items()
        ),
        *extra_cols,
    )


def build_series(responses: DataFrame) -> DataFrame:
    """Decode each site's current response into a 15-minute series, without filling nulls."""
    return decode(current(responses))


def slice_responses_per_room(
    room_spans: DataFrame, site_weather: DataFrame, lookback: timedelta = timedelta(0)
) -> DataFrame:
    """Slice the site's response for each room, from ``first_epoch - lookback`` to ``last_epoch``.

    Room series are already partitioned by room. Keying the weather by room avoids shuffling them
    again, and prevents a site with many rooms from skewing a single task.
    """
    weather_arrays = site_weather.select(
        "site_id", "start_epoch", "end_epoch", *VARIABLES.values()
    )
    from_epoch = F.col("first_epoch") - int(lookback.total_seconds())
    required_slots = F.floor((F.col("last_epoch") - from_epoch) / BUCKET_SECONDS) + 1
    max_slots = F.least(required_slots, F.size(VARIABLES["outdoor_temp"])).cast("int")
    salt_counts = room_spans.groupBy("site_id").agg(
        F.ceil(F.count("*") / ROOMS_PER_COPY).alias("copies")
    )
    salted_rooms = room_spans.join(salt_counts, "site_id").withColumn(
        "copy", F.pmod(F.hash("room_id"), "copies")
    )
    sliced = slice_responses(
        salted_join(salted_rooms, weather_arrays, "copy"), from_epoch, max_slots
    )
    return sliced.select("room_id", "start_epoch", *VARIABLES.values())


def slot_index(time_col: str) -> Column:
    """Return the array index of a naive timestamp, possibly out of bounds; null between slots."""
    offset = epoch_seconds(time_col) - F.col("start_epoch")
    return F.when(offset % BUCKET_SECONDS == 0, (offset / BUCKET_SECONDS).cast("int"))


def has_slot_at(time_col: str) -> Column:
    """Check whether a slot exists at exactly this naive timestamp, even if its values are null."""
    return slot_index(time_col).between(0, F.size(VARIABLES["outdoor_temp"]) - 1)


def with_weather(
    df: DataFrame,
    responses: DataFrame,
    join_key: str,
    time_col: str = "ts",
    how: str = "inner",
) -> DataFrame:
    """Add the weather values at exactly ``time_col``, given one response per ``join_key``.

    Equivalent to an ``inner`` or ``left`` join with the decoded series, but indexes directly into
    the arrays and shares the partitioning required by window functions over ``join_key``.
    """
    joined = df.join(
        responses.select(join_key, "start_epoch", *VARIABLES.values()), join_key, how
    )
    filtered = joined.filter(has_slot_at(time_col)) if how == "inner" else joined
    weather_cols = [
        value_at(variable, F.col("position")).alias(variable) for variable in VARIABLES
    ]
    return filtered.withColumn("position", slot_index(time_col)).select(
        *df.columns, *weather_cols
    )


def has_coordinates() -> Column:
    """Check whether a location has a valid latitude and longitude."""
    in_range = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    return F.coalesce(in_range, F.lit(False))


def build_requests(locations: DataFrame) -> DataFrame:
    """Fill each location's missing ``past_days`` and ``forecast_days`` with the defaults."""
    return locations.fillna(
        {"past_days": DEFAULT_PAST_DAYS, "forecast_days": DEFAULT_FORECAST_DAYS}
    )


def build_refresh_plan(
    locations: DataFrame,
    responses: DataFrame,
    as_of: datetime,
    max_age: timedelta = MAX_RESPONSE_AGE,
) -> DataFrame:
    """Return each location's request, latest stored response at ``as_of`` and refresh ``action``.

    The action is ``reuse`` if the response is younger than ``max_age``. Otherwise it is ``fetch``,
    or ``skip`` if the location has no valid coordinates.
    """
    age_micros = F.unix_micros(timestamp_literal(as_of)) - F.unix_micros("fetched_at")
    latest_responses = current(
        responses.filter(F.col("fetched_at") <= timestamp_literal(as_of))
    ).select("site_id", "response_id", F.floor(age_micros / 1e6).alias("age_seconds"))
    action = (
        F.when(F.col("age_seconds") < max_age.total_seconds(), "reuse")
        .when(has_coordinates(), "fetch")
        .otherwise("skip")
    )
    return (
        build_requests(locations)
        .join(latest_responses, "site_id", "left")
        .withColumn("action", action)
    )
