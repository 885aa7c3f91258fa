"""Operators over each site's full history of overlapping weather responses."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.times import HOUR, HOUR_SECONDS, seconds_between, to_plain
from dewline.operators.mart import site_buckets, with_naive_timestamp
from dewline.operators.series import latest
from dewline.operators.weather import (
    RECENCY_ORDER,
    VARIABLES,
    decode,
    split_by_day,
    slice_responses,
    filter_well_formed,
)

SLOT_KEY = ("site_id", "ts")


def _fetched_epoch() -> Column:
    """Return a response's ``fetched_at`` in epoch seconds, rounded up."""
    return F.ceil(F.unix_micros("fetched_at") / 1e6)


def is_forecast() -> Column:
    """Check whether a slot was in the future when its response was fetched."""
    return F.col("ts") > to_plain("fetched_at")


def newest_per_slot(slots: DataFrame) -> DataFrame:
    """Deduplicate slots, keeping the row from the latest response even if its values are null."""
    return latest(slots, SLOT_KEY, RECENCY_ORDER)


def _get_latest_daily_responses(responses: DataFrame) -> DataFrame:
    daily_responses = split_by_day(filter_well_formed(responses))
    return latest(
        daily_responses, ["site_id", "start_epoch", "end_epoch"], RECENCY_ORDER
    )


def contending_slots(responses: DataFrame) -> DataFrame:
    """Decode well-formed responses into slots, pruning most superseded slots first.

    Hourly fetches repeat the same 90 days. Among responses that cover the same part of a day, only
    the latest is decoded, which leaves few duplicates for :func:`newest_per_slot` to remove.
    """
    return decode(_get_latest_daily_responses(responses), *RECENCY_ORDER)


def join_point_in_time_weather(
    mart: DataFrame, responses: DataFrame, horizon: timedelta = HOUR
) -> DataFrame:
    """Return the weather forecast for ``horizon`` after each indoor bucket, as of that bucket.

    Responses fetched after the bucket are excluded to prevent data leakage: a model trained on
    the result sees only what would be available in production.
    """
    forecasts = slice_responses(
        filter_well_formed(responses), _fetched_epoch() + horizon.total_seconds()
    )
    shifted_slots = decode(forecasts, *RECENCY_ORDER).withColumn(
        "ts", F.col("ts") - F.lit(horizon)
    )
    matched_slots = shifted_slots.hint("merge").join(
        with_naive_timestamp(site_buckets(mart)), list(SLOT_KEY)
    )
    return newest_per_slot(matched_slots).select(
        *SLOT_KEY,
        "response_id",
        *(F.col(name).alias(f"{name}_1h") for name in VARIABLES),
    )


def compute_forecast_errors(responses: DataFrame) -> DataFrame:
    """Compute forecast MAE and bias against values reported later, by variable and lead time."""
    forecast_responses = slice_responses(
        filter_well_formed(responses), _fetched_epoch()
    )
    forecasts = decode(forecast_responses, "fetched_at").filter(is_forecast())

    # Days before a site's first fetch have no forecasts, so skip decoding them.
    first_fetch = responses.groupBy("site_id").agg(
        F.min(_fetched_epoch()).alias("first_fetch")
    )
    daily_responses = _get_latest_daily_responses(responses).join(
        first_fetch, "site_id"
    )
    reported = decode(
        daily_responses.filter(F.col("end_epoch") > F.col("first_fetch")),
        *RECENCY_ORDER,
    )
    actuals = newest_per_slot(reported.filter(~is_forecast()))

    lead_seconds = seconds_between(to_plain("forecast.fetched_at"), F.col("ts"))
    errors = [
        F.struct(
            F.lit(name).alias("variable"),
            (F.col(f"forecast.{name}") - F.col(f"truth.{name}")).alias("error"),
        )
        for name in VARIABLES
    ]
    return (
        forecasts.alias("forecast")
        .join(actuals.alias("truth").hint("merge"), list(SLOT_KEY))
        .select(
            F.floor(lead_seconds / HOUR_SECONDS).cast("int").alias("lead_hours"),
            F.inline(F.array(*errors)),
        )
        .filter(F.col("error").isNotNull())
        .groupBy("variable", "lead_hours")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(F.abs("error")).alias("mae"),
            F.avg("error").alias("bias"),
        )
    )
