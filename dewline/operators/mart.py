"""Transformations for the mart, which holds one average per site, sensor and 15-minute bucket."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dewline.functions.times import (
    BUCKET,
    BUCKET_SECONDS,
    DAY,
    HOUR,
    as_utc,
    timestamp_literal,
    period_start,
    shift_timestamp,
    to_plain,
)
from dewline.operators.raw import SENSOR_KEY
from dewline.operators.skew import with_row_numbers

MART_KEY = ("site_id", "bucket_15min", "clean_sensor_name")
LOOKBACK = timedelta(days=30)
GRACE_PERIOD = HOUR
MAX_CLOCK_LEAD = timedelta(minutes=5)


def _add_bucket_column(readings: DataFrame) -> DataFrame:
    return readings.withColumn("bucket_15min", period_start("event_time", BUCKET))


def _avg_from_totals() -> Column:
    return F.try_divide(F.sum("value_sum"), F.sum("reading_count"))


def compute_bucket_averages(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the unweighted mean of the readings in each bucket, in the mart schema.

    The sum and count are retained so that later readings can be merged in exactly.
    """
    return (
        _add_bucket_column(readings)
        .groupBy(*MART_KEY, *extra_keys)
        .agg(F.count("*").alias("reading_count"), F.sum("reading").alias("value_sum"))
        .withColumn("avg_value", F.col("value_sum") / F.col("reading_count"))
        .withColumn("origin", F.lit("inserted"))
    )


def history_to_mart_rows(history: DataFrame) -> DataFrame:
    """Convert externally computed averages to the mart schema."""
    return history.select(
        *MART_KEY,
        F.col("avg_value").cast("double"),
        F.lit(None).cast("bigint").alias("reading_count"),
        F.lit(None).cast("double").alias("value_sum"),
        F.lit("kept").alias("origin"),
    )


def upsert_buckets(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Upsert fully recomputed buckets, overwriting existing values rather than combining them."""
    is_update = F.col("new.origin").isNotNull() & F.col("old.origin").isNotNull()

    def get_latest(name: str) -> Column:
        return F.coalesce(f"new.{name}", f"old.{name}")

    return (
        existing.alias("old")
        .join(recomputed.alias("new"), list(MART_KEY), "full")
        .select(
            *MART_KEY,
            *(
                get_latest(name).alias(name)
                for name in ("avg_value", "reading_count", "value_sum")
            ),
            F.when(is_update, "updated")
            .otherwise(get_latest("origin"))
            .alias("origin"),
        )
    )


def fold_buckets(versions: DataFrame) -> DataFrame:
    """Merge existing rows and incremental aggregates into one row per bucket.

    An imported average has no sum or count to merge with, so new readings replace it.
    """
    return versions.groupBy(*MART_KEY).agg(
        F.coalesce(_avg_from_totals(), F.max("avg_value")).alias("avg_value"),
        F.sum("reading_count").alias("reading_count"),
        F.sum("value_sum").alias("value_sum"),
        F.when((F.count("*") > 1) | F.bool_or(F.col("origin") == "updated"), "updated")
        .when(F.bool_or(F.col("origin") == "kept"), "kept")
        .otherwise("inserted")
        .alias("origin"),
    )


def _is_late(grace: timedelta) -> Column:
    """Check whether a reading was received more than ``grace`` after its bucket ended."""
    return F.col("received_at") > shift_timestamp(
        period_start("event_time", BUCKET), BUCKET + grace
    )


def _classify_timing(grace: timedelta) -> Column:
    is_early = F.col("event_time") > shift_timestamp("received_at", MAX_CLOCK_LEAD)
    return F.when(_is_late(grace), "late").when(is_early, "early").otherwise("timely")


def closed_buckets(
    reading_stream: DataFrame, grace: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Stream each bucket's average of on-time readings, emitted once after its grace period.

    Readings timestamped too far in the future are also excluded. They would advance the watermark
    and close every other sensor's buckets prematurely.
    """
    on_time = reading_stream.filter(_classify_timing(grace) == "timely")
    return (
        on_time.withWatermark(
            "event_time", f"{(grace + MAX_CLOCK_LEAD).total_seconds()} seconds"
        )
        .groupBy(*SENSOR_KEY, F.window("event_time", f"{BUCKET_SECONDS} seconds"))
        .agg(F.avg("reading").alias("avg_value"), F.count("*").alias("reading_count"))
        .withColumn("bucket_15min", F.col("window.start"))
        .select(*MART_KEY, "avg_value", "reading_count")
    )


def aggregate_by_timing(
    readings: DataFrame, grace: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Compute the count and sum of ``timely``, ``late`` and ``early`` readings per bucket."""
    totals = compute_bucket_averages(
        readings.withColumn("timing", _classify_timing(grace)), "timing"
    )
    return totals.drop("avg_value", "origin")


def build_bucket_ledger(closed: DataFrame, totals: DataFrame) -> DataFrame:
    """Reconcile the output of :func:`closed_buckets` with ``totals``, giving each row a ``state``.

    Emitted rows are ``closed``. The remaining readings are ``late``, ``early``, ``open`` (on time,
    bucket not yet emitted) or ``missed`` (on time, but processed after the bucket was emitted).
    """
    timing = F.lit("timely").alias("timing")
    emitted = closed.select(
        *MART_KEY, timing, F.struct("reading_count", "avg_value").alias("fed")
    )
    emitted_count = F.coalesce("fed.reading_count", F.lit(0))
    count_diff = F.col("reading_count") - emitted_count
    sum_diff = F.col("value_sum") - F.coalesce(
        emitted_count * F.col("fed.avg_value"), F.lit(0)
    )
    state = (
        F.when(F.col("timing") != "timely", F.col("timing"))
        .when(F.col("fed").isNull(), "open")
        .otherwise("missed")
    )
    remaining = totals.join(emitted, [*MART_KEY, "timing"], "left").filter(
        count_diff > 0
    )
    closed_rows = closed.select(
        *MART_KEY, "avg_value", "reading_count", F.lit("closed").alias("state")
    )
    return closed_rows.union(
        remaining.select(
            *MART_KEY, F.try_divide(sum_diff, count_diff), count_diff, state
        )
    )


def compute_averages_by_lateness(
    readings: DataFrame, grace: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Compute bucket averages grouped by ``is_late``, which flags arrivals after ``grace``."""
    return compute_bucket_averages(
        readings.withColumn("is_late", _is_late(grace)), "is_late"
    )


def compute_late_corrections(averages_by_lateness: DataFrame) -> DataFrame:
    """For each bucket with late readings, compute its average before and after including them."""
    is_late = F.col("is_late")
    return (
        averages_by_lateness.groupBy(*MART_KEY)
        .agg(
            F.max(F.when(~is_late, F.col("avg_value"))).alias("avg_before"),
            _avg_from_totals().alias("avg_after"),
            F.sum(F.when(is_late, F.col("reading_count"))).alias("late_readings"),
            F.sum("reading_count").alias("reading_count"),
        )
        .filter(F.col("late_readings").isNotNull())
    )


def is_recent(as_of: datetime, lookback: timedelta = LOOKBACK) -> Column:
    """Check whether a bucket is strictly later than ``as_of - lookback``, with no upper bound."""
    return F.col("bucket_15min") > timestamp_literal(as_utc(as_of) - lookback)


def filter_recent(
    mart: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Keep rows in the training window ending at ``as_of``, plus any later rows."""
    return mart.filter(is_recent(as_of, lookback))


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, as the physics formulas and models expect doubles."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(f"`{name}`").cast("double") for name in decimal_cols}
    )


def filter_measured(mart: DataFrame) -> DataFrame:
    """Return rows with a non-null ``avg_value``, converted to double."""
    non_null = mart.filter(F.col("avg_value").isNotNull())
    return decimals_to_double(non_null.select(*MART_KEY, "avg_value"))


def site_buckets(mart: DataFrame) -> DataFrame:
    """Return the distinct buckets per site in which any sensor has a row."""
    return mart.select("site_id", "bucket_15min").distinct()


def get_latest_measurements(mart: DataFrame, as_of: datetime) -> DataFrame:
    """Return each sensor's latest non-null measurement at or before ``as_of``."""
    return (
        filter_measured(mart)
        .filter(F.col("bucket_15min") <= timestamp_literal(as_of))
        .groupBy(*SENSOR_KEY)
        .agg(
            F.max("bucket_15min").alias("bucket_15min"),
            F.max_by("avg_value", "bucket_15min").alias("avg_value"),
        )
    )


def with_naive_timestamp(df: DataFrame) -> DataFrame:
    """Replace ``bucket_15min`` with ``ts``, the same instant as a naive UTC timestamp."""
    converted = df.withColumn("bucket_15min", to_plain("bucket_15min"))
    return converted.withColumnRenamed("bucket_15min", "ts")


def build_ordered_extract(mart: DataFrame) -> DataFrame:
    """Extract the mart with naive timestamps and doubles, numbered per site by time and sensor."""
    df = decimals_to_double(mart.select(*MART_KEY, "avg_value"))
    hour = period_start("bucket_15min", HOUR)
    order_cols = ["bucket_15min", "clean_sensor_name"]
    return with_naive_timestamp(with_row_numbers(df, "site_id", hour, order_cols))


def rollup(mart: DataFrame) -> DataFrame:
    """Compute the count, mean, min and max of each sensor's values per UTC hour and UTC day."""
    hourly = (
        filter_measured(mart)
        .groupBy(*SENSOR_KEY, period_start("bucket_15min", HOUR).alias("period_start"))
        .agg(
            F.count("*").alias("buckets"),
            F.sum("avg_value").alias("total"),
            F.min("avg_value").alias("min_value"),
            F.max("avg_value").alias("max_value"),
        )
    )
    daily = hourly.groupBy(
        *SENSOR_KEY, period_start("period_start", DAY).alias("period_start")
    ).agg(
        F.sum("buckets").alias("buckets"),
        F.sum("total").alias("total"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    combined = hourly.withColumn("grain", F.lit("hour")).union(
        daily.withColumn("grain", F.lit("day"))
    )
    mean = (F.col("total") / F.col("buckets")).alias("mean_value")
    return combined.select(
        *SENSOR_KEY, "grain", "period_start", "buckets", mean, "min_value", "max_value"
    )
