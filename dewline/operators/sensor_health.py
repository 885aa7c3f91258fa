"""Sensor data quality checks on the mart: gaps, low coverage, stuck values and spikes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dewline.functions.names import (
    HUMIDITY_KEYWORD,
    TEMPERATURE_KEYWORD,
    sensor_name_contains,
)
from dewline.functions.times import (
    BUCKET,
    BUCKET_SECONDS,
    BUCKETS_PER_DAY,
    HOUR,
    utc_date,
)
from dewline.operators.mart import LOOKBACK, MART_KEY, filter_measured, site_buckets
from dewline.operators.raw import SENSOR_KEY
from dewline.operators.series import with_run_numbers
from dewline.session import materialize

STUCK_BUCKETS = 24
SORTED_ROWS_PER_TASK = 500_000
# Maximum allowed deviation from the rolling median, in °C and % respectively.
TEMPERATURE_SPIKE = 5
HUMIDITY_SPIKE = 25
# Compare values in the mart's decimal type, since a double would lose precision.
EXACT = "decimal(38, 10)"
# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def _sensor_window(order: str = "bucket_15min") -> WindowSpec:
    return Window.partitionBy(*SENSOR_KEY).orderBy(order)


def _bucket_number(bucket: Column | str) -> Column:
    return F.floor(F.unix_seconds(bucket) / BUCKET_SECONDS)


def _filter_climate_values(mart: DataFrame) -> DataFrame:
    climate_df = mart.filter(
        sensor_name_contains(TEMPERATURE_KEYWORD)
        | sensor_name_contains(HUMIDITY_KEYWORD)
    )
    return climate_df.select(*MART_KEY, "avg_value").filter(
        F.col("avg_value").isNotNull()
    )


def _exceeds_by(high: Column, low: Column, threshold: Column) -> Column:
    """Check ``high - low > threshold`` without rounding error, for an integer ``threshold``.

    Subtracting full-precision decimals would round the last digit, so the integer and fractional
    parts are compared separately. Values outside the decimal range are compared as doubles.
    """

    def split_decimal(value: Column, offset: Column) -> Column:
        decimal_value = value.try_cast(EXACT)
        parts = F.struct(
            (F.floor(decimal_value) + offset).alias("whole"),
            F.pmod(decimal_value, 1).alias("fraction"),
        )
        return F.when(decimal_value.isNotNull(), parts)

    exceeds_as_double = high.cast("double") - low.cast("double") > threshold
    return F.coalesce(
        split_decimal(high, F.lit(0)) > split_decimal(low, threshold), exceeds_as_double
    )


def detect_gaps(mart: DataFrame, gap_threshold: timedelta = HOUR) -> DataFrame:
    """Detect long gaps between a sensor's consecutive values, which a forward fill would hide.

    ``site_buckets`` counts the 15-minute buckets within the gap in which the site reported any
    data. Zero suggests a gateway outage rather than a sensor fault. It is computed from two
    positions on the site's timeline to avoid a range join.
    """
    missing_buckets = _bucket_number("first_after") - _bucket_number("last_before") - 1
    gaps = (
        filter_measured(mart)
        .select(
            *SENSOR_KEY,
            F.lag("bucket_15min").over(_sensor_window()).alias("last_before"),
            F.col("bucket_15min").alias("first_after"),
        )
        .withColumn("missing_buckets", missing_buckets)
        .filter(F.col("missing_buckets") >= gap_threshold // BUCKET)
    )
    position = F.row_number().over(
        Window.partitionBy("site_id").orderBy("bucket_15min")
    )
    timeline = site_buckets(mart).withColumn("position", position.cast("bigint"))
    return (
        gaps.join(
            timeline.toDF("site_id", "last_before", "start"), ["site_id", "last_before"]
        )
        .join(
            timeline.toDF("site_id", "first_after", "end"), ["site_id", "first_after"]
        )
        .select(
            *gaps.columns, (F.col("end") - F.col("start") - 1).alias("site_buckets")
        )
    )


def compute_daily_coverage(mart: DataFrame) -> DataFrame:
    """Compute the fraction of buckets with a value for every UTC day of each sensor's lifetime."""
    daily_stats = mart.groupBy(
        *SENSOR_KEY, F.unix_date(utc_date("bucket_15min")).alias("day")
    ).agg(
        F.count("avg_value").alias("values"),
        _bucket_number(F.min("bucket_15min")).alias("first"),
        _bucket_number(F.max("bucket_15min")).alias("last"),
    )
    previous_day = F.lag("day").over(_sensor_window("day"))
    next_day = F.lead("day").over(_sensor_window("day"))
    daily_bounds = daily_stats.withColumns(
        {
            "life_start": F.when(previous_day.isNull(), F.col("first")),
            "life_end": F.when(next_day.isNull(), F.col("last") + 1),
            "silent_until": F.coalesce(next_day - 1, "day"),
        }
    )
    # Generate rows for the missing days between each reported day and the next.
    date_spine = daily_bounds.withColumn(
        "any_day", F.explode(F.sequence("day", "silent_until"))
    )

    day_start = F.col("any_day").cast("bigint") * BUCKETS_PER_DAY
    start = F.greatest("life_start", day_start)
    end = F.least("life_end", day_start + BUCKETS_PER_DAY)
    reported_buckets = F.when(
        F.col("any_day") == F.col("day"), F.col("values")
    ).otherwise(0)
    return date_spine.select(
        *SENSOR_KEY,
        F.date_from_unix_date("any_day").alias("bucket_date"),
        (end - start).alias("expected_buckets"),
        reported_buckets.alias("reported_buckets"),
        (reported_buckets / (end - start)).alias("coverage"),
    )


def detect_stuck_runs(mart: DataFrame, min_buckets: int = STUCK_BUCKETS) -> DataFrame:
    """Detect long runs of identical temperature or humidity values. Gaps do not end a run.

    Partitions are sized by row count, because rows take many times their compressed size during a
    sort. Values that equal neither neighbour are dropped before runs are numbered and grouped.
    """
    default_parallelism = mart.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(default_parallelism, mart.count() // SORTED_ROWS_PER_TASK)
    value = F.col("avg_value")
    repeat_flags = {
        "repeats": value == F.lag(value).over(_sensor_window()),
        "is_repeated": value == F.lead(value).over(_sensor_window()),
    }
    climate_df = (
        _filter_climate_values(mart)
        .repartition(num_partitions, *SENSOR_KEY)
        .withColumns(repeat_flags)
    )
    if min_buckets > 1:
        climate_df = climate_df.filter(F.col("repeats") | F.col("is_repeated"))
    return (
        with_run_numbers(climate_df, _sensor_window(), F.col("repeats"))
        .groupBy(*SENSOR_KEY, "run")
        .agg(
            F.min("bucket_15min").alias("first_bucket"),
            F.max("bucket_15min").alias("last_bucket"),
            F.count("*").alias("buckets"),
            F.first("avg_value").cast("double").alias("stuck_value"),
        )
        .filter(F.col("buckets") >= min_buckets)
        .drop("run")
    )


def detect_spikes(mart: DataFrame) -> DataFrame:
    """Detect values that deviate too far from a centred five-row rolling median."""
    neighbours = {
        f"value_{index}": F.lag("avg_value", offset).over(_sensor_window())
        for index, offset in enumerate((2, 1, -1, -2))
    }
    median = F.sort_array(F.array("avg_value", *neighbours))[2]
    threshold = F.when(
        sensor_name_contains(TEMPERATURE_KEYWORD), TEMPERATURE_SPIKE
    ).otherwise(HUMIDITY_SPIKE)
    comparison_cols = ("avg_value", "local_median")
    window_cols = ("avg_value", *neighbours)
    value_range = F.floor(F.greatest(*window_cols)) - F.floor(F.least(*window_cols))
    # A cheap pre-filter on the value range skips the array sort for nearly all rows.
    return (
        _filter_climate_values(mart)
        .withColumns(neighbours)
        .dropna(subset=list(neighbours))
        .withColumn("local_median", median)
        .filter(value_range >= min(TEMPERATURE_SPIKE, HUMIDITY_SPIKE))
        .filter(
            _exceeds_by(
                F.greatest(*comparison_cols), F.least(*comparison_cols), threshold
            )
        )
        .select(*MART_KEY, *(F.col(name).cast("double") for name in comparison_cols))
    )


def mask_spikes(mart: DataFrame) -> DataFrame:
    """Replace the values found by :func:`detect_spikes` with nulls so they can be gap-filled."""
    spikes = materialize(
        detect_spikes(mart).select(*MART_KEY, F.lit(True).alias("is_spike"))
    )
    masked_value = F.when(F.col("is_spike").isNull(), F.col("avg_value")).alias(
        "avg_value"
    )
    return mart.join(spikes, list(MART_KEY), "left").select(*MART_KEY, masked_value)


def estimate_active_sensors(
    mart: DataFrame, window_days: int = LOOKBACK.days
) -> DataFrame:
    """Estimate the distinct count of sensors with a value for each day and its trailing window.

    The mart is scanned once to build a HyperLogLog sketch per day. Windows then merge these
    sketches instead of re-aggregating rows.
    """
    daily_sketches = (
        filter_measured(mart)
        .groupBy(utc_date("bucket_15min").alias("day"))
        .agg(
            F.count("*").alias("buckets"),
            F.hll_sketch_agg(F.xxhash64(*SENSOR_KEY), SKETCH_BITS).alias("sketch"),
        )
    )
    is_window_end = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("bucket_date"))
        .agg(
            F.max(F.when(is_window_end, F.col("buckets"))).alias("buckets"),
            F.max(F.when(is_window_end, F.hll_sketch_estimate("sketch"))).alias(
                "sensors_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"sensors_{window_days}d"
            ),
        )
        .filter(F.col("buckets").isNotNull())
    )
