"""Data quality reports for the training matrix: row counts, label leakage, gaps and drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline.functions.times import HOUR_SECONDS, seconds_between
from dewline.operators import features, series, weather
from dewline.operators.mart import with_naive_timestamp

STAGES = ("mart_rows", "indoor_rows", "weather_rows", "joined_rows", "feature_rows")


def stage_counts(mart: DataFrame, responses: DataFrame, matrix: DataFrame) -> DataFrame:
    """Count rows per site after each stage from the mart to the training ``matrix``."""
    current_weather = weather.current(responses)
    buckets = with_naive_timestamp(mart.groupBy("site_id", "bucket_15min").count())
    indoor_counts = (
        buckets.join(current_weather, "site_id", "left")
        .groupBy("site_id")
        .agg(
            F.sum("count").alias("mart_rows"),
            F.count("*").alias("indoor_rows"),
            F.count_if(weather.has_slot_at("ts")).alias("joined_rows"),
        )
    )
    weather_counts = current_weather.select(
        "site_id", weather.expected_slots().alias("weather_rows")
    )
    matrix_counts = matrix.groupBy("site_id").agg(F.count("*").alias("feature_rows"))
    return (
        indoor_counts.unionByName(weather_counts, allowMissingColumns=True)
        .unionByName(responses.select("site_id"), allowMissingColumns=True)
        .unionByName(matrix_counts, allowMissingColumns=True)
        .groupBy("site_id")
        .agg(*(F.coalesce(F.sum(stage), F.lit(0)).alias(stage) for stage in STAGES))
    )


def split_report(matrix: DataFrame) -> DataFrame:
    """Report each row's train/test assignment and flag training labels from the test period."""
    near_split = F.col("row_no") > F.col("last_train_row") - features.HORIZON_ROWS
    return series.split_by_time(matrix).select(
        "site_id",
        "ts",
        "row_no",
        F.when(F.col("is_train"), "train").otherwise("test").alias("subset"),
        (F.col("is_train") & near_split).alias("label_in_test"),
    )


def audit_gaps(site_features: DataFrame) -> DataFrame:
    """Report per site how gaps affect the one-hour lag and horizon, and count imputed labels."""
    df = series.with_lags(site_features, "site_id", {"lag_ts": "ts"}, features.LAG_ROWS)
    lead_cols = {"target_ts": "ts", "target_observed": "temp_observed"}
    df = series.with_leads(df, "site_id", lead_cols, features.HORIZON_ROWS)
    lag = seconds_between(F.col("lag_ts"), F.col("ts"))
    horizon = seconds_between(F.col("ts"), F.col("target_ts"))
    return (
        features.training_matrix(df)
        .groupBy("site_id")
        .agg(
            F.count("*").alias("feature_rows"),
            F.count_if(lag == HOUR_SECONDS).alias("exact_lags"),
            F.count_if(horizon == HOUR_SECONDS).alias("exact_targets"),
            F.floor(F.max(horizon) / 60).alias("max_horizon_minutes"),
            F.count_if(~F.col("target_observed")).alias("filled_targets"),
        )
    )


def drift(matrix: DataFrame) -> DataFrame:
    """Compare train and test means per site and feature, and count test values outside the
    training range. Trees cannot extrapolate, so out-of-range values lead to larger errors.
    """
    window = Window.partitionBy("site_id")

    def train_value(name: str) -> Column:
        return F.when(F.col("is_train"), F.col(name))

    def test_value(name: str) -> Column:
        return F.when(~F.col("is_train"), F.col(name))

    def is_out_of_range(name: str) -> Column:
        return ~test_value(name).between(
            F.min(train_value(name)).over(window), F.max(train_value(name)).over(window)
        )

    def build_summary(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(train_value(name)).alias("train_values"),
            F.count(test_value(name)).alias("test_values"),
            F.avg(train_value(name)).alias("train_mean"),
            F.avg(test_value(name)).alias("test_mean"),
            F.count_if(f"{name}_outside").alias("outside_range"),
        )

    return (
        series.split_by_time(matrix)
        .withColumns(
            {f"{name}_outside": is_out_of_range(name) for name in features.FEATURES}
        )
        .groupBy("site_id")
        .agg(F.array(*map(build_summary, features.FEATURES)).alias("summaries"))
        .select("site_id", F.inline("summaries"))
        .filter((F.col("train_values") > 0) & (F.col("test_values") > 0))
    )
