"""Tests that sketch-based estimates match exact results within their error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dewline.operators import sensor_health
from dewline.queries import features_sql, health, health_sql, ingest, ingest_sql, models
from tests.compare import assert_same_rows, to_pandas, run_duckdb_query


def assert_quantile(estimate, sample, quantile, relative_error):
    """Assert that the estimate is a sample value whose rank is within tolerance of the target."""
    sample = np.asarray(sample)
    min_rank = (sample < estimate).sum() + 1
    max_rank = (sample <= estimate).sum()
    rank_tolerance = relative_error * len(sample) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance <= quantile * len(sample) <= max_rank + rank_tolerance
    )


def test_delay_quantiles(spark, folder):
    delays_by_hour = run_duckdb_query(folder, ingest_sql.MESSAGE_DELAYS).groupby(
        "hour_start"
    )
    actual = to_pandas(ingest.ingest_delay_quantiles(spark, folder))
    assert sorted(actual.hour_start) == sorted(delays_by_hour.groups)
    for row in actual.itertuples():
        sample = delays_by_hour.get_group(row.hour_start).delay
        assert (row.messages, row.max_delay) == (len(sample), sample.max())
        for estimate, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert_quantile(estimate, sample, quantile, 0.002)


def test_error_bands(spark, folder):
    errors = run_duckdb_query(
        folder,
        "SELECT hour(ts) AS hour_of_day, is_train, round(target_temp_1h - indoor_temp, 6) AS error "
        f"FROM ({features_sql.SPLIT_MATRIX})",
    )
    actual = to_pandas(models.forecast_error_bands(spark, folder))
    assert sorted(actual.hour_of_day) == list(range(24))
    for band in actual.itertuples():
        hour_errors = errors[errors.hour_of_day == band.hour_of_day]
        train_errors = hour_errors.error[hour_errors.is_train]
        test_errors = hour_errors.error[~hour_errors.is_train]
        assert (band.train_rows, band.test_rows) == (
            len(train_errors),
            len(test_errors),
        )
        assert_quantile(band.lower_error, train_errors, 0.05, 0.005)
        assert_quantile(band.upper_error, train_errors, 0.95, 0.005)
        assert (
            band.covered
            == test_errors.between(band.lower_error, band.upper_error).sum()
        )


def test_active_sensor_count_is_exact_at_low_cardinality(spark, folder):
    expected = run_duckdb_query(folder, health_sql.ACTIVE_SENSORS_EXACT)
    assert_same_rows(to_pandas(health.active_sensors_approx(spark, folder)), expected)


def test_active_sensor_count_is_within_five_percent_at_high_cardinality(spark):
    # Each day has 20,000 sensors, half of which also reported the day before.
    day = F.expr("id div 20000")
    mart_df = spark.range(60_000).select(
        (F.col("id") % 2).alias("site_id"),
        F.timestamp_seconds(day * 86400).alias("bucket_15min"),
        F.floor((F.col("id") - day * 10_000) / 2)
        .cast("string")
        .alias("clean_sensor_name"),
        F.lit(1.0).alias("avg_value"),
    )
    actual = to_pandas(sensor_health.estimate_active_sensors(mart_df)).sort_values(
        "bucket_date"
    )
    assert list(actual.sensors_day) == pytest.approx([20_000] * 3, rel=0.05)
    assert list(actual.sensors_30d) == pytest.approx([20_000, 30_000, 40_000], rel=0.05)
