"""Holdout evaluation for both model-based and rule-based forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.metrics import mean_absolute_error, r_squared
from dewline.functions.numbers import COMPARISON_DECIMALS
from dewline.operators.series import split_by_time

BAND_QUANTILES = (0.05, 0.95)
# Accuracy for percentile_approx: the relative rank error is at most 1 / BAND_ACCURACY.
BAND_ACCURACY = 2000


def held_out(matrix: DataFrame) -> DataFrame:
    """Return the holdout set: the last 20% of each site's rows."""
    return split_by_time(matrix).filter(~F.col("is_train"))


def site_scores(
    df: DataFrame, label: Column, prediction: Column, **baselines: Column
) -> DataFrame:
    """Compute ``test_rows``, ``mae``, ``r2`` and the MAE of each baseline prediction per site."""
    return df.groupBy("site_id").agg(
        F.count("*").alias("test_rows"),
        mean_absolute_error(label, prediction).alias("mae"),
        r_squared(label, prediction).alias("r2"),
        *(
            mean_absolute_error(label, baseline).alias(name)
            for name, baseline in baselines.items()
        ),
    )


def hourly_errors(matrix: DataFrame, prediction: Column) -> DataFrame:
    """Return each row's temperature ``error`` with its UTC ``hour_of_day`` and ``is_train``."""
    error = F.round(F.col("target_temp_1h") - prediction, COMPARISON_DECIMALS)
    return split_by_time(matrix).select(
        F.hour("ts").alias("hour_of_day"), "is_train", error.alias("error")
    )


def error_bands(errors: DataFrame) -> DataFrame:
    """Compute a 90% training error interval per hour of day and count the test errors it covers."""
    quantiles = F.percentile_approx("error", BAND_QUANTILES, BAND_ACCURACY)
    bands = (
        errors.filter("is_train")
        .groupBy("hour_of_day")
        .agg(quantiles[0].alias("lower_error"), quantiles[1].alias("upper_error"))
    )
    is_test = ~F.col("is_train")
    is_covered = F.col("error").between(F.col("lower_error"), F.col("upper_error"))
    # There are at most 24 bands, so they are safe to broadcast.
    return (
        errors.join(F.broadcast(bands), "hour_of_day")
        .groupBy("hour_of_day")
        .agg(
            F.count_if("is_train").alias("train_rows"),
            F.count_if(is_test).alias("test_rows"),
            F.first("lower_error").alias("lower_error"),
            F.first("upper_error").alias("upper_error"),
            F.count_if(is_test & is_covered).alias("covered"),
        )
    )
