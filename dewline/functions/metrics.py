"""Aggregate expressions that score predictions against labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_absolute_error(label: Column, prediction: Column) -> Column:
    """Compute the mean absolute error (MAE) between labels and predictions."""
    return F.avg(F.abs(label - prediction))


def r_squared(label: Column, prediction: Column) -> Column:
    """Compute the coefficient of determination, which is negative for fits worse than the mean.

    Returns null for fewer than two rows. Constant labels give 1 if predicted exactly, otherwise 0.
    Spark's ``regr_r2`` is a squared correlation and would not penalize a constant bias.
    """
    mse = F.avg((label - prediction) * (label - prediction))
    return (
        F.when(F.count(label) < 2, F.lit(None))
        .when(
            F.min(label) == F.max(label), F.bool_and(label == prediction).cast("double")
        )
        .otherwise(1 - F.try_divide(mse, F.var_pop(label)))
    )
