"""Small linear models, fitted independently for each site.

Each site is processed in a single task. A site has at most one feature row per 15 minutes, about
three megabytes a year regardless of sensor count, so its data always fits in task memory.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dewline.models.one_hour import TEMP_LABEL, Holdout
from dewline.operators.features import FEATURES

MIN_ROWS = 96
# The loss is linear beyond this residual, in degrees Celsius, so faulty readings cannot dominate.
HUBER_DELTA = 0.5

_MAX_STEPS = 5000
_TOLERANCE = 1e-10


def huber_loss(residuals: np.ndarray) -> float:
    """Return the mean Huber loss: quadratic near zero and linear beyond ``HUBER_DELTA``."""
    abs_residuals = np.abs(residuals)
    clipped = np.minimum(abs_residuals, HUBER_DELTA)
    return float(np.mean(clipped * (abs_residuals - clipped / 2)))


def fit_huber(inputs: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray, bool]:
    """Fit a Huber regression by iteratively reweighted least squares.

    Returns ``(intercept, slopes, converged)``. Constant features get a slope of zero.
    ``converged`` is false if the loss was still decreasing at the iteration limit.
    """
    means = inputs.mean(axis=0)
    ranges = np.ptp(inputs, axis=0)
    scale = np.divide(1.0, ranges, out=np.zeros_like(ranges), where=ranges > 0)
    design_matrix = np.column_stack([np.ones(len(labels)), (inputs - means) * scale])

    weights, loss = np.ones(len(labels)), np.inf
    for _ in range(_MAX_STEPS):
        weighted_design = design_matrix.T * weights
        coefficients = np.linalg.lstsq(
            weighted_design @ design_matrix, weighted_design @ labels, rcond=None
        )[0]
        residuals = labels - design_matrix @ coefficients
        previous_loss, loss = loss, huber_loss(residuals)
        if converged := previous_loss - loss <= _TOLERANCE * loss:
            break
        weights = HUBER_DELTA / np.maximum(np.abs(residuals), HUBER_DELTA)
    slopes = coefficients[1:] * scale
    return float(coefficients[0] - means @ slopes), slopes, converged


def _fit_thermal_response(key: tuple, site: pd.DataFrame) -> pd.DataFrame:
    site = site.sort_values("ts")
    inputs = site[["contrast", "sunshine"]].to_numpy()
    temp_change = site["change"].to_numpy()
    intercept, slopes, converged = fit_huber(inputs, temp_change)
    loss = huber_loss(temp_change - intercept - inputs @ slopes)
    return pd.DataFrame(
        [(*key, len(site), intercept, *slopes, round(loss, 9), converged)]
    )


def thermal_response(matrix_df: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Estimate each site's one-hour temperature response to outdoor air and solar radiation.

    ``coupling`` is the change per degree Celsius of outdoor minus indoor temperature, and
    ``solar_gain`` the change per kW/m^2. ``converged`` indicates whether the fit reached its minimum.
    """
    regression_df = matrix_df.where(F.col("solar_radiation").isNotNull()).select(
        "site_id",
        "ts",
        (F.col("outdoor_temp") - F.col("indoor_temp")).alias("contrast"),
        (F.col("solar_radiation") / 1000).alias("sunshine"),
        (F.col(TEMP_LABEL) - F.col("indoor_temp")).alias("change"),
        F.count("*").over(Window.partitionBy("site_id")).alias("fit_rows"),
    )
    schema = (
        "site_id bigint, fit_rows bigint, "
        "intercept double, coupling double, solar_gain double, mean_loss double, converged boolean"
    )
    eligible_df = regression_df.where(F.col("fit_rows") >= min_rows).drop("fit_rows")
    return eligible_df.groupBy("site_id").applyInPandas(_fit_thermal_response, schema)


def _fit_and_score(key: tuple, site: pd.DataFrame) -> pd.DataFrame:
    site = site.sort_values("ts")
    is_train = site["is_train"].to_numpy()
    inputs = site[list(FEATURES)].to_numpy()
    labels = site[TEMP_LABEL].to_numpy()
    current_temp = site["indoor_temp"].to_numpy()

    intercept, slopes, converged = fit_huber(
        inputs[is_train], (labels - current_temp)[is_train]
    )
    clipped_inputs = np.clip(
        inputs[~is_train], inputs[is_train].min(axis=0), inputs[is_train].max(axis=0)
    )
    forecast = current_temp[~is_train] + intercept + clipped_inputs @ slopes
    predictions = (forecast, labels[is_train].mean(), current_temp[~is_train])
    errors = [
        np.abs(labels[~is_train] - prediction).mean() for prediction in predictions
    ]
    return pd.DataFrame([(*key, is_train.sum(), (~is_train).sum(), *errors, converged)])


def _sites_with_too_few_rows(holdout: Holdout, min_rows: int) -> DataFrame:
    """Return the sites with fewer than ``min_rows`` training rows or no test rows."""
    has_enough_rows = (F.count_if("is_train") >= min_rows) & F.bool_or(
        ~F.col("is_train")
    )
    sites_df = (
        holdout.train.unionByName(holdout.test)
        .groupBy("site_id")
        .agg(has_enough_rows.alias("ready"))
    )
    return sites_df.where(~F.col("ready")).select("site_id")


def evaluate_site_models(holdout: Holdout, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return the holdout MAE of each per-site model and of the mean and persistence baselines.

    The model is a robust linear regression of the one-hour change. Features are clipped to their
    training range to prevent extrapolation. Sites with too few rows are skipped.
    """
    schema = (
        "site_id bigint, train_rows bigint, test_rows bigint, "
        "mae double, baseline_mae double, persistence_mae double, converged boolean"
    )
    combined_df = holdout.train.unionByName(holdout.test)
    eligible_df = combined_df.join(
        _sites_with_too_few_rows(holdout, min_rows), "site_id", "left_anti"
    )
    return eligible_df.groupBy("site_id").applyInPandas(_fit_and_score, schema)
