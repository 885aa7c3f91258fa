"""One-hour forecasts of a room's temperature and humidity drift with the windows closed.

The history mixes ventilated and unventilated hours, so a model trained on all of it implicitly
assumes some ventilation. These models are trained on unventilated hours only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.times import HOUR
from dewline.models import one_hour
from dewline.models.boosting import BoostingConfig
from dewline.models.inertia import VALID_TEMP_RANGE
from dewline.operators import features, series
from dewline.operators.dampness import is_damp, with_predicted_rh
from dewline.operators.rooms import ROOM_KEY, is_airing, with_settings
from dewline.session import materialize

# Relative humidities outside this range, in %, are treated as sensor faults.
VALID_HUMIDITY_RANGE = (1, 100)


def _is_plausible() -> Column:
    temp = F.col("indoor_temp")
    humidity = F.col("indoor_hum")
    in_range = temp.between(*VALID_TEMP_RANGE) & humidity.between(*VALID_HUMIDITY_RANGE)
    return F.coalesce(in_range, F.lit(False))


def unventilated_training_rows(room_features_df: DataFrame) -> DataFrame:
    """Return rows followed by exactly one hour without ventilation or faults, with delta targets.

    The starting row must also be undisturbed, or the hour would include the post-ventilation rebound.
    """
    window = series.time_ordered_window("room_id")

    def decrease_from_previous(column: str) -> Column:
        return F.lag(column).over(window) - F.col(column)

    is_ventilated = is_airing(
        decrease_from_previous("indoor_temp"),
        decrease_from_previous("indoor_abs_humidity"),
    )
    flagged_df = room_features_df.withColumn(
        "disturbed", F.coalesce(is_ventilated, F.lit(False)) | ~_is_plausible()
    )
    is_undisturbed = ~F.max("disturbed").over(
        window.rowsBetween(0, features.HORIZON_ROWS)
    )
    spans_one_hour = F.lead("ts", features.HORIZON_ROWS).over(window) == F.col(
        "ts"
    ) + F.lit(HOUR)
    target_deltas = {
        target: F.col(target) - F.col(current)
        for target, current in features.TARGETS.items()
    }
    unventilated_df = flagged_df.withColumn(
        "is_closed", is_undisturbed & spans_one_hour
    ).filter("is_closed")
    return unventilated_df.withColumns(target_deltas).drop("disturbed", "is_closed")


def unventilated_forecast(
    room_features_df: DataFrame,
    rooms_df: DataFrame,
    settings: BoostingConfig = one_hour.BOOSTING_CONFIG,
) -> DataFrame:
    """Forecast each room's drift from its latest valid reading and flag predicted dampness."""
    training_cols = (*features.FEATURES, *features.TARGETS)
    room_features_df = materialize(
        room_features_df.select(*ROOM_KEY, "ts", "indoor_hum", *training_cols)
    )
    train_df = materialize(
        unventilated_training_rows(room_features_df).select(*training_cols)
    )
    models = one_hour.ClimateModels.fit(train_df, settings)
    inputs_df = one_hour.forecast_inputs(
        room_features_df.filter(_is_plausible()), "room_id"
    )
    drift_df = models.predict(inputs_df).select(
        *ROOM_KEY,
        "ts",
        "target_timestamp",
        "indoor_temp",
        "indoor_abs_humidity",
        F.col("predicted_temp").alias("temp_drift"),
        F.col("predicted_abs_humidity").alias("abs_humidity_drift"),
    )
    forecast_df = with_predicted_rh(
        drift_df.withColumns(
            {
                "predicted_temp": drift_df.indoor_temp + drift_df.temp_drift,
                "predicted_abs_humidity": drift_df.indoor_abs_humidity
                + drift_df.abs_humidity_drift,
            }
        )
    )
    is_too_damp = is_damp(F.col("predicted_rh")).alias("too_damp")
    return with_settings(forecast_df, rooms_df).select(
        *forecast_df.columns, is_too_damp
    )
