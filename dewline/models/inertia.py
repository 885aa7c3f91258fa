"""Thermal inertia of rooms: lagged correlation with the weather and exponential smoothing."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.numbers import COMPARISON_DECIMALS
from dewline.functions.times import BUCKET
from dewline.operators import roles, series, weather
from dewline.operators.mart import filter_measured, with_naive_timestamp
from dewline.operators.rooms import ROOM_KEY, join_rooms_by_sensor

MAX_LAG = timedelta(hours=6)
MIN_PAIRS = 96
# Indoor temperatures outside this range, in degrees Celsius, are treated as sensor faults.
VALID_TEMP_RANGE = (5, 40)
ALPHA_PERCENTS = (20, 50, 80)


def thermal_lag(
    mart_df: DataFrame,
    rooms_df: DataFrame,
    responses_df: DataFrame,
    max_lag: timedelta = MAX_LAG,
    min_pairs: int = MIN_PAIRS,
) -> DataFrame:
    """Find the lag that maximizes each room's correlation with the outdoor temperature.

    Each reading is joined to the weather once. Lagged values are read from the joined array and
    aggregated in the same task, so the shuffle does not grow with the number of lags.
    """
    max_lag_buckets = max_lag // BUCKET
    valid_df = filter_measured(mart_df).filter(
        F.col("avg_value").between(*VALID_TEMP_RANGE)
    )
    temps_df = with_naive_timestamp(
        join_rooms_by_sensor(valid_df, rooms_df, "temp_sensor")
    )
    weather_df = weather.slice_responses_per_room(
        roles.materialize_room_spans(mart_df, rooms_df),
        weather.current(responses_df),
        max_lag,
    )
    indoor = F.col("avg_value")
    outdoor = F.col("outdoor_temp")
    pairs_df = (
        temps_df.join(weather_df.hint("merge"), "room_id")
        .withColumn("position", weather.slot_index("ts"))
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag_buckets))))
        .withColumn(
            "outdoor_temp", weather.value_at("outdoor_temp", F.expr("position - lag"))
        )
        .filter(outdoor.isNotNull())
    )

    stddev_product = F.sqrt(F.var_pop(indoor) * F.var_pop(outdoor))
    correlations_df = pairs_df.groupBy(*ROOM_KEY, "lag").agg(
        F.try_divide(F.covar_pop(indoor, outdoor), stddev_product).alias("correlation"),
        F.count("*").alias("pairs"),
        ((F.min(indoor) < F.max(indoor)) & (F.min(outdoor) < F.max(outdoor))).alias(
            "both_vary"
        ),
    )
    candidates_df = correlations_df.filter(
        F.col("both_vary") & (F.col("pairs") >= min_pairs)
    ).withColumns(
        {
            "closeness": F.round("correlation", COMPARISON_DECIMALS),
            "promptness": -F.col("lag"),
        }
    )
    lag_minutes = F.col("lag") * (BUCKET // timedelta(minutes=1))
    best_lag_df = series.latest(candidates_df, ["room_id"], ["closeness", "promptness"])
    return best_lag_df.select(
        *ROOM_KEY, lag_minutes.alias("lag_minutes"), "correlation", "pairs"
    )


def exponential_smoothing(
    mart_df: DataFrame,
    rooms_df: DataFrame,
    alpha_percents: Sequence[int] = ALPHA_PERCENTS,
) -> DataFrame:
    """Forecast each room's next temperature by exponential smoothing and report the historical MAE.

    The recurrence runs over a single sensor's values, which are bounded at 35,040 per year.
    """
    time_ordered_values = F.sort_array(
        F.collect_list(F.struct("bucket_15min", "avg_value"))
    )["avg_value"]
    history_df = (
        join_rooms_by_sensor(filter_measured(mart_df), rooms_df, "temp_sensor")
        .groupBy(*ROOM_KEY)
        .agg(time_ordered_values.alias("values"), F.count("*").alias("buckets"))
        .filter(F.col("buckets") >= 2)
        .withColumn("alpha_percent", F.explode(F.lit(list(alpha_percents))))
    )

    def update_state(state: Column, value: Column) -> Column:
        error = value - state["level"]
        return F.struct(
            (state["level"] + F.col("alpha_percent") / 100 * error).alias("level"),
            (state["missed"] + F.abs(error)).alias("missed"),
        )

    initial_state = F.struct(
        F.col("values")[0].alias("level"), F.lit(0.0).alias("missed")
    )
    return history_df.withColumn(
        "final", F.aggregate("values", initial_state, update_state)
    ).select(
        *ROOM_KEY,
        "alpha_percent",
        "buckets",
        F.col("final.level").alias("predicted_temp"),
        F.round(F.col("final.missed") / (F.col("buckets") - 1), 9).alias("mae"),
    )
