"""Room climate, mold risk and ventilation queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import contacts, dampness, discovery, rooms, ventilation
from dewline.operators.mart import filter_recent
from dewline.queries import AS_OF
from dewline.session import materialize
from dewline.sources.dataset import Dataset


def room_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute vapor pressures, absolute humidity and dew point per room and bucket."""
    dataset = Dataset(spark, folder)
    return rooms.compute_conditions(dataset.mart, dataset.rooms).drop("measured_hum")


def mold_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Generate alerts where the persistence forecast exceeds a room's humidity threshold."""
    dataset = Dataset(spark, folder)
    forecasts_df = dampness.no_change_forecast(
        rooms.compute_conditions(dataset.mart, dataset.rooms)
    )
    return dampness.mold_alerts(forecasts_df, dataset.rooms)


def mold_alert_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Count mold alert hits, false alarms and misses per room."""
    dataset = Dataset(spark, folder)
    return dampness.alert_scores(
        rooms.compute_conditions(dataset.mart, dataset.rooms), dataset.rooms
    )


def mold_risk_ranking(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank rooms by their time above the humidity threshold in the last 30 days."""
    dataset = Dataset(spark, folder)
    return dampness.ranking(
        materialize(
            dampness.exposure(filter_recent(dataset.mart, as_of), dataset.rooms)
        )
    )


def humidity_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find contiguous periods in which a room stayed above its humidity threshold."""
    dataset = Dataset(spark, folder)
    return dampness.episodes(dataset.mart, dataset.rooms)


def wall_dampness_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily duration of mold risk and condensation on each room's coldest wall."""
    dataset = Dataset(spark, folder)
    return dampness.wall_dampness(
        rooms.compute_conditions(dataset.mart, dataset.rooms), dataset.rooms
    )


def humidity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate humidity percentiles per site to help set alert thresholds."""
    return dampness.humidity_quantiles(Dataset(spark, folder).mart)


def airing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Detect likely ventilation events from drops in room temperature and humidity."""
    dataset = Dataset(spark, folder)
    return rooms.detect_airing_events(
        rooms.compute_conditions(dataset.mart, dataset.rooms)
    )


def airing_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return the room climate change and preceding advice for each recorded ventilation period."""
    dataset = Dataset(spark, folder)
    periods_df = materialize(contacts.ventilation_periods(dataset.window_events))
    ventilated_rooms_df = contacts.ventilated_rooms(periods_df, dataset.rooms)
    buckets_df = contacts.comparison_buckets(periods_df)
    conditions_df = ventilation.conditions_with_advice(
        dataset.mart, ventilated_rooms_df, dataset.responses, at=buckets_df
    )
    return contacts.ventilation_effects(periods_df, dataset.rooms, conditions_df)


def room_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Infer rooms by pairing sensor names, to find rooms not yet configured for alerts."""
    dataset = Dataset(spark, folder)
    return discovery.compare_with_settings(
        discovery.discover_rooms(dataset.mart), dataset.rooms
    )


def condensation_shield(spark: SparkSession, folder: str) -> DataFrame:
    """Flag when ventilating a cold room must be blocked to prevent wall condensation."""
    dataset = Dataset(spark, folder)
    return ventilation.condensation_shield(
        dataset.mart, dataset.rooms, dataset.responses
    )


def ventilation_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to ventilate, for every room and bucket."""
    dataset = Dataset(spark, folder)
    return ventilation.advise_on_conditions(
        dataset.mart, dataset.rooms, dataset.responses
    )


def advice_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return only the changes in each room's advice, to avoid duplicate notifications."""
    return ventilation.notifications(ventilation_advice(spark, folder))


def advice_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Measure compliance: whether and how soon a room was ventilated after each notification."""
    return ventilation.follow_up(
        advice_notifications(spark, folder), airing_events(spark, folder)
    )


def ventilation_windows(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find weather forecast periods in which ventilation would reduce each room's humidity."""
    dataset = Dataset(spark, folder)
    return ventilation.drying_windows(
        dataset.mart, dataset.rooms, dataset.responses, as_of
    )
