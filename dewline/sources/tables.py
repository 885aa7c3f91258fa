"""Output table definitions: names, schemas and partitioning."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dewline.functions.times import utc_date
from dewline.operators import (
    dampness,
    mart,
    messages,
    raw,
    ventilation,
    weather,
    weather_history,
)
from dewline.sources.dataset import SCHEMAS

# Number of hash partitions for tables without a time dimension; each may hold many files.
NUM_SHARDS = 16


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived from the table's own columns."""

    column: str
    data_type: str
    value: Callable[[], Column]


@dataclass(frozen=True)
class Table:
    """A Parquet table in a store.

    Most loads and merges affect a few recent days. ``scattered`` marks a table where even a small
    write spans many partitions. ``sorted_by`` is the sort column for rewritten partitions.
    ``regrouped`` repartitions merged rows, which is unnecessary if merges leave most in place.

    ``sink`` names the file sink directory; tables fed by the same stream share it.

    ``fold`` merges base rows and later changes, ordered by the ``change`` column, into the current
    rows. Without it, changes are appended. Rows that fail the ``visible`` predicate are tombstones
    and are filtered out on read.
    """

    name: str
    schema: str
    partitioning: Partitioning | None = None
    scattered: bool = False
    sorted_by: str | None = None
    sink: str | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None
    visible: str | None = None
    regrouped: bool = True

    @property
    def columns(self) -> list[str]:
        """The column names in ``schema``."""
        return StructType.fromDDL(self.schema).names

    @property
    def scan_schema(self) -> str:
        """The DDL schema including the partition column, if any."""
        spec = self.partitioning
        return f"{self.schema}, {spec.column} {spec.data_type}" if spec else self.schema

    def folded(self, versions: DataFrame) -> DataFrame:
        """Merge base rows and changes into the table's current rows."""
        return (self.fold(versions) if self.fold else versions).select(self.columns)


def partition_by_day(timestamp_column: str) -> Partitioning:
    """Partition by the UTC date of a ``TIMESTAMP`` column."""
    return Partitioning("day", "date", lambda: utc_date(timestamp_column))


def partition_by_ntz_day(ntz_column: str) -> Partitioning:
    """Partition by the date of a ``TIMESTAMP_NTZ`` column."""
    return Partitioning("day", "date", lambda: F.col(ntz_column).cast("date"))


def partition_by_shard(*key_columns: str) -> Partitioning:
    """Partition into shards by the hash of ``key_columns``."""
    return Partitioning(
        "shard", "int", lambda: F.pmod(F.hash(*key_columns), F.lit(NUM_SHARDS))
    )


def sum_by_key(*key_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Build a ``fold`` function that groups by ``key_columns`` and sums the value columns."""

    def sum_versions(versions: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in versions.drop(*key_columns, "change").columns
        ]
        return versions.groupBy(*key_columns).agg(*sums)

    return sum_versions


MESSAGE_ARCHIVE = Table(
    "message_archive",
    SCHEMAS["raw_sensor_events"],
    partition_by_day("received_at"),
    sink="archive",
)
RAW = Table(
    "sensor_data", SCHEMAS["sensor_data"], partition_by_day("event_time"), sink="ingest"
)
# The raw table with the arrival time, which is only populated for rows ingested by a stream.
RAW_WITH_RECEIVED_AT = replace(RAW, schema=f"{RAW.schema}, received_at timestamp")
DEDUPLICATED_RAW = Table(
    "sensor_data_unique",
    RAW.schema,
    partition_by_day("event_time"),
    sorted_by="event_time",
)
COMPACTED_RAW = Table(
    "sensor_data_compacted",
    f"{RAW.schema}, copies bigint, conflicting boolean",
    partition_by_day("event_time"),
)
MESSAGE_QUARANTINE = Table(
    "message_quarantine",
    "message_id bigint, site_id bigint, reason string, payload string",
    sink=RAW.sink,
)

# Imported history has only averages, so its value_sum and reading_count are null. origin records
# how a row got its value: 'kept' as imported, 'inserted' as a new row, or 'updated' later.
MART = Table(
    "sensor_mart",
    "site_id bigint, bucket_15min timestamp, clean_sensor_name string, avg_value double, "
    "reading_count bigint, value_sum double, origin string",
    partition_by_day("bucket_15min"),
    fold=mart.fold_buckets,
)
CLOSED_BUCKETS = Table(
    "closed_buckets",
    "site_id bigint, bucket_15min timestamp, clean_sensor_name string, avg_value double, "
    "reading_count bigint",
    partition_by_day("bucket_15min"),
    sink="closed_buckets",
)
BUCKET_TOTALS = Table(
    "bucket_totals",
    "site_id bigint, bucket_15min timestamp, clean_sensor_name string, timing string, "
    "reading_count bigint, value_sum double",
    partition_by_day("bucket_15min"),
    fold=sum_by_key(*mart.MART_KEY, "timing"),
)

WEATHER_REQUESTS = Table("weather_requests", SCHEMAS["locations"])
WEATHER_RESPONSES = Table(
    "weather_responses", SCHEMAS["weather_responses"], partition_by_day("fetched_at")
)
# The latest well-formed response per site, so forecasts need not scan the full response history.
CURRENT_WEATHER = Table(
    "current_weather",
    WEATHER_RESPONSES.schema,
    partition_by_shard("site_id"),
    scattered=True,
    fold=weather.current,
)
WEATHER_QUARANTINE = Table(
    "weather_quarantine",
    f"{WEATHER_RESPONSES.schema}, unreadable_line string, status string",
)
WEATHER = Table(
    "weather",
    "site_id bigint, ts timestamp_ntz, "
    "outdoor_temp double, outdoor_humidity double, solar_radiation double",
)
WEATHER_HISTORY = Table(
    "weather_history",
    f"{WEATHER.schema}, response_id bigint, fetched_at timestamp",
    partition_by_ntz_day("ts"),
    scattered=True,
    fold=weather_history.newest_per_slot,
)

# added_since is the cutoff of the update that added a row; it is null for the initial load.
FEATURES = Table(
    "feature_matrix",
    "site_id bigint, ts timestamp_ntz, temp_sensor string, hum_sensor string, "
    "indoor_temp double, indoor_hum double, "
    "outdoor_temp double, outdoor_humidity double, solar_radiation double, "
    "indoor_abs_humidity double, outdoor_abs_humidity double, "
    "indoor_temp_lag_1h double, indoor_hum_lag_1h double, "
    "target_temp_1h double, target_hum_1h double, added_since timestamp",
    partition_by_ntz_day("ts"),
    regrouped=False,
)
ROOM_TAILS = Table(
    "room_tails",
    "room_id bigint, site_id bigint, ts timestamp_ntz, indoor_temp double, indoor_hum double, "
    "outdoor_temp double, outdoor_humidity double, solar_radiation double",
)
# Sites whose latest per-site model fit has a missing or incomplete result.
SITE_MODEL_PROBLEMS = Table("site_model_problems", "site_id bigint, problem string")
THERMAL_FIT_PROBLEMS = replace(SITE_MODEL_PROBLEMS, name="thermal_fit_problems")

FORECAST_LOG = Table("forecast_log", SCHEMAS["forecast_log"])
SCORED_RUNS = Table("scored_runs", f"{FORECAST_LOG.schema}, input_temp double")
FORECAST_RUNS = Table(
    "forecast_runs",
    "site_id bigint, run_at timestamp_ntz, created_at timestamp_ntz, "
    "target_timestamp timestamp_ntz, room_sensor string, "
    "predicted_temp double, predicted_hum double, attempts bigint",
)
SKIPPED_SITES = Table(
    "skipped_sites", "run_at timestamp_ntz, site_id bigint, status string"
)
FORECAST_TARGETS = Table("forecast_targets", "site_id bigint, room_sensor string")
LIVE_FORECASTS = Table(
    "live_forecasts",
    "site_id bigint, room_sensor string, event_time timestamp, target_timestamp timestamp, "
    "input_temp double, predicted_temp double",
    partition_by_day("event_time"),
    sink="live_forecasts",
)
ALERTS = Table(
    "alerts",
    "room_id bigint, site_id bigint, target_timestamp timestamp_ntz, "
    "indoor_temp double, indoor_abs_humidity double, outdoor_temp double, outdoor_humidity double, "
    "predicted_temp double, predicted_abs_humidity double, predicted_rh double, advice string",
    partition_by_ntz_day("target_timestamp"),
    fold=ventilation.fold_alerts,
    visible="advice <> 'ok'",
)

LATEST_VALUES = Table(
    "latest_values",
    "site_id bigint, clean_sensor_name string, "
    "last_seen timestamp, last_reading double, reading_count bigint",
    partition_by_shard("site_id", "clean_sensor_name"),
    scattered=True,
    fold=raw.merge_latest_values,
)
HUMIDITY_ALERTS = Table(
    "humidity_alerts",
    "room_id bigint, site_id bigint, window_start timestamp, "
    "value_sum double, reading_count bigint, rh_threshold double, raised boolean",
    partition_by_day("window_start"),
    fold=dampness.fold_window_alerts,
)
ROOM_READINGS = Table(
    "room_readings",
    "room_id bigint, sensor_role string, message_id bigint, "
    "received_at timestamp, event_time timestamp, reading double",
    partition_by_day("received_at"),
    sorted_by="received_at",
)
READING_PAIRS = Table(
    "reading_pairs",
    "room_id bigint, temp_message_id bigint, hum_message_id bigint, event_time timestamp, "
    "indoor_temp double, indoor_hum double, abs_humidity double",
    partition_by_day("event_time"),
)
SITE_SESSIONS = Table(
    "site_sessions",
    "site_id bigint, session_start timestamp, session_end timestamp, messages bigint",
    partition_by_day("session_start"),
    fold=messages.daily_sessions,
)
INGEST_COUNTS = Table(
    "ingest_counts",
    "site_id bigint, hour_start timestamp, messages bigint, payload_bytes bigint, "
    "rejected bigint, defaulted_time bigint, late bigint",
    partition_by_day("hour_start"),
    fold=sum_by_key("site_id", "hour_start"),
)
