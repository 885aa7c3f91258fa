"""Raw table transformations: parse readings, deduplicate replays and build the sensor catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.names import clean_name
from dewline.functions.numbers import parse_number
from dewline.operators.documents import (
    with_pushdown_barrier,
    json_field,
    with_parsed_json,
)
from dewline.operators.messages import RAW_COLUMNS

SENSOR_KEY = ("site_id", "clean_sensor_name")
VALUE_PATH = "value"


def with_reading(raw: DataFrame, value_path: str = VALUE_PATH) -> DataFrame:
    """Add ``reading``, parsed from the metric's finite number or numeric string at ``value_path``."""
    extracted = with_parsed_json(raw, "metric").withColumn(
        "reading", json_field(value_path)
    )
    return extracted.withColumn("reading", parse_number(F.col("reading"))).drop(
        "document"
    )


def with_clean_name(raw: DataFrame) -> DataFrame:
    """Add ``clean_sensor_name``, which is null or empty if the sensor ID is invalid."""
    return raw.withColumn("clean_sensor_name", clean_name(F.col("sensor_id")))


def readings(raw: DataFrame, value_path: str = VALUE_PATH) -> DataFrame:
    """Return rows with a valid name and numeric reading in place of ``sensor_id`` and ``metric``.

    Duplicates and outliers are not removed.
    """
    parsed = with_reading(with_clean_name(raw), value_path).drop("sensor_id", "metric")
    is_valid = (F.col("clean_sensor_name") != "") & F.col("reading").isNotNull()
    return with_pushdown_barrier(parsed, "clean_sensor_name", "reading").filter(
        is_valid
    )


def compact(raw: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's occurrence count in ``copies``.

    Rows with different metrics for the same sensor and event time are all kept and flagged as
    ``conflicting``.
    """
    # Use a struct as the join key so that the join is null-safe on the IDs.
    event_key = F.struct("site_id", "event_time", "sensor_id")
    deduplicated = raw.groupBy(*RAW_COLUMNS).agg(F.count("*").alias("copies"))
    keyed = deduplicated.withColumn("moment", event_key)
    # Referencing copies gives both join sides the same subplan, so they share one scan and shuffle.
    has_conflict = F.sum("copies") > F.max("copies")
    conflicts = (
        keyed.groupBy("moment")
        .agg(has_conflict.alias("conflicting"))
        .filter("conflicting")
    )
    return (
        keyed.join(conflicts, "moment", "left")
        .drop("moment")
        .fillna({"conflicting": False})
    )


def flag_new_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with ``is_new`` set on rows appended since ``before``, counting duplicates."""
    combined = after.withColumn("is_old", F.lit(False)).union(
        before.withColumn("is_old", F.lit(True))
    )
    counts = combined.groupBy(after.columns).agg(
        F.count_if(~F.col("is_old")).alias("now"), F.count_if("is_old").alias("earlier")
    )
    exploded = counts.filter("now > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "now"))
    )
    return exploded.select(
        *after.columns, (F.col("copy") > F.col("earlier")).alias("is_new")
    )


def build_sensor_catalog(raw: DataFrame) -> DataFrame:
    """Summarise each sensor's ID variants, total and numeric row counts, and event time range."""
    id_variants = (
        with_reading(raw)
        .groupBy("site_id", "sensor_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count("reading").alias("numeric_rows"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    return (
        with_clean_name(id_variants)
        .filter(F.col("clean_sensor_name") != "")
        .groupBy(*SENSOR_KEY)
        .agg(
            F.count("*").alias("spellings"),
            F.min_by("sensor_id", F.struct(-F.col("row_count"), "sensor_id")).alias(
                "usual_id"
            ),
            F.sum("row_count").alias("row_count"),
            F.sum("numeric_rows").alias("numeric_rows"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def latest_values(raw: DataFrame) -> DataFrame:
    """Return each sensor's latest reading by event time, along with its reading count."""
    per_reading = readings(raw).select(
        *SENSOR_KEY,
        F.col("event_time").alias("last_seen"),
        F.col("reading").alias("last_reading"),
        F.lit(1).alias("reading_count"),
    )
    return merge_latest_values(per_reading)


def merge_latest_values(partial: DataFrame) -> DataFrame:
    """Merge partial :func:`latest_values` results, breaking timestamp ties by largest reading."""
    latest = F.max(F.struct("last_seen", "last_reading"))
    return partial.groupBy(*SENSOR_KEY).agg(
        latest["last_seen"].alias("last_seen"),
        latest["last_reading"].alias("last_reading"),
        F.sum("reading_count").alias("reading_count"),
    )
