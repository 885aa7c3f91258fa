"""Envelope normalisation and ingestion monitoring for topic messages.

A sensor sends ``{"timestamp_ingest": ..., "sensor_id": ..., "metrics": {...}}``. A bridge sends the
same envelope under its own id, with the source ``sensor_id`` and ``metrics`` nested in ``metrics``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dewline.functions.times import (
    HOUR,
    parse_iso,
    period_start,
    shift_timestamp,
    utc_date,
)
from dewline.operators.documents import (
    canonical_json_field,
    with_pushdown_barrier,
    json_field,
    with_parsed_json,
)
from dewline.operators.series import with_run_numbers

RAW_COLUMNS = ("site_id", "event_time", "sensor_id", "metric")
SESSION_GAP = timedelta(minutes=30)
DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Accuracy for percentile_approx: the relative rank error is at most 1 / DELAY_ACCURACY.
DELAY_ACCURACY = 5000


def normalise(messages: DataFrame) -> DataFrame:
    """Add the raw table's columns, ``time_stated`` and a rejection ``reason`` to each message.

    Fallbacks apply only to missing or null fields: the event time falls back to ``received_at``,
    the nested id to the outer id, and the nested metrics to the outer metrics and then to the
    string ``null``. ``reason`` is null for valid messages.
    """
    parsed = with_parsed_json(messages, "payload").withColumns(
        {
            "stated_time": json_field("timestamp_ingest"),
            "sensor_id": F.coalesce(
                json_field("metrics.sensor_id"), json_field("sensor_id")
            ),
            "metric": F.coalesce(
                json_field("metrics.metrics"), json_field("metrics"), F.lit("null")
            ),
        }
    )
    payload_ts = F.col("stated_time")
    metric = F.col("metric")
    has_zero_fraction = metric.contains(".0") & metric.rlike(r"\.0(?!\d)")
    canonical = F.coalesce(
        canonical_json_field("metrics.metrics"), canonical_json_field("metrics")
    )
    event_time = F.when(payload_ts.isNull(), F.col("received_at")).otherwise(
        parse_iso(payload_ts)
    )
    resolved = parsed.withColumns(
        {
            "time_stated": payload_ts.isNotNull(),
            "event_time": event_time,
            "metric": F.when(has_zero_fraction, canonical).otherwise(metric),
        }
    )
    reason = (
        F.when(F.col("document").isNull(), "bad_json")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(F.col("sensor_id").isNull(), "no_sensor_id")
        .when(F.col("site_id").isNull(), "no_site")
    )
    validated = resolved.withColumn("reason", reason).drop("document", "stated_time")
    return with_pushdown_barrier(validated, "reason", "event_time", "time_stated")


def filter_accepted(normalised: DataFrame) -> DataFrame:
    """Return the normalised messages that passed validation, with all their columns."""
    return normalised.filter(F.col("reason").isNull())


def to_raw_rows(normalised: DataFrame) -> DataFrame:
    """Project accepted messages to the raw table schema."""
    return filter_accepted(normalised).select(*RAW_COLUMNS)


def filter_rejected(normalised: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their reason and original payload."""
    rejected = normalised.filter(F.col("reason").isNotNull())
    return rejected.select("message_id", "site_id", "reason", "payload")


def compute_hourly_counts(
    messages: DataFrame, late_threshold: timedelta = HOUR
) -> DataFrame:
    """Aggregate volume, rejects, missing timestamps and late arrivals per site and arrival hour."""
    is_accepted = F.col("reason").isNull()
    is_late = F.col("received_at") > shift_timestamp("event_time", late_threshold)
    return (
        normalise(messages)
        .groupBy("site_id", period_start("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias(
                "payload_bytes"
            ),
            F.count("reason").alias("rejected"),
            F.count_if(is_accepted & ~F.col("time_stated")).alias("defaulted_time"),
            F.count_if(is_accepted & is_late).alias("late"),
        )
    )


def compute_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Compute delay quantiles per arrival hour, in seconds from payload timestamp to receipt."""
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / 1e6
    quantiles = F.percentile_approx(
        delay, list(DELAY_QUANTILES.values()), DELAY_ACCURACY
    )
    return (
        filter_accepted(normalise(messages))
        .filter("time_stated")
        .groupBy(period_start("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.max(delay).alias("max_delay"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )


def activity_spans(messages: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate arrivals into at most one span per site and tumbling window of length ``gap``.

    Messages in the same window always share a session, so the resulting sessions are unchanged,
    and the span count of even the busiest site is bounded by the number of windows.
    """
    return (
        messages.groupBy("site_id", period_start("received_at", gap).alias("period"))
        .agg(
            F.min("received_at").alias("session_start"),
            F.max("received_at").alias("session_end"),
            F.count("*").alias("messages"),
        )
        .drop("period")
    )


def merge_spans(
    spans: DataFrame, *partition_cols: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each site's spans into sessions where they overlap or are at most ``gap`` apart.

    Spans that differ in any of ``partition_cols`` are kept separate.
    """
    window = Window.partitionBy("site_id", *partition_cols).orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_run_numbers(
            spans, window, F.col("session_start") <= shift_timestamp(prev_max_end, gap)
        )
        .groupBy("site_id", *partition_cols, "run")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("messages").alias("messages"),
        )
        .drop(*partition_cols, "run")
    )


def daily_sessions(spans: DataFrame) -> DataFrame:
    """Build sessions split at UTC midnight, so that a new span only affects its own day's rows."""
    return merge_spans(spans.withColumn("day", utc_date("session_start")), "day")
