"""UTC timestamp arithmetic that is independent of the session time zone.

Two timestamp types are used. An *instant* is a ``TIMESTAMP``, used in the raw table and the mart. A
*plain* time is a ``TIMESTAMP_NTZ`` holding UTC wall-clock time, used in features and forecasts.
Spark's casts between them depend on the session time zone, so these helpers use epoch offsets.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

BUCKET_SECONDS = 900
HOUR_SECONDS = 3600
DAY_SECONDS = 86400
BUCKETS_PER_HOUR = HOUR // BUCKET
BUCKETS_PER_DAY = DAY // BUCKET

_ISO_ZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_ISO_FULL_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:{_ISO_ZONE_PATTERN})\z"
)
_ISO_PARTS_PATTERN = rf"^(\d{{4}})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?({_ISO_ZONE_PATTERN})?\z"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC, treating naive datetimes as UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def format_run_timestamp(run_time: datetime) -> str:
    """Format ``run_time`` as a path-safe run id that sorts chronologically."""
    return as_utc(run_time).strftime("%Y%m%dT%H%M%S.%fZ")


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``TIMESTAMP`` literal."""
    return F.lit(as_utc(dt))


def plain(dt: datetime) -> Column:
    """Return ``dt`` as a UTC ``TIMESTAMP_NTZ`` literal."""
    return F.lit(as_utc(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def _epoch_ntz() -> Column:
    return plain(datetime.fromtimestamp(0, UTC))


def to_plain(time: Column | str) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), _epoch_ntz())


def plain_from_epoch(seconds: Column | str) -> Column:
    """Convert integer epoch seconds to a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def epoch_seconds(plain_time: Column | str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to integer epoch seconds."""
    return F.unix_timestamp(plain_time)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole seconds for two ``TIMESTAMP_NTZ`` columns."""
    return (end - start).cast("bigint")


def shift_timestamp(time: Column | str, offset: timedelta) -> Column:
    """Add a fixed duration to a ``TIMESTAMP``, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(time) + offset // timedelta(microseconds=1))


def period_start(time: Column | str, duration: timedelta) -> Column:
    """Floor a ``TIMESTAMP`` to the start of its epoch-aligned window of the given ``duration``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(duration // timedelta(microseconds=1)))
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a ``TIMESTAMP``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / DAY_SECONDS).cast("int")
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 datetime as a ``TIMESTAMP`` (UTC if it has no offset), or null if invalid.

    Spark's cast alone would also accept year-only and date-only strings, and would use the session
    time zone when the offset is missing. Short forms are therefore normalized before the cast.
    """
    expanded = F.regexp_replace(text, _ISO_PARTS_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8")
    expanded = F.replace(expanded, F.lit(":."), F.lit(":00."))
    expanded = F.regexp_replace(expanded, r"(\.\d*)\z", "$1Z")
    normalized = F.when(text.rlike(_ISO_FULL_PATTERN), text).when(
        text.rlike(_ISO_PARTS_PATTERN), expanded
    )
    return normalized.try_cast("timestamp")
