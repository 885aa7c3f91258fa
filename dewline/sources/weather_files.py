"""Read and write weather response archives in JSON Lines format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.sources.dataset import SCHEMAS

CORRUPT_RECORD_COLUMN = "unreadable_line"


def write_archive(responses: DataFrame, path: str) -> None:
    """Write responses to a new directory, preserving microseconds, nulls, NaN and infinities."""
    responses.write.option("timeZone", "UTC").json(
        path, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read responses, capturing corrupt records in the ``unreadable_line`` column."""
    reader = spark.read.schema(
        f"{SCHEMAS['weather_responses']}, {CORRUPT_RECORD_COLUMN} string"
    )
    return reader.option("timeZone", "UTC").json(
        path, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    )


def is_valid_record() -> Column:
    """Return a predicate for parsed records that have a response id, site id and fetch time."""
    has_ids = F.col("response_id").isNotNull() & F.col("site_id").isNotNull()
    return (
        F.col(CORRUPT_RECORD_COLUMN).isNull()
        & has_ids
        & F.col("fetched_at").isNotNull()
    )
