"""Builders for small test inputs. Naive datetimes are treated as UTC."""

import json
import uuid
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewline.functions.times import BUCKET, as_utc
from dewline.sources.dataset import SCHEMAS

NOW = datetime(2025, 7, 1, 4)


def bucket(index: float) -> datetime:
    """Return ``NOW`` shifted by ``index`` 15-minute buckets."""
    return NOW + index * BUCKET


def to_epoch_seconds(timestamp: datetime) -> int:
    return int(as_utc(timestamp).timestamp())


def make_arrow_table(schema: str, rows) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def table(schema: str, rows) -> DataFrame:
    """Create a DataFrame; ``schema`` is a DDL string or the name of an input table."""
    ddl = SCHEMAS.get(schema, schema)
    return SparkSession.active().createDataFrame(make_arrow_table(ddl, rows), ddl)


def add_input_file(data_dir, table_name: str, arrow_table: pa.Table) -> None:
    """Add a file to an input table atomically, as the streaming file source requires."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def sensor(site_id: int, sensor_name: str, values, start: int = 0) -> list[tuple]:
    """Build mart rows from consecutive values, or from a mapping of bucket index to value."""
    indexed_values = (
        values.items() if isinstance(values, dict) else enumerate(values, start)
    )
    return [
        (
            site_id,
            bucket(index),
            sensor_name,
            None if value is None else round(Decimal(str(value)), 10),
        )
        for index, value in indexed_values
    ]


def make_response(
    response_id, site_id, temps, start=0, humidity=60.0, fetched_at=NOW, offset=0
) -> tuple:
    """Build a well-formed weather response starting at bucket ``start`` plus ``offset`` seconds."""
    start_epoch = to_epoch_seconds(bucket(start)) + offset
    num_slots = len(temps)
    humidities = humidity if isinstance(humidity, list) else [humidity] * num_slots
    radiation = [float(slot % 7 * 50) for slot in range(num_slots)]
    return (
        response_id,
        site_id,
        fetched_at,
        start_epoch,
        start_epoch + 900 * num_slots,
        temps,
        humidities,
        radiation,
    )


def room(
    room_id,
    site_id,
    temp_sensor="t",
    hum_sensor="h",
    cold=None,
    wall=None,
    threshold=None,
) -> tuple:
    return (
        room_id,
        site_id,
        f"room {room_id}",
        temp_sensor,
        hum_sensor,
        cold,
        wall,
        threshold,
    )


def make_message(
    message_id, site_id, sensor_id, value, event_time=NOW, delay=timedelta(0)
) -> tuple:
    """Build a flat message measured at ``event_time`` and received ``delay`` later."""
    iso_timestamp = as_utc(event_time).isoformat()
    payload = {
        "timestamp_ingest": iso_timestamp,
        "sensor_id": sensor_id,
        "metrics": {"value": value},
    }
    return message_id, site_id, event_time + delay, json.dumps(payload)


def make_raw_row(site_id, sensor_id, value, event_time=NOW) -> tuple:
    return site_id, event_time, sensor_id, json.dumps({"value": value})
