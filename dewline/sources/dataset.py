"""Readers for input tables, each stored as a Parquet file or directory ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dewline.sources.files import HadoopFileSystem

SCHEMAS = {
    "raw_sensor_events": "message_id bigint, site_id bigint, received_at timestamp, payload string",
    "sensor_data": "site_id bigint, event_time timestamp, sensor_id string, metric string",
    "sensor_mart": (
        "site_id bigint, bucket_15min timestamp, clean_sensor_name string, avg_value decimal(38,10)"
    ),
    "locations": (
        "site_id bigint, latitude double, longitude double, past_days int, forecast_days int"
    ),
    "weather_responses": (
        "response_id bigint, site_id bigint, fetched_at timestamp, "
        "start_epoch bigint, end_epoch bigint, temperature_2m array<float>, "
        "relative_humidity_2m array<float>, direct_radiation array<float>"
    ),
    "rooms": (
        "room_id bigint, site_id bigint, room string, temp_sensor string, hum_sensor string, "
        "is_cold_room boolean, wall_offset_c double, rh_threshold double"
    ),
    "forecast_log": (
        "site_id bigint, created_at timestamp_ntz, target_timestamp timestamp_ntz, "
        "room_sensor string, predicted_temp double, predicted_hum double"
    ),
    "window_events": "room_id bigint, contact_sensor string, event_time timestamp, is_open boolean",
}

# Approximate micro-batch size when processing a backlog. Limits reprocessing after a failure.
BYTES_PER_BATCH = 1 << 30


@dataclass(frozen=True)
class Dataset:
    """Reads the input tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))

    def stream(self, table: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Stream the table's existing and new files, at least one file per micro-batch."""
        if not HadoopFileSystem(self.spark, self.folder).exists(self._path(table)):
            raise FileNotFoundError(f"There is no table {table} in {self.folder}.")
        reader = self.spark.readStream.schema(SCHEMAS[table])
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    @property
    def messages(self) -> DataFrame:
        """Messages from the sensor topic, with their JSON payloads."""
        return self.read("raw_sensor_events")

    @property
    def raw(self) -> DataFrame:
        """The append-only raw table of ingested messages."""
        return self.read("sensor_data")

    @property
    def mart(self) -> DataFrame:
        """Historical 15-minute averages, one row per site, bucket and sensor."""
        return self.read("sensor_mart")

    @property
    def locations(self) -> DataFrame:
        """Each site's coordinates and the number of days of weather data to request."""
        return self.read("locations")

    @property
    def responses(self) -> DataFrame:
        """Saved responses from the weather service."""
        return self.read("weather_responses")

    @property
    def rooms(self) -> DataFrame:
        """Each room's sensors and alert settings."""
        return self.read("rooms")

    @property
    def forecast_log(self) -> DataFrame:
        """Forecasts written by previous scheduled runs."""
        return self.read("forecast_log")

    @property
    def window_events(self) -> DataFrame:
        """Contact sensor events from each room's windows and exterior doors."""
        return self.read("window_events")
