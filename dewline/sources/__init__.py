"""Sources and sinks: Parquet tables, the sensor topic, SQL databases and the weather service."""
