"""DuckDB SQL for the ingestion queries over topic messages and the raw table."""

from dewline.queries.common_sql import finite, utc

PARSED_MESSAGES = rf"""
WITH documents AS (
    SELECT message_id, site_id, {utc("received_at")} AS received_at, payload,
           CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
    FROM raw_sensor_events
), fields AS (
    SELECT *, doc ->> '$.timestamp_ingest' AS stated,
           coalesce(doc ->> '$.metrics.sensor_id', doc ->> '$.sensor_id') AS sensor_id,
           CASE WHEN (doc ->> '$.metrics.metrics') IS NOT NULL
                THEN (doc -> '$.metrics.metrics') ELSE (doc -> '$.metrics') END AS metrics
    FROM documents
)
SELECT *,
       CASE WHEN stated IS NULL THEN received_at
            WHEN regexp_matches(stated, '^\d{{4}}-\d\d-\d\dT\d\d:\d\d:[\d.]+(Z|[+-][\d:]+)$')
            THEN {utc("TRY_CAST(stated AS TIMESTAMPTZ)")}
            WHEN regexp_matches(stated, '^\d{{4}}-\d\d-\d\dT\d\d:\d\d:[\d.]+$')
            THEN TRY_CAST(stated AS TIMESTAMP) END AS event_time,
       CASE WHEN metrics IS NULL THEN 'null'
            WHEN json_type(metrics) = 'VARCHAR' THEN metrics ->> '$'
            ELSE regexp_replace(json_normalize(metrics), '\.0([,}}\]]|$)', '\1', 'g') END AS metric,
       CASE WHEN doc IS NULL THEN 'bad_json'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN sensor_id IS NULL THEN 'no_sensor_id' END AS reason
FROM fields
"""

ACCEPTED_MESSAGES = f"SELECT * FROM ({PARSED_MESSAGES}) WHERE reason IS NULL"

LANDED_ROWS = (
    f"SELECT site_id, event_time, sensor_id, metric FROM ({ACCEPTED_MESSAGES})"
)

RAW_ROWS = f"SELECT site_id, {utc('event_time')} AS event_time, sensor_id, metric FROM sensor_data"


def parse_raw_rows(raw_sql: str) -> str:
    """Return SQL that adds a normalized sensor name and numeric reading; either may be missing."""
    return rf"""
    SELECT *,
           regexp_replace(regexp_replace(lower(trim(sensor_id, ' ')), '^sensor\.', ''),
                          '[^\pL\pN]+', '_', 'g') AS clean_sensor_name,
           {finite("TRY_CAST(TRY_CAST(metric AS JSON) ->> '$.value' AS DOUBLE)")} AS reading
    FROM ({raw_sql})
    """


def readings(raw_sql: str) -> str:
    """Return SQL that selects raw rows with a non-empty sensor name and a numeric reading."""
    return f"SELECT * FROM ({parse_raw_rows(raw_sql)}) WHERE clean_sensor_name <> '' AND reading NOT NULL"


INGEST_REJECTS = f"""
SELECT message_id, site_id, reason, payload FROM ({PARSED_MESSAGES}) WHERE reason IS NOT NULL
"""

SENSOR_DATA_SINK = f"""
SELECT site_id, event_time::DATE AS event_date, count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added, count(*) AS rows_after
FROM (SELECT *, false AS added FROM ({RAW_ROWS}) UNION ALL SELECT *, true FROM ({LANDED_ROWS}))
GROUP BY ALL
"""

SENSOR_READINGS = f"""
SELECT site_id, event_time, clean_sensor_name, reading FROM ({readings(RAW_ROWS)})
"""

SENSOR_DATA_DEDUP = f"""
SELECT *, count(*) OVER (PARTITION BY site_id, event_time, sensor_id) > 1 AS conflicting
FROM (SELECT *, count(*) AS copies FROM ({RAW_ROWS}) GROUP BY ALL)
"""

SENSOR_CATALOG = f"""
SELECT site_id, clean_sensor_name, count(DISTINCT sensor_id) AS spellings,
       first(sensor_id ORDER BY uses DESC, sensor_id) AS usual_id, count(*) AS row_count,
       count(reading) AS numeric_rows, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM (SELECT *, count(*) OVER (PARTITION BY site_id, sensor_id) AS uses FROM ({parse_raw_rows(RAW_ROWS)}))
WHERE clean_sensor_name <> ''
GROUP BY ALL
"""

PAYLOAD_FIELD_PROFILE = f"""
WITH RECURSIVE nodes AS (
    SELECT message_id, site_id, received_at, NULL::VARCHAR AS field_path, doc::JSON AS node
    FROM ({PARSED_MESSAGES})
    UNION ALL
    SELECT message_id, site_id, received_at, concat_ws('.', field_path, name),
           json_extract(node, '/' || replace(replace(name, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(node)) AS name FROM nodes)
)
SELECT field_path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(node)) END AS json_type,
       count(DISTINCT message_id) AS messages, count(DISTINCT site_id) AS sites,
       min(received_at) AS first_received
FROM nodes
WHERE field_path IS NOT NULL
GROUP BY ALL
"""

MESSAGE_DELAYS = f"""
SELECT date_trunc('hour', received_at) AS hour_start,
       (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay
FROM ({ACCEPTED_MESSAGES})
WHERE stated IS NOT NULL
"""
