"""DuckDB SQL for the queries that fetch, validate and analyse weather data."""

from dewline.queries.common_sql import AS_OF, SITE_BUCKETS, finite, utc

_NEWEST_FIRST = "ORDER BY fetched_at DESC, response_id DESC"
_HAS_VALID_COORDINATES = (
    "coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false)"
)

VALIDATED_RESPONSES = f"""
SELECT * REPLACE ({utc("fetched_at")} AS fetched_at),
       CASE WHEN end_epoch > start_epoch THEN (end_epoch - start_epoch + 899) // 900 END AS slots,
       CASE WHEN start_epoch IS NULL OR end_epoch IS NULL OR temperature_2m IS NULL
                 OR relative_humidity_2m IS NULL OR direct_radiation IS NULL THEN 'missing_field'
            WHEN slots IS NULL THEN 'bad_range'
            WHEN len(temperature_2m) <> slots OR len(relative_humidity_2m) <> slots
                 OR len(direct_radiation) <> slots THEN 'bad_length'
            ELSE 'ok' END AS status
FROM weather_responses
"""

ALL_SLOTS = f"""
SELECT site_id, make_timestamp((start_epoch + 900 * position) * 1000000) AS ts,
       {finite("temp::DOUBLE")} AS outdoor_temp, {finite("hum::DOUBLE")} AS outdoor_humidity,
       {finite("sun::DOUBLE")} AS solar_radiation, response_id, fetched_at
FROM (SELECT site_id, response_id, fetched_at, start_epoch, unnest(range(slots)) AS position,
             unnest(temperature_2m) AS temp, unnest(relative_humidity_2m) AS hum,
             unnest(direct_radiation) AS sun
      FROM ({VALIDATED_RESPONSES}) WHERE status = 'ok')
"""

LATEST_SLOTS = f"""
SELECT * FROM ({ALL_SLOTS}) QUALIFY row_number() OVER (PARTITION BY site_id, ts {_NEWEST_FIRST}) = 1
"""

WEATHER_SERIES = f"""
SELECT * EXCLUDE (response_id, fetched_at) FROM ({ALL_SLOTS})
QUALIFY rank() OVER (PARTITION BY site_id {_NEWEST_FIRST}) = 1
"""

WEATHER_SOURCE = f"""
WITH replies AS (
    SELECT *, row_number() OVER (PARTITION BY site_id {_NEWEST_FIRST}) AS attempt
    FROM ({VALIDATED_RESPONSES})
), successes AS (
    SELECT site_id, attempt, response_id, slots FROM replies WHERE status = 'ok' AND attempt <= 6
    QUALIFY attempt = min(attempt) OVER (PARTITION BY site_id)
)
SELECT locations.site_id, coalesce(past_days, 90) AS past_days,
       coalesce(forecast_days, 2) AS forecast_days,
       CASE WHEN NOT {_HAS_VALID_COORDINATES} THEN 'bad_location'
            WHEN attempt IS NULL THEN 'failed' ELSE 'ok' END AS status,
       if({_HAS_VALID_COORDINATES}, coalesce(attempt, 6), 0)::INT AS attempts,
       response_id, coalesce(slots, 0) AS weather_rows
FROM locations LEFT JOIN successes ON successes.site_id = locations.site_id AND {_HAS_VALID_COORDINATES}
"""

WEATHER_REFRESH = f"""
WITH saved AS (
    SELECT site_id, response_id,
           (epoch_us({AS_OF}) - epoch_us(fetched_at)) // 1000000 AS age_seconds
    FROM ({VALIDATED_RESPONSES}) WHERE status = 'ok' AND fetched_at <= {AS_OF}
    QUALIFY row_number() OVER (PARTITION BY site_id {_NEWEST_FIRST}) = 1
)
SELECT site_id,
       CASE WHEN age_seconds < 3600 THEN 'reuse'
            WHEN {_HAS_VALID_COORDINATES} THEN 'fetch' ELSE 'skip' END AS action,
       response_id, age_seconds
FROM locations LEFT JOIN saved USING (site_id)
"""

WEATHER_RESPONSE_IMPORT = f"""
SELECT response_id, site_id, status, slots AS expected_slots,
       coalesce(len(list_filter(list_concat(temperature_2m, relative_humidity_2m, direct_radiation),
                                lambda x: x IS NULL OR NOT isfinite(x))), 0) AS missing_values
FROM ({VALIDATED_RESPONSES})
"""

WEATHER_AS_KNOWN = f"""
SELECT indoor.site_id, indoor.ts, response_id, outdoor_temp AS outdoor_temp_1h,
       outdoor_humidity AS outdoor_humidity_1h, solar_radiation AS solar_radiation_1h
FROM ({SITE_BUCKETS}) indoor
JOIN ({ALL_SLOTS}) slot ON slot.site_id = indoor.site_id
 AND slot.ts = indoor.ts + INTERVAL 1 HOUR AND fetched_at <= indoor.ts
QUALIFY row_number() OVER (PARTITION BY indoor.site_id, indoor.ts {_NEWEST_FIRST}) = 1
"""

WEATHER_FORECAST_ERROR = f"""
WITH errors AS (
    SELECT ((epoch_us(ts) - epoch_us(forecast.fetched_at)) // 3600000000)::INT AS lead_hours,
           unnest(['outdoor_temp', 'outdoor_humidity', 'solar_radiation']) AS variable,
           unnest([forecast.outdoor_temp - truth.outdoor_temp,
                   forecast.outdoor_humidity - truth.outdoor_humidity,
                   forecast.solar_radiation - truth.solar_radiation]) AS error
    FROM ({ALL_SLOTS}) forecast JOIN ({LATEST_SLOTS}) truth USING (site_id, ts)
    WHERE ts > forecast.fetched_at AND ts <= truth.fetched_at
)
SELECT variable, lead_hours, count(*) AS pairs, avg(abs(error)) AS mae, avg(error) AS bias
FROM errors WHERE error IS NOT NULL GROUP BY ALL
"""
