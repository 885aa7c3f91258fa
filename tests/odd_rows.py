"""Synthetic site data covering the edge cases of the queries."""

from datetime import datetime, timedelta
from math import inf, nan

from tests.build import (
    NOW,
    bucket,
    to_epoch_seconds,
    make_message,
    make_raw_row,
    make_response,
    room,
    sensor,
)

TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
BUCKETS_IN_30_DAYS = 30 * 96

_PAYLOADS = [
    None,
    "",
    "[]",
    "17",
    '{"sensor_id":"a","metrics":{"value":1',
    '{"sensor_id":"a","metrics":{"value":1}} and more',
    "{}",
    '{"sensor_id":null,"metrics":{"value":1}}',
    '{"sensor_id":"","metrics":{"value":1}}',
    '{"sensor_id":"a"}',
    '{"sensor_id":"a","metrics":"prüfen"}',
    '{"sensor_id":"a","metrics":[1.50,{"z":1,"y":2}]}',
    '{"sensor_id":"a","timestamp_ingest":"2025-06-31T10:00:00Z"}',
    '{"sensor_id":"a","timestamp_ingest":1751342400}',
    '{"sensor_id":"a","timestamp_ingest":"2025-03-09T02:30:00","metrics":{"value":7.0}}',
    '{"sensor_id":"a","x.y":1,"x":{"y":2,"z":{"z":{"z":{"z":{"z":{"deep":true},"e":{}}}}}}}',
]

MESSAGES = [
    *((-index, 1, NOW, payload) for index, payload in enumerate(_PAYLOADS, 1)),
    make_message(-101, 1, "sensor.bad_temperatur", 20.0),
    make_message(-102, 1, "sensor.bad_temperatur", 20.0),
    make_message(-103, 1, "Bad Feuchtigkeit", 71.0, NOW + MINUTE),
    make_message(-104, 1, "Bad Feuchtigkeit", 72.0, NOW + MINUTE + TICK),
    make_message(-105, 1, "Bad Feuchtigkeit", 73.0, NOW - MINUTE, delay=HOUR + MINUTE),
    make_message(-106, 1, "Bad Feuchtigkeit", 74.0, NOW, delay=HOUR + TICK),
    make_message(-107, 1, "sensor.bad_temperatur", -273.15, NOW, delay=75 * MINUTE),
    make_message(
        -108, 1, "sensor.bad_temperatur", "21.5", NOW, delay=75 * MINUTE + TICK
    ),
    make_message(
        -109,
        2,
        "a_temperatur",
        5,
        datetime(2000, 1, 1),
        delay=NOW - datetime(2000, 1, 1),
    ),
    make_message(-110, 3, "ping", 1),
    make_message(-111, 3, "ping", 1, NOW + 30 * MINUTE),
    make_message(-112, 3, "ping", 1, NOW + 60 * MINUTE + TICK),
    *(
        make_message(-120 - step, 4, "midnight", 1, bucket(-21 + 2 * step))
        for step in range(6)
    ),
]

RAW = [
    *(
        make_raw_row(1, "Sensor.Bad / Feuchtigkeit", value)
        for value in (70, 70, "70.0000004", None)
    ),
    *(
        make_raw_row(1, "odd", value)
        for value in ("7,25", "NaN", "-inf", "", True, [1], "1d", "1e2")
    ),
    *(
        make_raw_row(1, name, 1)
        for name in (None, None, "", "  ", "sensor.", "sensor.sensor.x", "Ä ß!")
    ),
    make_raw_row(1, None, 2),
    make_raw_row(1, "bad_feuchtigkeit", 90, bucket(2) - TICK),
    make_raw_row(1, "bad_feuchtigkeit", 20, bucket(2)),
    make_raw_row(1, "bad_temperatur", 21, bucket(-3)),
    make_raw_row(1, "bad_temperatur", 22, datetime(2099, 1, 1)),
    make_raw_row(1, "bad_temperatur", 23, datetime(2099, 1, 1)),
    (1, NOW, "odd", '{"value":1'),
    (1, NOW, "odd", "21.5"),
]

MART = [
    # Gaps, leading nulls, invalid readings and humidity values near the threshold.
    *sensor(
        1,
        "bad_temperatur",
        [None, 20, None, 21, 85, 21, -273.15, 20, -243.5, 19, 2.675],
        -10,
    ),
    *sensor(
        1,
        "bad_feuchtigkeit",
        {-14: 75, -10: 70, -9: 71, -5: 72, 0: 73, 1: 0, 2: -1, 3: 112},
    ),
    *sensor(1, "bad_batterie", {-60: 99, -50: None, -49: 98, -48: 98, -20: 97}),
    # Mixed-case role keywords, a name matching both roles, and a lamp with the earliest reading.
    *sensor(2, "Z_TEMPERATUR_Feuchtigkeit", [20 + step / 8 for step in range(16)], -55),
    *sensor(2, "a_temperatur", [18] * 30, -54),
    *sensor(
        2, "lampe_color_temp", {-BUCKETS_IN_30_DAYS: 300, 1 - BUCKETS_IN_30_DAYS: 310}
    ),
    # The first non-null humidity arrives after the previous run and is then backward-filled.
    *sensor(3, "t_temperatur", [20, 20, 25, 20, 20, 25.0000000001, *[20] * 30], -70),
    *sensor(3, "t_feuchtigkeit", {-70: None, -40: 80}),
    # Each of these sites is unusable for a different reason.
    *sensor(4, "nur_temperatur", [21]),
    *sensor(5, "leer_temperatur", [None] * 12, -12),
    *sensor(5, "leer_feuchtigkeit", [50] * 12, -12),
    *sensor(6, 'a "quoted", dotted.name', [1, 2]),
    *sensor(7, "alt_temperatur", [20, 21], -2 * BUCKETS_IN_30_DAYS),
    # This site's weather timestamps are not aligned with bucket boundaries.
    *sensor(8, "x_temperatur", [20] * 12, -12),
    *sensor(8, "x_feuchtigkeit", [90] * 12, -12),
]

RESPONSES = [
    make_response(
        -1, 1, [nan, 10.0, None, inf, *[12.0] * 10, 28.0, 28.0, 5.0, nan, 5.0, 5.0], -13
    ),
    make_response(-2, 1, [9.0] * 40, -20),
    make_response(-3, 1, [8.0] * 40, -20, fetched_at=bucket(-12)),
    make_response(-4, 1, [7.0] * 40, -20, fetched_at=bucket(-12) + TICK),
    (
        -5,
        1,
        NOW + HOUR,
        to_epoch_seconds(NOW),
        to_epoch_seconds(bucket(2)),
        [1.0],
        [1.0, 2.0],
        [1.0, 2.0],
    ),
    make_response(
        -6, 2, [15.0 + slot / 4 for slot in range(80)], -60, fetched_at=NOW - HOUR
    ),
    make_response(-7, 3, [15.0] * 90, -75, humidity=nan, fetched_at=NOW - HOUR + TICK),
    make_response(-8, 5, [15.0] * 20, -15),
    make_response(-9, 8, [5.0] * 30, -15, offset=60),
    (
        -10,
        9,
        NOW,
        to_epoch_seconds(NOW),
        to_epoch_seconds(NOW) + 901,
        [1.0, 2.0],
        [1.0, 2.0],
        [1.0, 2.0],
    ),
    (-11, 10, NOW, to_epoch_seconds(NOW), to_epoch_seconds(NOW), [], [], []),
    (
        -12,
        10,
        NOW,
        to_epoch_seconds(bucket(1)),
        to_epoch_seconds(NOW),
        [1.0],
        [1.0],
        [1.0],
    ),
    # A valid response that is one attempt beyond the retry limit.
    *((-20 - attempt, 11, NOW, None, None, None, None, None) for attempt in range(6)),
    make_response(-30, 11, [1.0], fetched_at=NOW - 2 * HOUR),
]

LOCATIONS = [
    (1, 90.0, -180.0, None, None),
    (2, 90.5, 0.0, 7, 1),
    (3, None, 7.0, 0, None),
    (9, nan, 7.0, None, 3),
    (10, 50.0, 7.0, None, None),
    (11, 50.0, 7.0, None, None),
    (12, 50.0, 7.0, None, None),
]

ROOMS = [
    room(1, 1, "bad_temperatur", "bad_feuchtigkeit", cold=True),
    room(2, 1, "bad_temperatur", "bad_feuchtigkeit", wall=0.0, threshold=71.0),
    room(3, 1, None, "bad_feuchtigkeit", cold=True),
    room(4, 1, "bad_temperatur", "missing"),
    room(
        5, 2, "Z_TEMPERATUR_Feuchtigkeit", "Z_TEMPERATUR_Feuchtigkeit", threshold=20.5
    ),
    room(6, 3, "t_temperatur", "t_feuchtigkeit", cold=True),
    room(7, 8, "x_temperatur", "x_feuchtigkeit"),
    room(8, 12, None, None),
]

_DST_TRANSITION = datetime(2025, 3, 30, 4)

FORECAST_LOG = [
    *[(1, bucket(-48), bucket(-10), "bad_temperatur", 20.5, 0.0)] * 2,
    (1, bucket(-48), bucket(-9) + TICK, "bad_temperatur", 20.0, 0.0),
    (1, bucket(-48) - TICK, bucket(-13), "bad_temperatur", 19.0, 0.0),
    (1, bucket(-48) - TICK, bucket(-13) + TICK, "bad_temperatur", 19.0, 0.0),
    (2, _DST_TRANSITION - TICK, _DST_TRANSITION, "a_temperatur", 18.0, 0.0),
    (2, _DST_TRANSITION, _DST_TRANSITION, "a_temperatur", 18.0, 0.0),
    (3, bucket(-200), bucket(-60), "t_temperatur", 21.0, 0.0),
    (3, bucket(200), bucket(200), "t_temperatur", 21.0, 0.0),
]

WINDOW_EVENTS = [
    # Timestamp ties: one contact closes as another opens, and one reports both states at once.
    *[(1, "left", bucket(-30), True)] * 2,
    (1, "left", bucket(-28), False),
    (1, "right", bucket(-28), True),
    (1, "right", bucket(-27), None),
    (1, "right", bucket(-20), False),
    (1, "right", bucket(-20), True),
    (1, "right", bucket(-15) + TICK, False),
    (1, "Right", bucket(-12) - TICK, True),
    (2, "door", datetime(2000, 1, 1), True),
    (2, "door", bucket(-20), False),
    (8, "never opened", NOW, False),
    (99, "unlisted room", NOW, True),
]

TABLES = {
    "raw_sensor_events": MESSAGES,
    "sensor_data": RAW,
    "sensor_mart": MART,
    "weather_responses": RESPONSES,
    "locations": LOCATIONS,
    "rooms": ROOMS,
    "forecast_log": FORECAST_LOG,
    "window_events": WINDOW_EVENTS,
}
