"""Test weather fetching and ingestion without network access."""

import json
from math import inf, nan

from dewline.functions.times import BUCKET
from dewline.operators.roles import materialize_room_spans
from dewline.operators.weather import slice_responses_per_room, build_series
from tests.build import (
    NOW,
    bucket,
    to_epoch_seconds,
    make_response,
    room,
    sensor,
    table,
)
from tests.compare import values


def test_weather_responses_are_sliced_to_room_time_span(spark):
    buckets = {"t": [4], "h": [6], "after": [20], "wrong clock": [-(10**6), 10**6]}
    readings = [
        r
        for name, offsets in buckets.items()
        for r in sensor(1, name, dict.fromkeys(offsets, 20))
    ]
    rooms = [
        room(1, 1),
        room(2, 1, "after", None),
        room(3, 1, "wrong clock"),
        room(4, 1, "a", "b"),
    ]
    spans = materialize_room_spans(
        table("sensor_mart", readings), table("rooms", rooms)
    )
    temps = [float(slot) for slot in range(10)]
    sliced_df = slice_responses_per_room(
        spans, table("weather_responses", [make_response(1, 1, temps)]), 2 * BUCKET
    )

    assert {
        row.room_id: (row.start_epoch, row.temperature_2m)
        for row in sliced_df.collect()
    } == {
        1: (to_epoch_seconds(bucket(2)), temps[2:7]),
        2: (to_epoch_seconds(bucket(10)), []),
        3: (to_epoch_seconds(NOW), temps),
    }
