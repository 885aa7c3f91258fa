"""Test small cases against hand-calculated results, independently of the reference SQL."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from dewline.models import inertia
from dewline.operators import (
    discovery,
    features,
    mart,
    sensor_health,
    weather_history,
    wide,
)
from dewline.operators.rooms import compute_conditions
from tests.build import NOW, bucket, make_response, room, sensor, table
from tests.compare import values

pytestmark = pytest.mark.usefixtures("spark")

# Neither sensor has readings in buckets 6 and 7.
READINGS_WITH_GAPS = [
    *sensor(1, "temperatur", {1: 20, 3: 20.5, 4: 21, 8: 22, 10: 22.5, 11: 23, 13: 24}),
    *sensor(
        1, "feuchtigkeit", {offset: 50 for offset in range(14) if offset not in (6, 7)}
    ),
]


@pytest.fixture
def gappy_site():
    return table("sensor_mart", READINGS_WITH_GAPS), table(
        "weather_responses", [make_response(1, 1, [5.0] * 14)]
    )


def test_lags_and_targets_use_row_offsets(gappy_site):
    matrix = features.site_training_matrix(*gappy_site)
    assert values(
        matrix, "ts", "indoor_temp", "indoor_temp_lag_1h", "target_temp_1h"
    ) == [
        (bucket(4), 21, 20, 22.5),
        (bucket(5), 21, 20, 23),
        (bucket(8), 22, 20, 23),
        (bucket(9), 22, 20.5, 24),
    ]


def test_dense_grid_targets_use_time_offsets(gappy_site):
    matrix = features.training_matrix(features.build_dense_site_features(*gappy_site))
    targets = enumerate([22, 22, 22.5, 23, 23, 24], start=4)
    assert values(matrix, "ts", "target_temp_1h") == [
        (bucket(n), temp) for n, temp in targets
    ]


def test_lookback_excludes_lower_bound_and_keeps_future_rows():
    mart_df = table("sensor_mart", sensor(1, "t", {-2880: 1, -2879: 2, 5: 3}))
    assert values(mart.filter_recent(mart_df, NOW), "avg_value") == [(2,), (3,)]


def test_pivot_rejects_duplicate_rows_for_selected_sensor():
    mart_df = table("sensor_mart", sensor(1, "a.b", [1]) + sensor(1, "c", [None]) * 2)
    assert tuple(wide.pivot(mart_df, ["a.b"]).first()) == (1, NOW, 1.0, 2)
    with pytest.raises(
        SparkRuntimeException, match="several rows for sensor c of site 1"
    ):
        wide.pivot(mart_df, ["a.b", "c"]).count()


def test_stuck_run_and_spike_detection_use_full_decimal_precision():
    low = "10000000.0000000001"
    high = "10000000.0000000002"
    runs = sensor(1, "temperatur", [low, high] * 15) + sensor(
        2, "temperatur", [high] * 24
    )
    assert values(
        sensor_health.detect_stuck_runs(table("sensor_mart", runs)), "site_id"
    ) == [(2,)]

    peaks = [
        ("10000005.0000000002", low),
        ("10000005.0000000001", low),
        ("-2.5000000001", 2.5),
    ]
    rows = [
        row
        for site, (peak, baseline) in enumerate(peaks)
        for row in sensor(
            site, "temperatur", [baseline, baseline, peak, baseline, baseline]
        )
    ]
    assert values(
        sensor_health.detect_spikes(table("sensor_mart", rows)), "site_id"
    ) == [(0,), (2,)]


def test_masked_spike_is_forward_filled_in_labels():
    temps = [20, 20, 20, 20, 21, 21, 22, 23, 85, 23, 24]
    mart_df = table(
        "sensor_mart", sensor(1, "temperatur", temps) + sensor(1, "feuchtigkeit", [50])
    )
    responses = table("weather_responses", [make_response(1, 1, [5.0] * 11)])
    matrix = features.site_training_matrix(
        sensor_health.mask_spikes(mart_df), responses
    )
    labels = values(matrix, "ts", "target_temp_1h")
    assert labels == [(bucket(4), 23), (bucket(5), 23), (bucket(6), 24)]


def test_rooms_are_discovered_from_sensor_names_and_compared_with_settings():
    names = [
        "bad_temperatur",
        "bad_feuchtigkeit",
        "Gäste_WC_Temperatur",
        "gäste_wc_feuchtigkeit_2",
    ]
    names += [
        "temperatur",
        "luftfeuchtigkeit",
        "temperatur_2_temperatur_feuchtigkeit",
        "batterie",
    ]
    rows = [row for name in names for row in sensor(1, name, [None])]
    history = table("sensor_mart", rows + sensor(1, "bad_a-temperatur", [20], start=1))
    settings = [
        room(4, 1, names[0], None),
        room(5, 1, *names[:2]),
        room(6, 1, "other", names[3]),
    ]
    discovered_rooms = discovery.discover_rooms(history)
    assert values(
        discovery.compare_with_settings(discovered_rooms, table("rooms", settings))
    ) == [
        (1, "", *names[4:6], "new", None),
        (1, "bad", *names[:2], "configured", 5),
        (1, "gäste_wc", *names[2:4], "differs", 6),
        (1, "temperatur_2", names[6], None, "incomplete", None),
    ]


def test_weather_join_is_point_in_time_and_forecast_errors_use_later_responses():
    first = make_response(1, 1, [10.0 + slot for slot in range(8)])
    second = make_response(2, 1, [12.0] * 8, fetched_at=bucket(2))
    responses = table("weather_responses", [first, second])
    joined = weather_history.join_point_in_time_weather(
        table("sensor_mart", sensor(1, "t", [0] * 6, -1)), responses
    )
    assert values(joined, "ts", "response_id", "outdoor_temp_1h") == [
        (NOW, 1, 14),
        (bucket(1), 1, 15),
        (bucket(2), 2, 12),
        (bucket(3), 2, 12),
    ]
    # The first response forecast 11 and 12 for the two slots that the second then reported as 12.
    errors = weather_history.compute_forecast_errors(responses).filter(
        "variable = 'outdoor_temp'"
    )
    assert values(errors) == [("outdoor_temp", 0, 2, 0.5, -0.5)]


def test_thermal_lag_recovers_known_delay():
    outdoor_temps = [
        float(value) for value in random.Random(1).choices(range(30), k=130)
    ]
    lagged_df = table(
        "sensor_mart",
        sensor(1, "t", [15 + value / 10 for value in outdoor_temps[:100]], 7),
    )
    responses = table("weather_responses", [make_response(1, 1, outdoor_temps)])
    result = inertia.thermal_lag(lagged_df, table("rooms", [room(1, 1)]), responses)
    assert values(result) == [(1, 1, 105, pytest.approx(1), 100)]
