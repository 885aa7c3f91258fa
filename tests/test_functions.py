"""Tests for column functions against manually computed values."""

import random
from datetime import UTC, datetime, timedelta
from math import nan

import pytest
from pyspark.sql import functions as F

from dewline.functions import metrics, moisture, names, numbers, times
from tests.build import table
from tests.compare import values

pytestmark = pytest.mark.usefixtures("spark")


def apply(function, data_type, inputs) -> list:
    """Apply the column ``function`` to each input, a scalar or a tuple of ``data_type`` values."""
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    columns = [f"c{index}" for index in range(len(rows[0]))]
    schema = ", ".join(["position int", *(f"{name} {data_type}" for name in columns)])
    df = table(schema, [(position, *row) for position, row in enumerate(rows)])
    result_df = df.select("position", function(*map(F.col, columns)).alias("result"))
    return [result for _, result in values(result_df)]


def assert_function_results(function, data_type, cases: dict) -> None:
    assert dict(zip(cases, apply(function, data_type, cases), strict=True)) == cases


def test_moisture_functions_match_reference_values():
    readings = [(-10.0, 80.0), (0.0, 100.0), (20.0, 50.0), (28.0, 65.0)]
    pressures = apply(
        moisture.saturation_pressure, "double", [temp for temp, _ in readings]
    )
    assert pressures == pytest.approx([2.867696, 6.112, 23.369471, 37.810033], abs=1e-6)
    absolute_humidities = apply(moisture.absolute_humidity, "double", readings)
    assert absolute_humidities == pytest.approx(
        [1.889203, 4.848876, 8.637497, 17.684650], abs=1e-6
    )
    dew_points = apply(moisture.dew_point, "double", readings)
    assert dew_points == pytest.approx([-12.793798, 0, 9.270086, 20.815196], abs=1e-6)


def test_moisture_functions_return_null_for_invalid_inputs():
    invalid_readings = [
        (-243.5, 50.0),
        (-273.15, 50.0),
        (-244.0, 50.0),
        (None, 50.0),
        (20.0, nan),
    ]
    assert apply(moisture.absolute_humidity, "double", invalid_readings) == [None] * 5
    assert (
        apply(moisture.dew_point, "double", [(20.0, 0.0), (20.0, -1.0)]) == [None] * 2
    )


def test_relative_humidity_inverts_absolute_humidity():
    def round_trip(temp, humidity):
        return moisture.relative_humidity(
            temp, moisture.absolute_humidity(temp, humidity)
        )

    readings = [
        (temp, humidity) for temp in range(-30, 90, 7) for humidity in (0, 70, 112)
    ]
    assert apply(round_trip, "double", readings) == pytest.approx(
        [rh for _, rh in readings]
    )


def test_clean_name():
    cases = {
        " Sensor.Küche / Temperatur": "küche_temperatur",
        "sensor.sensor.a": "sensor_a",
        "a__b!": "a_b_",
        "\ta": "_a",
        "Straße 2": "straße_2",
        "sensor.": "",
        None: None,
    }
    assert_function_results(names.clean_name, "string", cases)


def test_parse_number():
    valid_cases = {"7.25": 7.25, "-1e2": -100.0, ".5": 0.5}
    invalid_cases = dict.fromkeys(
        ["7,25", "NaN", "Infinity", "1e999", "1d", "0x1p3", "", None]
    )
    assert_function_results(numbers.parse_number, "string", valid_cases | invalid_cases)


def test_thresholds_are_compared_at_six_decimal_places():
    cases = {(70.0000004, 70.0): False, (70.0000005, 70.0): True, (69.0, 70.0): False}
    assert_function_results(numbers.exceeds, "double", cases | {(None, 70.0): None})
    assert_function_results(
        numbers.reaches, "double", {(0.4999995, 0.5): True, (0.4999994, 0.5): False}
    )


def test_round_prediction_matches_python_round():
    rng = random.Random(1)
    ties = [step / 1000 for step in range(-2995, 30000, 10)]
    inputs = ties + [rng.uniform(-1, 1) * 10 ** rng.randint(-4, 20) for _ in range(500)]
    assert apply(numbers.round_prediction, "double", inputs) == [
        round(x, 2) for x in inputs
    ]


def test_parse_iso():
    noon = datetime(2025, 7, 2, 12)
    valid_inputs = [
        "2025-07-02T12:00:00Z",
        "2025-07-02T14:00:00+02:00",
        "2025-07-02T08:30:00-0330",
        "2025-07-02T12:00:00",
        "2025-07-02T12:00",
        "2025-07-02T13:00+01",
        "20250702T120000Z",
    ]
    invalid_inputs = [
        "",
        "2025",
        "2025-07-02",
        "1751457600",
        "2025-06-31T12:00:00Z",
        "02.07.2025 12:00",
    ]
    subsecond_case = {"2025-07-02T12:00:00.25": noon + timedelta(milliseconds=250)}
    cases = (
        dict.fromkeys(valid_inputs, noon)
        | dict.fromkeys(invalid_inputs)
        | subsecond_case
    )
    assert_function_results(times.parse_iso, "string", cases)


def test_time_functions_ignore_dst_in_session_time_zone():
    dst_dates = [datetime(2025, 3, 9), datetime(2025, 11, 2)]
    timestamps = [day + step * times.BUCKET for day in dst_dates for step in range(32)]
    epoch_seconds = [int(ts.replace(tzinfo=UTC).timestamp()) for ts in timestamps]
    assert apply(times.to_plain, "timestamp", timestamps) == timestamps
    assert apply(times.epoch_seconds, "timestamp_ntz", timestamps) == epoch_seconds
    assert apply(times.plain_from_epoch, "bigint", epoch_seconds) == timestamps
    assert apply(times.utc_date, "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]


def test_bucket_end_is_exclusive():
    cases = {
        datetime(2025, 1, 1, 0, 14, 59, 999999): datetime(2025, 1, 1),
        datetime(2025, 1, 1, 0, 15): datetime(2025, 1, 1, 0, 15),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23, 45),
    }
    assert_function_results(
        lambda ts: times.period_start(ts, times.BUCKET), "timestamp", cases
    )


def test_error_metrics():
    cases = {
        "constant and exact": [(1, 1), (1, 1)],
        "constant and off": [(1, 2), (1, 1)],
        "offset": [(1, 2), (2, 3), (3, 4)],
        "single": [(1, 3)],
    }
    rows = [(case, *pair) for case, pairs in cases.items() for pair in pairs]
    df = table("name string, y double, p double", rows)
    metrics_df = df.groupBy("name").agg(
        metrics.mean_absolute_error(df.y, df.p).alias("mae"),
        metrics.r_squared(df.y, df.p).alias("r2"),
    )
    assert [row[1:] for row in values(metrics_df)] == [
        (0, 1),
        (0.5, 0),
        (1, -0.5),
        (2, None),
    ]
