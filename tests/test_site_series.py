"""Test that site series are shuffled in packed chunks and unpacked without data loss."""

from collections import Counter
from datetime import datetime

from dewline.operators import features, roles
from tests import test_scaling
from tests.build import bucket, sensor, table
from tests.test_scaling import get_executed_plan

estate = test_scaling.estate


def test_no_shuffle_after_buckets_are_exploded(estate):
    plan = get_executed_plan(
        features.site_training_matrix(estate.mart, estate.responses)
    )
    downstream_plan, explode_node, _ = plan.partition("Generate explode")
    assert explode_node
    assert "Exchange" not in downstream_plan


def test_site_series_handles_gaps_duplicates_and_irregular_timestamps(spark):
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    temps = {offset: 20.0 + offset for offset in (-9, -1, 0, 0.5, 7, 8, 30)}
    readings = [
        *sensor(1, "t", temps) * 2,
        *sensor(1, "h", {3: None, 4: 55}),
        *sensor(1, "battery", {5: 99}),
        *sensor(2, "t", [1]),
        *sensor(3, "both", [2]),
        *sensor(None, "t", [3]),
        (1, pre_epoch_ts, "t", 4),
        (1, None, "t", 6),
        (1, None, None, 5),
    ]
    selected_sensors = table(
        "site_id bigint, temp_sensor string, hum_sensor string",
        [(1, "t", "h"), (3, "both", "both")],
    )
    expected = [
        *((1, bucket(offset), temp, None) for offset, temp in temps.items()),
        (1, bucket(3), None, None),
        (1, bucket(4), None, 55.0),
        (1, bucket(5), None, None),
        (2, bucket(0), None, None),
        (3, bucket(0), 2.0, 2.0),
        (None, bucket(0), None, None),
        (1, pre_epoch_ts, 4.0, None),
        (1, None, 6.0, None),
    ]
    result = roles.build_site_series(
        table("sensor_mart", readings), selected_sensors, roles.CLIMATE_ROLES
    )
    assert result.columns == ["site_id", "ts", "indoor_temp", "indoor_hum"]
    assert Counter(map(tuple, result.collect())) == Counter(expected)
