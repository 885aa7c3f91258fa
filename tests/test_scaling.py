"""Test query plan efficiency with automatic broadcast joins disabled and data skewed to one site."""

import re

import pytest
from dewline.operators import features, mart, recent_history
from dewline.sources.dataset import SCHEMAS, Dataset
from tests.build import (
    NOW,
    add_input_file,
    make_arrow_table,
    make_response,
    room,
    sensor,
)

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def estate(spark, tmp_path_factory):
    """Yield a dataset of one site with 80 rooms, with auto-broadcast and AQE disabled."""
    folder = tmp_path_factory.mktemp("estate")
    room_ids = range(80)
    wave = [20 + index % 9 for index in range(200)]
    tables = {
        "sensor_mart": [
            row
            for n in room_ids
            for role in "th"
            for row in sensor(1, f"{role}{n}", wave)
        ],
        "rooms": [room(n, 1, f"t{n}", f"h{n}") for n in room_ids],
        "weather_responses": [make_response(1, 1, wave)],
    }
    for name, rows in tables.items():
        add_input_file(folder, name, make_arrow_table(SCHEMAS[name], rows))
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield Dataset(spark, str(folder))
    for key in LARGE_DATA_CONF:
        spark.conf.unset(key)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fills_lags_and_targets_share_one_sort(estate):
    plan = get_executed_plan(
        features.site_training_matrix(estate.mart, estate.responses)
    )
    assert len(re.findall(r"Sort \[site_id\S+ ASC NULLS FIRST, ts", plan)) == 1


def test_scan_uses_lookback_predicate_pushdown_and_column_pruning(estate):
    plan = get_executed_plan(
        recent_history.get_timeline_extents(mart.filter_recent(estate.mart, NOW))
    )
    assert "GreaterThan(bucket_15min" in plan
    assert "ReadSchema: struct<site_id:bigint,bucket_15min:timestamp>" in plan
