"""Tests that incremental training matrix updates process only the affected rows."""

import pytest
from pyspark.sql import functions as F

from dewline.operators import features
from dewline.queries.features import feature_matrix_incremental
from dewline.sources.dataset import SCHEMAS, Dataset
from tests.build import (
    NOW,
    add_input_file,
    make_arrow_table,
    make_response,
    sensor,
    table,
)
from tests.compare import values


def make_temp_and_humidity_readings(site, bucket_indices) -> list[tuple]:
    values_by_bucket = {index: 20 + index % 7 for index in bucket_indices}
    return sensor(site, "temperatur", values_by_bucket) + sensor(
        site, "feuchtigkeit", values_by_bucket
    )


def make_dataset(spark, folder, readings, responses) -> Dataset:
    for table_name, rows in {
        "sensor_mart": readings,
        "weather_responses": responses,
    }.items():
        add_input_file(folder, table_name, make_arrow_table(SCHEMAS[table_name], rows))
    return Dataset(spark, str(folder))


def test_new_site_does_not_trigger_history_rescan(spark, tmp_path, monkeypatch):
    readings = make_temp_and_humidity_readings(
        1, range(-1000, 12)
    ) + make_temp_and_humidity_readings(2, range(12))
    responses = [make_response(site, site, [5.0] * 1020, -1000) for site in (1, 2)]
    dataset = make_dataset(spark, tmp_path, readings, responses)
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean", useArrow=False)
    def count_row(value):
        rows_read.add(1)
        return True

    monkeypatch.setattr(Dataset, "mart", dataset.mart.filter(count_row("avg_value")))
    new_rows_df = feature_matrix_incremental(spark, dataset.folder, NOW).filter(
        "is_new"
    )
    assert values(new_rows_df.groupBy("site_id").count()) == [(1, 12), (2, 4)]
    # The initial build scans the history twice; the update reads only the last of eleven days.
    assert 2 * 2000 < rows_read.value < 2.2 * len(readings)


EDGE_CASE_READINGS = {
    "no rows": [],
    "no usable site": sensor(1, "batterie", [1, 2], -1),
    "nulls and copies": [
        *make_temp_and_humidity_readings(1, [*range(-300, -280), *range(6)]) * 2,
        *sensor(1, None, {-3: 1, 7: 2}),
        *sensor(2, "temperatur", [20] * 306, -300),
        *sensor(2, "feuchtigkeit", {-300: None, 2: 50}),
        *make_temp_and_humidity_readings(None, range(-20, 6)),
        (1, None, "a_temperatur", 3),
    ],
}


@pytest.mark.parametrize("case", EDGE_CASE_READINGS)
def test_update_matches_full_rebuild_and_is_idempotent_on_edge_cases(
    spark, tmp_path, store, case
):
    responses = [make_response(1, site, [5.0] * 320, -300) for site in (1, 1, 2, None)]
    dataset = make_dataset(spark, tmp_path, EDGE_CASE_READINGS[case], responses)
    updated_rows = values(feature_matrix_incremental(spark, dataset.folder, NOW, store))
    assert [row[:-1] for row in updated_rows] == values(
        features.site_training_matrix(dataset.mart, dataset.responses)
    )
    assert (
        values(feature_matrix_incremental(spark, dataset.folder, NOW, store))
        == updated_rows
    )
