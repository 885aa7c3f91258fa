"""Tests that jobs write the expected tables and are idempotent."""

import logging
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dewline.errors import NoDataError
from dewline.functions.times import timestamp_literal
from dewline.models import per_site, registry
from dewline.models.one_hour import ClimateModels
from dewline.operators import features
from dewline.plans import training
from dewline.plans import features as feature_jobs
from dewline.sources import tables
from dewline.sources.dataset import SCHEMAS, Dataset
from tests import climate
from tests.build import (
    NOW,
    add_input_file,
    make_arrow_table,
    bucket,
    make_response,
    sensor,
    table,
)
from tests.climate import SMALL_ONE_HOUR_SETTINGS, SITES
from tests.compare import assert_same_rows, to_pandas, values


def append_input_rows(dataset, table_name, rows):
    add_input_file(
        dataset.folder, table_name, make_arrow_table(SCHEMAS[table_name], rows)
    )


def list_table_files(store, stored_table):
    return set(Path(store.path(stored_table)).glob("day=*/*.parquet"))


@pytest.fixture
def sites(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path / "input"))
    rows_by_table = {
        "sensor_mart": climate.MART,
        "weather_responses": climate.RESPONSES,
        "rooms": climate.ROOMS,
        "locations": [(site, 50.0, 7.0, None, None) for site in SITES],
    }
    for table_name in SCHEMAS:
        append_input_rows(dataset, table_name, rows_by_table.get(table_name, []))
    return dataset


def test_matrix_update_is_incremental_and_idempotent(store, sites):
    since = bucket(-48)
    initial_rows = [row for row in climate.MART if row[1] < since]
    feature_jobs.store_initial_matrix(
        store, table("sensor_mart", initial_rows), sites.responses
    )
    initial_files = list_table_files(store, tables.FEATURES)

    extended_rows = [row for row in climate.MART if row[0] == 1 or row[1] < since]
    # Modify the values of sites without new buckets to detect any recomputation.
    modified_rows = [
        row if row[0] == 1 else (*row[:3], row[3] + 1) for row in extended_rows
    ]
    feature_jobs.update(
        store, table("sensor_mart", modified_rows), sites.responses, since
    )
    expected_df = features.site_training_matrix(
        table("sensor_mart", extended_rows), sites.responses
    )
    assert_same_rows(
        to_pandas(store.read(tables.FEATURES).drop("added_since")),
        to_pandas(expected_df),
    )

    updated_files = list_table_files(store, tables.FEATURES)
    assert len(initial_files - updated_files) == 1
    feature_jobs.update(
        store, table("sensor_mart", modified_rows), sites.responses, since
    )
    assert list_table_files(store, tables.FEATURES) == updated_files


def test_matrix_update_matches_full_rebuild_on_sparse_data(store):
    rng, readings, responses = random.Random(4), [], []
    for site in range(80):
        for sensor_name in ("temperatur", "feuchtigkeit", "batterie"):
            start, non_null_start = rng.choice([-300, -110, -52, -40]), rng.choice(
                [-300, -50, -45]
            )
            bucket_indices = rng.sample(range(start, 0), rng.choice([3, 12, 40]))
            values_by_bucket = {
                n: rng.randint(10, 90) if n >= non_null_start else None
                for n in bucket_indices
            }
            readings += sensor(site, sensor_name, values_by_bucket)
        temps = [rng.choice([None, 5.0, 9.0]) for _ in range(rng.choice([240, 300]))]
        responses.append(make_response(site, site, temps, -300))
    mart_df = table("sensor_mart", readings)
    responses_df = table("weather_responses", responses)

    since = bucket(-48)
    initial_mart_df = table("sensor_mart", [row for row in readings if row[1] < since])
    feature_jobs.store_initial_matrix(store, initial_mart_df, responses_df)
    feature_jobs.update(store, mart_df, responses_df, since)
    stored_df = store.read(tables.FEATURES).drop("added_since")
    assert_same_rows(
        to_pandas(stored_df),
        to_pandas(features.site_training_matrix(mart_df, responses_df)),
    )


def test_scoring_requires_only_the_saved_model(store, sites):
    with pytest.raises(NoDataError, match="train it first"):
        training.forecast_with_saved_model(store, sites.mart, sites.responses)
    training.train_and_save(
        store, sites.mart, sites.responses, NOW, SMALL_ONE_HOUR_SETTINGS
    )
    assert registry.load_latest(store, registry.SITE_TEMPERATURE).features == [
        *features.FEATURES
    ]

    forecasts_df = training.forecast_with_saved_model(
        store, sites.mart, sites.responses
    )
    assert values(forecasts_df, "site_id", "target_timestamp", "predicted_temp") == [
        (site, bucket(3), pytest.approx(17.3 + 2 * site, abs=0.5)) for site in SITES
    ]


def test_evaluation_logs_row_counts_and_model_beats_baseline(sites, caplog):
    append_input_rows(sites, "sensor_mart", sensor(8, "batterie", [1, 2]))
    with caplog.at_level(logging.INFO, "dewline"):
        metrics_df = training.train_and_evaluate(
            sites.mart, sites.responses, SMALL_ONE_HOUR_SETTINGS
        )
    assert (
        "1154 indoor rows and 1440 weather rows gave 1128 feature rows" in caplog.text
    )
    beats_baseline_df = metrics_df.where("mae < baseline_mae")
    assert values(beats_baseline_df, "site_id", "train_rows", "test_rows") == [
        (s, 300, 76) for s in SITES
    ]
    with pytest.raises(NoDataError, match="no training rows"):
        training.train_and_evaluate(sites.mart, sites.responses.limit(0))


def test_unconverged_and_skipped_site_fits_are_recorded(store, sites, monkeypatch):
    monkeypatch.setattr(per_site, "_MAX_STEPS", 1)
    matrix_df = features.site_training_matrix(sites.mart, sites.responses).where(
        "site_id = 1 OR hour(ts) = 0"
    )
    assert values(training.fit_thermal_responses(store, matrix_df), "site_id") == [(1,)]
    problems = values(store.read(tables.THERMAL_FIT_PROBLEMS))
    assert problems == [(1, "not_converged"), (2, "too_few_rows"), (3, "too_few_rows")]


def update_matrix(store, history, sites):
    initial_mart_df = sites.mart.where(
        F.col("bucket_15min") < timestamp_literal(bucket(-48))
    )
    feature_jobs.store_initial_matrix(store, initial_mart_df, sites.responses)
    feature_jobs.update(store, history, sites.responses, bucket(-48))


def evaluate(store, history, sites):
    training.train_and_evaluate(
        history, sites.responses, SMALL_ONE_HOUR_SETTINGS
    ).collect()


# Of the four days of data, the update scans the new 12 hours, then again with a one-day lookback.
@pytest.mark.parametrize(("job", "passes"), [(update_matrix, 0.5), (evaluate, 2)])
def test_job_avoids_redundant_mart_scans(spark, store, sites, job, passes):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean", useArrow=False)
    def count_row(value):
        rows_read.add(1)
        return True

    job(store, sites.mart.where(count_row("avg_value")), sites)
    assert 0 < rows_read.value <= passes * len(climate.MART)
