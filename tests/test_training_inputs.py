"""Test that training queries materialize only required columns and avoid redundant scans."""

import pytest
from pyspark.sql import DataFrameWriter

from dewline.operators.features import FEATURES, TARGETS
from dewline.queries import models
from tests import test_packed_queries
from tests.test_scaling import get_executed_plan

sites = test_packed_queries.sites


@pytest.fixture
def stored(monkeypatch):
    """Record every DataFrame written to Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


def test_drift_forecast_materializes_only_required_columns(spark, sites, stored):
    models.unventilated_drift_forecast(spark, sites)
    history_cols, training_cols = (
        set(df.columns) for df in stored if "indoor_temp" in df.columns
    )
    assert training_cols == {*FEATURES, *TARGETS}
    assert history_cols == training_cols | {"room_id", "site_id", "ts", "indoor_hum"}


def test_sensor_selection_runs_once_for_training_and_forecasting(spark, sites, stored):
    forecasts = models.saved_model_forecast(spark, sites)
    assert sum("min_by" in get_executed_plan(df) for df in [*stored, forecasts]) == 1
