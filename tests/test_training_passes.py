"""Test that training queries avoid redundant sorts and cache blocks in deserialized form."""

import re

import pytest
from pyspark import RDD
from pyspark.sql import DataFrameWriter

from dewline.operators import series
from dewline.queries import models, steps
from tests import test_packed_queries
from tests.build import bucket, table
from tests.test_scaling import get_executed_plan

sites = test_packed_queries.sites

SORT_BY_TIME_PATTERN = r"Sort \[(?:site|room)_id\S+ ASC NULLS FIRST, ts#"
# (query name, expected number of sorts by timestamp)
QUERIES = [
    ("ventilation_alert_job", 1),
    ("fetch_and_train_job", 1),
    ("humidity_forecast_1h", 1),
    ("feature_importance", 1),
    ("train_temp_1h", 1),
    ("score_holdout", 1),
    ("hyperparameter_search", 1),
    ("train_and_evaluate", 1),
    ("unventilated_drift_forecast", 2),
    ("saved_model_forecast", 2),
]


@pytest.mark.parametrize(("name", "sorts"), QUERIES)
def test_query_avoids_redundant_sorts_and_decompression(
    spark, sites, monkeypatch, name, sorts
):
    plans, storage_levels = [], []
    original_write = DataFrameWriter.parquet
    original_persist = RDD.persist

    def record_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda *args: storage_levels.append(args[1]) or original_persist(*args),
    )
    query = getattr(models, name, None) or getattr(steps, name)
    plans.append(get_executed_plan(query(spark, sites)))

    assert len(re.findall(SORT_BY_TIME_PATTERN, "".join(plans))) == sorts
    assert {level.deserialized for level in storage_levels} == {True}


def test_latest_preserves_nulls_without_sorting(spark):
    readings = [
        (1, bucket(2), None),
        (1, bucket(1), 5.0),
        (1, None, 6.0),
        (None, None, 7.0),
    ]
    df = table("room_id bigint, ts timestamp_ntz, value double", readings * 2)
    latest_df = series.latest(df, ["room_id"])
    assert "Sort" not in get_executed_plan(latest_df)
    assert latest_df.orderBy("room_id").collect() == [
        (None, None, 7.0),
        (1, bucket(2), None),
    ]
