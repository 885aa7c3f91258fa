"""Tests that packed fits rarely re-cache and large fits run serially to limit memory contention."""

import time
from dataclasses import replace
from functools import partial

import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from dewline.models import boosting, histogram_trees, one_hour
from dewline.session import run_concurrently
from tests.compare import to_pandas

FEATURE_COLUMNS = ["a", "b"]


@pytest.fixture
def rows(spark):
    a, b = F.col("id") % 41, F.col("id") % 29
    label = F.sin(a / 5) * b + F.randn(3)
    return spark.range(2000, numPartitions=2).select(
        a.alias("a"), b.alias("b"), label.alias("y")
    )


def test_six_tree_fit_persists_twice_and_matches_mllib(rows, monkeypatch):
    config = replace(one_hour.BOOSTING_CONFIG, trees=6, max_depth=3, min_leaf_rows=200)
    mllib_model = boosting.fit(rows, FEATURE_COLUMNS, "y", config)
    persisted_rdds, original_persist = [], RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda *args: persisted_rdds.append(args[0]) or original_persist(*args),
    )
    monkeypatch.setattr(boosting, "PACKED_FROM_ROWS", 1)
    packed_model = boosting.fit(rows, FEATURE_COLUMNS, "y", config)

    assert [rdd.is_cached for rdd in persisted_rdds] == [False, False]
    predictions = to_pandas(
        mllib_model.predict(packed_model.predict(rows, "packed"), "plain")
    )
    assert list(predictions.packed) == pytest.approx(list(predictions.plain), abs=1e-9)


def test_fits_that_saturate_the_cluster_run_serially(spark, rows, monkeypatch):
    events = []

    def fake_boost(*_):
        events.append("begin")
        time.sleep(2)
        events.append("end")

    monkeypatch.setattr(boosting, "PACKED_FROM_ROWS", 1)
    monkeypatch.setattr(histogram_trees, "_task_count", lambda _, cores: 2 * cores)
    monkeypatch.setattr(histogram_trees, "_boost", fake_boost)
    monkeypatch.setattr(histogram_trees, "_as_model", lambda *_: None)
    fit = partial(boosting.fit, rows, FEATURE_COLUMNS, "y", one_hour.BOOSTING_CONFIG)
    run_concurrently(spark, fit, fit)
    assert events == ["begin", "end", "begin", "end"]
