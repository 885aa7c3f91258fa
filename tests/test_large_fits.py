"""Tests that large training sets are packed into blocks and produce the same trees as MLlib."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from dewline.models import binning, boosting, histogram_trees, one_hour
from tests.build import table
from tests.compare import to_pandas

FEATURE_COLUMNS = ["smooth", "coarse", "mostly_zero", "constant"]
SMALL_ONE_HOUR_SETTINGS = replace(one_hour.BOOSTING_CONFIG, trees=3)


def fail_on_unpacked_fit(monkeypatch):
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("The rows were not packed.")
    )


@pytest.fixture(scope="module")
def rows(spark):
    rng, num_rows = np.random.default_rng(7), 3000
    continuous = rng.normal(size=num_rows)
    discrete = rng.integers(0, 9, num_rows)
    mostly_zero = np.maximum(rng.normal(size=num_rows), 0)
    label = np.sin(continuous) * discrete + mostly_zero + rng.normal(0, 0.1, num_rows)
    matrix = np.stack(
        [continuous, discrete, mostly_zero, np.ones(num_rows), label], axis=1
    )
    return table(
        ", ".join(f"{name} double" for name in [*FEATURE_COLUMNS, "y"]), matrix.tolist()
    )


@pytest.mark.parametrize("min_leaf_rows", [30, 2000])
def test_packed_fit_matches_mllib(rows, monkeypatch, tmp_path, min_leaf_rows):
    config = replace(SMALL_ONE_HOUR_SETTINGS, min_leaf_rows=min_leaf_rows)
    mllib_model = boosting.fit(rows, FEATURE_COLUMNS, "y", config)
    fail_on_unpacked_fit(monkeypatch)
    monkeypatch.setattr(boosting, "PACKED_FROM_ROWS", 1)
    monkeypatch.setattr(histogram_trees, "MIN_ROWS_PER_TASK", 1000)
    boosting.fit(rows, FEATURE_COLUMNS, "y", config).save(str(tmp_path / "model"))
    packed_model = boosting.Model.load(str(tmp_path / "model"))

    predictions = to_pandas(
        mllib_model.predict(packed_model.predict(rows, "packed"), "plain")
    )
    assert list(predictions.packed) == pytest.approx(list(predictions.plain), abs=1e-9)
    assert packed_model.error_by_tree_count(rows) == pytest.approx(
        mllib_model.error_by_tree_count(rows)
    )


def test_large_fit_is_packed_and_trains_each_tree_on_all_rows(spark, monkeypatch):
    fail_on_unpacked_fit(monkeypatch)
    large_df = spark.range(600_000).select(
        F.col("id").alias("x"), (F.col("id") / 1000).alias("y")
    )
    model = boosting.fit(
        large_df, ["x"], "y", replace(SMALL_ONE_HOUR_SETTINGS, max_depth=2)
    )
    gbt = model.stages.stages[-1]
    assert (gbt.getNumTrees, gbt.getStepSize(), gbt.getMinInstancesPerNode()) == (
        3,
        0.05,
        5,
    )
    assert {
        tree._java_obj.rootNode().impurityStats().count() for tree in gbt.trees
    } == {600_000}
    assert model.error_by_tree_count(large_df)[0] == pytest.approx(600 / 16, rel=0.01)


def test_high_cardinality_feature_gets_equal_frequency_bins(spark):
    (edges,) = binning.compute_bin_edges(
        spark.range(400_000).select(F.pow("id", 2)), 100
    )
    assert list(np.sqrt(edges)) == pytest.approx(
        list(range(4000, 400_000, 4000)), abs=40
    )


def test_binning_raises_on_null_value(spark):
    with pytest.raises(PythonException, match="must not be null"):
        binning.packed(
            table("x double, y double", [(None, 1.0)]), [np.zeros(1)]
        ).collect()
