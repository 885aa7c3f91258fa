"""Test leaf lookup tables and that packed fits aggregate all rows only for the first tree."""

from dataclasses import replace

import numpy as np
import pytest

from dewline.models import binning, boosting, histogram_trees, one_hour
from dewline.models.boosting import fit
from dewline.models.tree_lookup import TreeLookup
from dewline.queries import models
from tests import test_fit_cache, test_packed_queries
from tests.compare import to_pandas

rows = test_fit_cache.rows
sites = test_packed_queries.sites

QUERIES = [
    "humidity_forecast_1h",
    "score_holdout",
    "train_and_evaluate",
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_aggregates_root_histogram_only_once(spark, sites, monkeypatch, name):
    passes = []
    original_summed = histogram_trees._summed

    def fit_three_stumps(df, feature_cols, label, settings):
        return fit(df, feature_cols, label, replace(settings, trees=3, max_depth=1))

    def record_pass(blocks, previous_trees, splits, node_ids):
        passes.append("root" if node_ids == [1] else "child")
        return original_summed(blocks, previous_trees, splits, node_ids)

    monkeypatch.setattr(boosting, "fit", fit_three_stumps)
    monkeypatch.setattr(histogram_trees, "_summed", record_pass)
    getattr(models, name)(spark, sites)
    assert passes == ["root", "child", "child", "child"]


@pytest.mark.parametrize("depths", [[0], [5, 1, 3], [7, 0, 6]])
def test_lookup_matches_tree_traversal(depths):
    rng, trees = np.random.default_rng(3), []
    bins = rng.integers(0, 256, (3, 20_000), np.uint8)
    for depth in depths:
        splits = {
            n: (int(rng.integers(3)), int(rng.integers(255)))
            for n in range(1, 2**depth)
        }
        trees.append(
            (splits, {leaf: rng.normal() for leaf in range(2**depth, 2 * 2**depth)})
        )

    def traverse(row, splits, leaf_values):
        node = 1
        while node in splits:
            node = 2 * node + (row[splits[node][0]] > splits[node][1])
        return leaf_values[node]

    lookup = TreeLookup(trees, 3)
    assert lookup.each(bins).tolist() == [
        [traverse(r, *t) for r in bins.T.tolist()] for t in trees
    ]
    assert lookup.total(bins[:, :0]).tolist() == []


def test_trees_without_splits_predict_constant_label(rows, monkeypatch):
    monkeypatch.setattr(boosting, "PACKED_FROM_ROWS", 1)
    constant_df = rows.selectExpr("a", "b", "2.5d AS y")
    model = boosting.fit(
        constant_df, ["a", "b"], "y", replace(one_hour.BOOSTING_CONFIG, trees=10)
    )
    assert set(to_pandas(model.predict(constant_df, "predicted")).predicted) == {2.5}


def test_arrow_batch_byte_limit_is_restored_after_error(spark):
    with pytest.raises(KeyError), binning.batches_by_row_count(spark):
        raise KeyError
    assert spark.sparkContext.getLocalProperty(binning._ARROW_BATCH_BYTES_KEY) is None
