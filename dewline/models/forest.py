"""Vectorized scoring and evaluation of boosted trees on large datasets, in blocks of rows."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.models import binning
from dewline.models.tree_lookup import Splits, TreeLookup

ROWS_PER_BLOCK = 10_000

# Maps each node ID to its row count and mean target.
Nodes = dict[int, tuple[float, float]]


def leaf_contributions(splits: Splits, nodes: Nodes, weight: float) -> dict[int, float]:
    """Return each leaf's weighted contribution to the prediction."""
    return {
        node: weight * mean for node, (_, mean) in nodes.items() if node not in splits
    }


@dataclass(frozen=True, eq=False)
class Forest:
    """Weighted trees that split at bin ``edges``. Input columns are doubles, with the label last."""

    trees: list[tuple[Splits, Nodes]]
    weights: list[float]
    edges: list[np.ndarray]

    def prediction(self, feature_cols: Sequence[Column]) -> Column:
        """Build the prediction from double columns. As in MLlib, null and NaN are rejected."""
        lookup, edges = self._lookup(), self.edges

        @F.arrow_udf("double")
        def predict_udf(*columns: pa.Array) -> pa.Array:
            bins = binning.bin_features(edges, binning.to_matrix(columns))
            blocks = np.split(
                bins, range(ROWS_PER_BLOCK, bins.shape[1], ROWS_PER_BLOCK), axis=1
            )
            # Sum tree by tree so that floating-point rounding does not depend on the block size.
            return pa.array(
                np.concatenate([sum(lookup.each(block)) for block in blocks])
            )

        return predict_udf(*feature_cols)

    def error_by_tree_count(self, df: DataFrame) -> list[float]:
        """Return the mean absolute error after each boosting iteration, or NaNs for empty input."""
        lookup = self._lookup()

        def predict_staged(bins: np.ndarray) -> np.ndarray:
            return np.stack(list(accumulate(lookup.each(bins))))

        errors = self._mean_errors(df, binning.finite_matrices, predict_staged)
        return errors or [np.nan] * len(self.trees)

    def masked_errors(self, df: DataFrame, mask_values: Sequence[float]) -> list[float]:
        """Return the unmasked MAE, then the MAE with each feature in turn set to its mask value."""
        lookup = self._lookup()
        mask_bins = binning.bin_features(self.edges, mask_values)

        def predict_masked(bins: np.ndarray) -> np.ndarray:
            variants = np.repeat(bins[None], 1 + len(bins), axis=0)
            for feature, mask_bin in enumerate(mask_bins):
                variants[1 + feature, feature] = mask_bin
            return np.stack([lookup.total(variant) for variant in variants])

        return self._mean_errors(df, binning.matrices, predict_masked)

    def _lookup(self) -> TreeLookup:
        weighted_trees = zip(self.trees, self.weights, strict=True)
        splits_and_leaves = [
            (tree[0], leaf_contributions(*tree, weight))
            for tree, weight in weighted_trees
        ]
        return TreeLookup(splits_and_leaves, len(self.edges))

    def _mean_errors(
        self,
        df: DataFrame,
        iter_blocks: Callable,
        predict_fn: Callable[[np.ndarray], np.ndarray],
    ) -> list[float]:
        """Return the MAE of each prediction vector from ``predict_fn``, in one pass over ``df``."""
        edges = self.edges

        def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for *features, labels in iter_blocks(batches, ROWS_PER_BLOCK):
                errors = np.abs(
                    predict_fn(binning.bin_features(edges, features)) - labels
                ).sum(axis=1)
                indices = np.arange(len(errors))
                row_counts = np.full(len(errors), len(labels))
                yield pa.record_batch(
                    {"line": indices, "error": errors, "size": row_counts}
                )

        partial_sums_df = df.mapInArrow(
            sum_errors, "line bigint, error double, size bigint"
        )
        with binning.batches_by_row_count(df.sparkSession):
            mae_rows = (
                partial_sums_df.groupBy("line")
                .agg(F.sum("error") / F.sum("size"))
                .collect()
            )
        return [mae for _, mae in sorted(mae_rows)]
