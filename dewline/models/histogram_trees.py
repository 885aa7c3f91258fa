"""Distributed histogram-based gradient boosting for large training sets.

MLlib caches several objects per row, and rereads them from disk for every tree level once they
exceed executor memory. Here a row of seven features takes 15 bytes in a block of arrays. Splits,
leaves and tree weights follow MLlib's rules, and the result is an MLlib model.
"""

import json
import math
import threading
from collections.abc import Iterator
from contextlib import nullcontext
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession

from dewline.models import binning
from dewline.models.binning import BINS
from dewline.models.forest import Forest, Nodes, leaf_contributions
from dewline.models.tree_lookup import Splits, TreeLookup
from dewline.session import new_scratch_dir, scratch_scope

MIN_ROWS_PER_TASK = 500_000
MAX_ROWS_PER_TASK = 4_000_000
# Approximate number of partial histograms that each reducer merges in treeReduce.
FAN_IN = 128
# Caching new residuals costs more than subtracting a few trees' predictions in every pass.
TREES_PER_CACHE = 4

# The binned features, and the residuals as of some boosting iteration.
Block = tuple[np.ndarray, np.ndarray]
# Maps node IDs to histograms by feature and bin: row counts at ``[0]``, target sums at ``[1]``.
Histograms = dict[int, np.ndarray]

# Run fits that need the whole cluster one at a time, or they would evict each other's cache to disk.
_WHOLE_CLUSTER = threading.Lock()

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


def fit(
    df: DataFrame, size: int, learner: GBTRegressor
) -> tuple[GBTRegressionModel, Forest]:
    """Train with the parameters of ``learner`` on ``size`` rows of doubles, with the label last."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = _task_count(size, num_cores)
    with binning.batches_by_row_count(spark):
        edges = binning.compute_bin_edges(
            df.select(df.columns[:-1]), learner.getMaxBins()
        )
        blocks = (
            binning.packed(df, edges).repartition(num_partitions).rdd.map(_unpack_block)
        )

    # The first tree has full weight. Later ones follow the gradient, which is twice the residual.
    weights = [1.0] + [2 * learner.getStepSize()] * (learner.getMaxIter() - 1)
    tree_limits = learner.getMaxDepth(), learner.getMinInstancesPerNode()
    with _WHOLE_CLUSTER if num_partitions > num_cores else nullcontext():
        trees = _boost(blocks, len(edges), weights, *tree_limits)
    return _as_model(spark, learner, trees, weights, edges), Forest(
        trees, weights, edges
    )


def _boost(
    blocks: RDD,
    num_features: int,
    weights: list[float],
    max_depth: int,
    min_leaf_rows: int,
) -> list[tuple[Splits, Nodes]]:
    """Fit one tree per weight, each on the residuals of the previous trees.

    A tree subtracts the same value from every target in a leaf, so the next root histogram can be
    derived from the leaf counts. Only the first root histogram requires a scan.
    """
    trees = []
    cached_rdds = []
    pending_trees = []
    root = None
    try:
        for weight in weights:
            pending_lookup = (
                TreeLookup(pending_trees, num_features) if pending_trees else None
            )
            if len(pending_trees) == TREES_PER_CACHE:
                blocks, pending_trees, pending_lookup = (
                    blocks.map(partial(_residuals, pending_lookup)),
                    [],
                    None,
                )
            if not pending_trees:
                # Serialized storage levels would decompress every block again in every pass.
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if root is None:
                root = _summed(blocks, None, {}, [1])[1]
            splits, nodes, counts = _grow_tree(
                blocks, pending_lookup, root, max_depth, min_leaf_rows
            )
            trees.append((splits, nodes))
            # A tree with no splits reads no blocks, so it has not materialized the latest cache.
            while splits and len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            leaf_values = leaf_contributions(splits, nodes, weight)
            root = np.stack(
                [
                    root[0],
                    root[1]
                    - sum(leaf_values[leaf] * counts[leaf] for leaf in leaf_values),
                ]
            )
            pending_trees.append((splits, leaf_values))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _task_count(row_count: int, num_cores: int) -> int:
    num_waves = math.ceil(row_count / (num_cores * MAX_ROWS_PER_TASK))
    return min(num_waves * num_cores, math.ceil(row_count / MIN_ROWS_PER_TASK))


def _unpack_block(row: Row) -> Block:
    labels = np.frombuffer(row.labels)
    return np.frombuffer(row.bins, np.uint8).reshape(-1, len(labels)), labels


def _node_row_mask(
    wanted: list[int], splits: Splits, bins: np.ndarray, node: int = 1
) -> np.ndarray | None:
    """Return a mask of rows routed from ``node`` to a ``wanted`` descendant, or None if it has none."""
    if node not in splits:
        return None
    (feature, split_bin), combined_mask = splits[node], None
    for child, compare in ((2 * node, np.less_equal), (2 * node + 1, np.greater)):
        subtree_mask = _node_row_mask(wanted, splits, bins, child)
        if child in wanted or subtree_mask is not None:
            mask = compare(bins[feature], split_bin)
            if subtree_mask is not None:
                mask &= subtree_mask
            if combined_mask is not None:
                mask |= combined_mask
            combined_mask = mask
    return combined_mask


def _residuals(taken: TreeLookup | None, block: Block) -> Block:
    bins, targets = block
    return block if taken is None else (bins, targets - taken.total(bins))


def _select_node_rows(wanted: list[int], splits: Splits, block: Block) -> Block:
    if not splits:
        return block
    bins, targets = block
    row_indices = np.flatnonzero(_node_row_mask(wanted, splits, bins))
    return bins.take(row_indices, axis=1), targets.take(row_indices)


def _raise_mmap_threshold() -> None:
    """Allocate and free a large array so that glibc reuses pages instead of mapping new ones."""
    np.empty(30_000_000, np.uint8)


def _build_histograms(
    taken: TreeLookup | None, splits: Splits, wanted: list[int], blocks: Iterator[Block]
) -> Iterator[np.ndarray]:
    """Yield histograms for the ``wanted`` nodes, after subtracting the predictions of ``taken``."""
    _raise_mmap_threshold()
    totals = None
    for block in blocks:
        bins, targets = _residuals(taken, _select_node_rows(wanted, splits, block))
        if totals is None:
            totals = np.zeros((len(bins), len(wanted) * BINS), complex)
            node_offsets = {node: index * BINS for index, node in enumerate(wanted)}
            offset_lookup = TreeLookup([(splits, node_offsets)], len(bins))
        bin_offsets = (
            offset_lookup.each(bins)[0].astype(np.intp) if len(wanted) > 1 else 0
        )
        # The imaginary part counts the rows in the same addition that sums their targets.
        targets_with_counts = targets + 1j
        for feature_totals, feature_bins in zip(totals, bins, strict=True):
            np.add.at(
                feature_totals,
                np.add(bin_offsets, feature_bins, dtype=np.intp),
                targets_with_counts,
            )
    if totals is not None:
        totals_by_node = totals.reshape(-1, len(wanted), BINS).swapaxes(0, 1)
        yield np.stack([totals_by_node.imag, totals_by_node.real], axis=1)


def _summed(
    blocks: RDD, taken: TreeLookup | None, splits: Splits, wanted: list[int]
) -> Histograms:
    """Aggregate :func:`_build_histograms` over all partitions in a single Spark job."""
    reduce_depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), FAN_IN)))
    partial_histograms = blocks.mapPartitions(
        partial(_build_histograms, taken, splits, wanted)
    )
    return dict(
        zip(wanted, partial_histograms.treeReduce(add, reduce_depth), strict=True)
    )


def _grow_tree(
    blocks: RDD,
    taken: TreeLookup | None,
    root: np.ndarray,
    max_depth: int,
    min_leaf_rows: int,
) -> tuple[Splits, Nodes, dict[int, np.ndarray]]:
    """Grow one tree and return it with each node's row counts by feature and bin.

    Runs one job per level. Histogram subtraction means only the smaller sibling is aggregated.
    """
    splits, nodes, histograms, level_nodes = (
        {},
        {1: _count_and_mean(root[:, 0])},
        {1: root},
        [1],
    )
    for depth in range(1, max_depth + 1):
        smaller_children = []
        for node in level_nodes:
            if split := _best_split(histogram := histograms[node], min_leaf_rows):
                feature, split_bin = splits[node] = split
                nodes[2 * node] = _count_and_mean(
                    histogram[:, feature, : split_bin + 1]
                )
                nodes[2 * node + 1] = _count_and_mean(
                    histogram[:, feature, split_bin + 1 :]
                )
                smaller_children.append(min(2 * node, 2 * node + 1, key=nodes.get))
        if not smaller_children:
            break
        # The last level is not split, so only its counts are used.
        histograms |= _summed(
            blocks, taken if depth < max_depth else None, splits, smaller_children
        )
        histograms |= {
            node ^ 1: histograms[node // 2] - histograms[node]
            for node in smaller_children
        }
        level_nodes = [*smaller_children, *(node ^ 1 for node in smaller_children)]
    return splits, nodes, {node: histogram[0] for node, histogram in histograms.items()}


def _count_and_mean(histogram_slice: np.ndarray) -> tuple[float, float]:
    row_count, target_sum = histogram_slice.sum(axis=1).tolist()
    return row_count, target_sum / row_count


def _best_split(histogram: np.ndarray, min_leaf_rows: int) -> tuple[int, int] | None:
    """Return the split that most reduces squared error, choosing the first if tied up to rounding."""
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    is_valid = (histogram[0] > 0) & (np.minimum(left[0], right[0]) >= min_leaf_rows)
    child_stats = [
        (side[0][is_valid], side[1][is_valid] / side[0][is_valid])
        for side in (left, right)
    ]
    gains = _split_gain(*child_stats)
    if not gains.any():
        return None
    return tuple(
        np.argwhere(is_valid)[np.argmax(gains >= gains.max() * (1 - 1e-12))].tolist()
    )


def _split_gain(left: tuple, right: tuple) -> float | np.ndarray:
    """Compute a split's variance reduction from the row count and mean of each child."""
    return left[0] * right[0] * ((left[1] - right[1]) / (left[0] + right[0])) ** 2


def _to_mllib_node_rows(
    splits: Splits, nodes: Nodes, edges: list[np.ndarray]
) -> Iterator[tuple]:
    """Yield a tree's nodes in MLlib's saved format, with preorder IDs. Variances are unknown (NaN)."""
    preorder_ids = {node: index for index, node in enumerate(sorted(nodes, key=bin))}
    for node, (row_count, mean) in nodes.items():
        split_fields = -1.0, -1, -1, (-1, [], -1)
        if node in splits:
            (feature, split_bin), left, right = splits[node], 2 * node, 2 * node + 1
            split = feature, [float(edges[feature][split_bin])], -1
            split_fields = (
                _split_gain(nodes[left], nodes[right]),
                preorder_ids[left],
                preorder_ids[right],
                split,
            )
        yield preorder_ids[node], mean, math.nan, [
            row_count,
            row_count * mean,
            math.nan,
        ], int(row_count), *split_fields


def _as_model(
    spark: SparkSession,
    learner: GBTRegressor,
    trees: list[tuple[Splits, Nodes]],
    weights: list[float],
    edges: list[np.ndarray],
) -> GBTRegressionModel:
    """Convert the trees to an MLlib model by saving and loading them, the only way to import them."""

    def build_metadata(class_name: str, param_map: dict, **extra_fields) -> str:
        identity = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": learner.uid,
        }
        params = {
            "paramMap": {"impurity": "variance", **param_map},
            "defaultParamMap": {},
        }
        provenance = {"timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(identity | provenance | params | extra_fields)

    explicit_params = {
        param.name: learner.getOrDefault(param)
        for param in learner.params
        if learner.isSet(param)
    }
    model_metadata = build_metadata(
        "GBTRegressionModel",
        explicit_params,
        numFeatures=len(edges),
        numTrees=len(trees),
    )
    tree_metadata = build_metadata("DecisionTreeRegressionModel", {})
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    node_rows = [
        (tree_id, row)
        for tree_id, tree in enumerate(trees)
        for row in _to_mllib_node_rows(*tree, edges)
    ]

    def create_writer(rows: list[tuple], schema: str):
        return spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 1), schema
        ).write

    with scratch_scope(spark):
        path = new_scratch_dir(spark)
        create_writer([(model_metadata,)], "value string").text(f"{path}/metadata")
        create_writer(tree_rows, "treeID int, metadata string, weights double").parquet(
            f"{path}/treesMetadata"
        )
        create_writer(node_rows, _NODE_SCHEMA).parquet(f"{path}/data")
        return GBTRegressionModel.load(path)
