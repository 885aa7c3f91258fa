"""Distributed connected components for graphs that are too large for one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.joins import join_groups, materialize_and_count

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each node in a two-column edge list.

    The root is the smallest node in the component. Each iteration contracts every partition's
    edges into stars rooted at their smallest nodes, then links every node to its grandparent
    (pointer jumping). Both steps preserve the components, and path lengths halve, so few
    iterations are needed. The algorithm converges when the graph is a set of disjoint stars.
    """
    edges, edge_count = materialize_and_count(edges.toDF("node", "root"))
    num_partitions = edge_count // edges_per_task + 1
    # Partition by both endpoints first, leaving high-degree nodes at most one parent per partition.
    stars = _contract_edges(edges.repartition(num_partitions, "node", "root"))
    while (
        not (junctions := _find_junction_nodes(stars))
        .filter("above IS NOT NULL")
        .isEmpty()
    ):
        shortcut_edges = join_groups(stars, junctions, "root").select(
            "node", F.coalesce("above", "root")
        )
        stars = _contract_edges(shortcut_edges.repartition(num_partitions, "node"))
    return stars.union(junctions.select("root", "root"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if edge_arrays:
            nodes, indexed_edges = np.unique_inverse(np.hstack(edge_arrays))
            roots = nodes[_find_component_roots(indexed_edges, len(nodes))]
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )

    return materialize_and_count(
        edges.mapInArrow(contract_partition, "node long, root long")
    )[0]


def _find_component_roots(edges: np.ndarray, node_count: int) -> np.ndarray:
    parent = np.arange(node_count)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent


def _find_junction_nodes(stars: DataFrame) -> DataFrame:
    """Find the nodes that have children or multiple parents.

    ``n`` is the child count and ``above`` is the smallest parent. If none of these nodes has a
    parent, the stars are disjoint.
    """
    parent_links = stars.toDF("root", "above")
    endpoints = parent_links.unionByName(stars.select("root"), allowMissingColumns=True)
    node_stats = endpoints.groupBy("root").agg(
        F.count_if(F.isnull("above")).alias("n"),
        F.count("above").alias("parents"),
        F.min("above").alias("above"),
    )
    return materialize_and_count(node_stats.filter("n > 0 OR parents > 1"))[0]
