"""Generate candidate pairs of similar sets from MinHash buckets, in tiles of bounded size.

A bucket may hold a third of the corpus, so it is split into blocks, and a task processes a tile of
one or two blocks at a time. Set sizes and parity bitmaps prune nearly all dissimilar pairs, with no
false negatives, before any pair is emitted as a row.

Both pair functions take one row per bucket member: ``bucket``, ``node``, ``n_shingles`` and
``parity``. They return distinct pairs ``(node, other)`` with the smaller node first.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.joins import join_groups
from dewline.llm.minhash import CirculantMinHash


class _Tile:
    """A subset of one bucket's members, sorted by set size."""

    def __init__(self, members: list[dict], minhash: CirculantMinHash):
        self.minhash = minhash
        self.sizes, self.nodes, self.roots, self.blocks = (
            np.array([member[name] for member in members])
            for name in ("n_shingles", "node", "root", "block")
        )
        self.bitmaps = [
            np.frombuffer(member["parity"], np.uint64) for member in members
        ]

    def plausible_partners(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each member, its candidates among later members, and their distance lower bounds.

        Pairs in the same component are skipped, as are same-block pairs in a two-block tile.
        """
        ends = np.searchsorted(self.sizes, self.sizes / self.minhash.threshold + 1)
        is_single_block = self.blocks.min() == self.blocks.max()
        widths = np.array([len(bitmap) for bitmap in self.bitmaps])
        for width in np.unique(widths):
            same_width = np.flatnonzero(widths == width)
            bitmaps = self.bitmaps[same_width[0] : ends[same_width[-1]]]
            folded = np.array(
                [np.bitwise_xor.reduce(bits.reshape(-1, width)) for bits in bitmaps]
            )
            for member in same_width[ends[same_width] > same_width + 1]:
                candidates = np.arange(member + 1, ends[member])
                block_mask = is_single_block | (
                    self.blocks[candidates] != self.blocks[member]
                )
                candidates = candidates[
                    block_mask & (self.roots[candidates] != self.roots[member])
                ]
                differing_bits = (
                    folded[candidates - same_width[0]] ^ folded[member - same_width[0]]
                )
                hamming = np.bitwise_count(differing_bits).sum(axis=1, dtype=np.int64)
                total_size = self.sizes[candidates] + self.sizes[member]
                is_close = hamming <= self.minhash.allowed_difference(total_size)
                if is_close.any():
                    yield member, candidates[is_close], hamming[is_close] / total_size[
                        is_close
                    ]

    def spanning_pairs(self) -> Iterator[np.ndarray]:
        """Yield the minimum spanning forest of the candidate pairs, using Prim's algorithm."""
        count = len(self.nodes)
        distances = np.full((count, count), np.inf, np.float32)
        for member, candidates, distance in self.plausible_partners():
            distances[member, candidates] = distances[candidates, member] = distance
        unvisited = np.arange(1, count)
        nearest = np.zeros(count, int)
        min_dist = distances[0].copy()
        while len(unvisited):
            member = unvisited[min_dist[unvisited].argmin()]
            if min_dist[member] < np.inf:
                yield self.nodes[[member, nearest[member]], np.newaxis]
            unvisited = unvisited[unvisited != member]
            nearest[distances[member] < min_dist] = member
            np.minimum(min_dist, distances[member], out=min_dist)

    def bridging_pairs(self) -> Iterator[np.ndarray]:
        """Yield every candidate pair that would connect two components."""
        for member, candidates, _ in self.plausible_partners():
            yield np.stack(
                [np.full(len(candidates), self.nodes[member]), self.nodes[candidates]]
            )


def spanning_pairs(
    members: DataFrame, minhash: CirculantMinHash, block_size: int
) -> DataFrame:
    """Return the candidate pairs in each block's minimum spanning forest.

    A block yields fewer pairs than it has members. The column ``n`` holds the bucket size.
    """
    block = _assign_block(_block_count(F.col("n"), block_size))
    tiled_df = members.withColumns(
        {"block": block, "tile": block, "root": F.col("node")}
    )
    return _generate_candidate_pairs(tiled_df, minhash, _Tile.spanning_pairs)


def find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return multi-component buckets with their size ``n`` and largest component ``main``.

    ``remote`` counts the members flagged ``is_remote``, both in the bucket and in ``main``.
    """
    components_df = members.groupBy("bucket", "root").agg(
        F.count("*").alias("size"), F.count_if("is_remote").alias("remote")
    )
    buckets_df = components_df.groupBy("bucket").agg(
        F.sum("size").alias("n"),
        F.sum("remote").alias("remote"),
        F.max(F.struct("size", "root", "remote")).alias("main"),
    )
    return buckets_df.filter("n > main.size")


def bridging_pairs(
    members: DataFrame, minhash: CirculantMinHash, block_size: int
) -> DataFrame:
    """Return all candidate pairs within a bucket that are in different components (``root``).

    Two groups get dedicated blocks and are never compared internally: the bucket's largest
    component, and the members flagged ``is_remote``, no two of which can be linked. A large cluster
    of near-duplicates therefore costs nothing on its own, and one pass per block of other members.
    """
    main_size = F.col("main.size")
    remote_size = F.col("remote") - F.col("main.remote")
    main_blocks, remote_blocks, other_blocks = (
        _block_count(size, block_size)
        for size in (main_size, remote_size, F.col("n") - main_size - remote_size)
    )

    def block_range(first: Column, count: Column, skipped: Column) -> Column:
        return F.struct(
            first.alias("first"), count.alias("count"), skipped.alias("skipped")
        )

    own_range = (
        F.when(
            F.col("root") == F.col("main.root"),
            block_range(F.lit(0), main_blocks, main_blocks),
        )
        .when(
            F.col("is_remote"), block_range(main_blocks, remote_blocks, remote_blocks)
        )
        .otherwise(block_range(main_blocks + remote_blocks, other_blocks, F.lit(0)))
    )
    pair_indices = F.sequence(
        F.lit(0), main_blocks + remote_blocks + other_blocks - F.col("own.skipped") - 1
    )
    paired_block = F.expr("if(turn < own.first, turn, turn + own.skipped)")
    tiled_df = (
        join_groups(members.drop("n"), find_multi_component_buckets(members), "bucket")
        .withColumn("own", own_range)
        .withColumn("block", F.col("own.first") + _assign_block(F.col("own.count")))
        .withColumn("turn", F.explode(pair_indices))
        .withColumn(
            "tile",
            F.struct(F.least("block", paired_block), F.greatest("block", paired_block)),
        )
    )
    return _generate_candidate_pairs(tiled_df, minhash, _Tile.bridging_pairs)


def _block_count(members: Column, block_size: int) -> Column:
    return F.ceil(members / block_size)


def _assign_block(block_count: Column) -> Column:
    """Hash a node to a block, salted by bucket so a large cluster's blocks overlap across bands."""
    return F.pmod(F.xxhash64("bucket", "node"), block_count)


def _generate_candidate_pairs(
    tiled_df: DataFrame,
    minhash: CirculantMinHash,
    find_pairs: Callable[[_Tile], Iterator[np.ndarray]],
) -> DataFrame:
    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch["members"]:
                if pairs := list(find_pairs(_Tile(members.as_py(), minhash))):
                    yield pa.record_batch(
                        list(np.sort(np.hstack(pairs), 0)), ["node", "other"]
                    )

    members = F.collect_list(F.struct("n_shingles", "node", "root", "block", "parity"))
    grouped_df = tiled_df.groupBy("bucket", "tile").agg(
        F.sort_array(members).alias("members")
    )
    return (
        grouped_df.select("members")
        .mapInArrow(search_tiles, "node long, other long")
        .distinct()
    )
