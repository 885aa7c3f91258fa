"""Vectorized tree ensemble inference on a batch of binned rows, using one lookup per feature.

Each leaf is assigned a bit. A lookup table maps each bin of a feature to a bitmask of the leaves
reachable from that bin. The bitwise AND of a row's masks identifies its leaf in every tree.
"""

import math
from collections.abc import Sequence

import numpy as np

from dewline.models.binning import BINS

# The root is node 1, and node n has children 2n and 2n + 1. Each split is a feature index and the
# highest bin routed to the left child.
Splits = dict[int, tuple[int, int]]
# A tree's splits and leaf values. Omitted leaves default to 0.
ValuedTree = tuple[Splits, dict[int, float]]

_WORD_BITS = 32
# Process rows in slices of about this many words so that each slice fits in the CPU cache.
_WORDS_PER_SLICE = 50_000


def _bit_exponents(words: np.ndarray) -> np.ndarray:
    """Map each word's single set bit to its float32 exponent (below 256), or 0 if none is set."""
    return words.astype(np.float32).view(np.int32) >> 23


class TreeLookup:
    """Bitmask lookup tables for one or more ``trees`` over ``num_features`` binned features."""

    def __init__(self, trees: Sequence[ValuedTree], num_features: int) -> None:
        self._words_per_tree = math.ceil(
            max(len(leaves) for _, leaves in trees) / _WORD_BITS
        )
        num_words = len(trees) * self._words_per_tree
        self._reachable = np.zeros((num_features, BINS, num_words), np.uint32)
        self._values = np.zeros((num_words, 256))
        bit_masks = np.uint32(1) << np.arange(_WORD_BITS, dtype=np.uint32)
        exponents = _bit_exponents(bit_masks)
        for tree_idx, (splits, leaves) in enumerate(trees):
            for leaf_idx, (node, value) in enumerate(leaves.items()):
                word, bit = divmod(
                    tree_idx * self._words_per_tree * _WORD_BITS + leaf_idx, _WORD_BITS
                )
                self._values[word, exponents[bit]] = value
                for feature, (low, high) in enumerate(
                    _node_bin_ranges(splits, node, num_features)
                ):
                    self._reachable[feature, low:high, word] |= bit_masks[bit]

    def each(self, bins: np.ndarray) -> np.ndarray:
        """Return predictions of shape (trees, rows) for ``bins`` of shape (features, rows)."""
        num_words = len(self._values)
        num_rows = bins.shape[1]
        values = np.empty((num_words, num_rows))
        offsets = np.arange(num_words)[:, None] * 256
        rows_per_slice = math.ceil(_WORDS_PER_SLICE / num_words)
        for start in range(0, num_rows, rows_per_slice):
            rows = slice(start, start + rows_per_slice)
            leaf_masks = self._reachable[0].take(bins[0, rows], axis=0)
            for table, feature_bins in zip(
                self._reachable[1:], bins[1:, rows], strict=True
            ):
                leaf_masks &= table.take(feature_bins, axis=0)
            flat_indices = np.add(_bit_exponents(leaf_masks).T, offsets, order="C")
            values[:, rows] = self._values.take(flat_indices)
        if self._words_per_tree == 1:
            return values
        return np.add.reduceat(values, range(0, num_words, self._words_per_tree))

    def total(self, bins: np.ndarray) -> np.ndarray:
        """Return the sum of all tree predictions for each row."""
        return self.each(bins).sum(axis=0)


def _node_bin_ranges(
    splits: Splits, node: int, num_features: int
) -> list[tuple[int, int]]:
    """Return each feature's half-open bin range ``[low, high)`` for rows that reach ``node``."""
    ranges = [(0, BINS)] * num_features
    while node > 1:
        node, is_right = divmod(node, 2)
        feature, last_left_bin = splits[node]
        (low, high), boundary = ranges[feature], last_left_bin + 1
        ranges[feature] = (
            (max(low, boundary), high) if is_right else (low, min(high, boundary))
        )
    return ranges
