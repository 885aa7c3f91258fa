"""Hilbert curve indexing for n-dimensional grids."""

from collections.abc import Sequence

import numpy as np


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Return each point's Hilbert index, given one array of ``bits``-bit coordinates per axis.

    Cells with consecutive indices always share a face. Uses the transform from Skilling,
    "Programming the Hilbert curve" (2004): undo each level's rotations and reflections, then
    decode a Gray code.
    """
    axes = [axis.astype(np.int64) for axis in coordinates]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index
