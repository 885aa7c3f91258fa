"""A Bloom filter of bounded size, built by a Spark aggregation and probed inside tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 64
MAX_BITS = 1 << 28

# Each probe derives its bit index from a different slice of the hash.
_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter for 64-bit hashes, capped at 32 MB. False positives increase as it fills."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: str) -> "BloomFilter":
        """Build a filter from a column of uniformly distributed hashes."""
        num_bits = min(1 << (BITS_PER_KEY * (df.count() + 1)).bit_length(), MAX_BITS)
        probes = [
            F.shiftright(hash_col, shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
        nonzero_words = (
            df.select(F.explode(F.array(*probes).cast("array<int>")).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that may be in the filter."""
        indices = np.arange(len(hashes))
        candidates = hashes.view(np.int64)
        for shift in _PROBE_SHIFTS:
            bit_index = (candidates >> shift) & (64 * len(self.words) - 1)
            hits = np.flatnonzero(
                (self.words[bit_index >> 6] >> (bit_index & 63)) & 1 != 0
            )
            indices = indices[hits]
            candidates = candidates[hits]
        return indices
