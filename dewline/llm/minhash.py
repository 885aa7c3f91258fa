"""Shingle sets, circulant MinHash signatures and exact Jaccard similarity checks."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from dewline.llm.texts import (
    WHITE_SPACE,
    WordBatch,
    to_list_array,
    map_texts,
    records,
    splitmix64_finalise,
    iter_text_batches,
    build_word_translation_table,
)

PARITY_BITS_PER_SHINGLE = 4
MAX_PARITY_BITS = 1 << 17

_WORD_TABLE = build_word_translation_table(WHITE_SPACE, fold_case=True)
_SHINGLES_PER_BATCH = 512
_SKETCH_SCHEMA = (
    "struct<n_shingles: long, set_hash: binary, buckets: array<long>, parity: binary>"
)


@dataclass(frozen=True)
class CirculantMinHash:
    """C-MinHash (Li and Li 2022) with LSH banding, for sets of word shingles.

    Shingles are hashed to ``2 ** universe_bits`` positions, and an initial permutation is applied.
    Element ``k`` of the signature is the minimum over these positions of a second permutation,
    circularly shifted by ``k``. All hash values of a shingle are thus one slice of a lookup table.
    Similarity is overestimated for texts whose shingles fill much of the universe, which only
    causes extra comparisons.

    The number of bands, each of ``band_rows`` elements, is chosen so that two sets with a Jaccard
    similarity of exactly ``threshold`` share no bucket with probability at most ``miss_rate``. The
    false negative rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-6
    universe_bits: int = 22
    seed: int = 1

    def __post_init__(self):
        if min(self.shingle_words, self.band_rows) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1."
            )

    def __getstate__(self) -> dict:
        """Exclude the cached permutations from pickling; each task rebuilds them.

        Their overlapping views would serialize to gigabytes.
        """
        return {
            name: value for name, value in vars(self).items() if name != "_permutations"
        }

    @property
    def bands(self) -> int:
        """The number of LSH bands. Each set is assigned to one bucket per band."""
        band_miss_prob = max(1 - self.threshold**self.band_rows, self.miss_rate)
        return math.ceil(math.log(self.miss_rate, band_miss_prob))

    @cached_property
    def threshold_ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that comparisons with it are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
        ``shingle_words`` words has a single shingle, and one without words has none.
        """
        by_text = WordBatch(texts, _WORD_TABLE).shingles_by_text(self.shingle_words)
        return [_unique_hashes(hashes) for hashes in by_text]

    def shingles(self, text: Column) -> Column:
        """Apply :meth:`shingle_sets` to a text column, returning an array column."""

        def shingle_batch(texts: list[bytes]) -> pa.Array:
            sets = self.shingle_sets(texts)
            return to_list_array(
                np.concatenate(sets).view(np.int64), [len(hashes) for hashes in sets]
            )

        return map_texts(shingle_batch, text, "array<long>")

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a shingle set's MinHash signature, of length ``bands * band_rows``."""
        initial_permutation, shifts = self._permutations
        positions = initial_permutation[
            (shingles >> (64 - self.universe_bits)).view(np.int64)
        ]
        minima = np.full(shifts.shape[1], len(initial_permutation), shifts.dtype)
        for start in range(0, len(positions), _SHINGLES_PER_BATCH):
            values = shifts[positions[start : start + _SHINGLES_PER_BATCH]]
            np.minimum(minima, values.min(axis=0), out=minima)
        return minima

    def sketch(self, text: Column) -> Column:
        """Compute ``n_shingles``, a 128-bit ``set_hash``, LSH ``buckets`` and a ``parity`` bitmap."""

        def sketch_batch(texts: list[bytes]) -> pa.Array:
            sets = self.shingle_sets(texts)
            signatures = np.array(
                [self.signature(shingles) for shingles in sets], np.uint64
            )
            buckets = splitmix64_finalise(np.arange(self.bands, dtype=np.uint64))
            for row in range(self.band_rows):
                buckets = splitmix64_finalise(
                    buckets + signatures[:, row :: self.band_rows]
                )
            return records(
                n_shingles=np.array([len(shingles) for shingles in sets]),
                set_hash=pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in sets]
                ),
                buckets=to_list_array(
                    buckets.view(np.int64).ravel(), np.full(len(sets), self.bands)
                ),
                parity=pa.array([parity_bitmap(shingles) for shingles in sets]),
            )

        return map_texts(sketch_batch, text, _SKETCH_SCHEMA)

    def allowed_difference(self, total_size):
        """Return the maximum symmetric difference size at which two sets meet the threshold.

        ``total_size`` is the sum of the two set sizes.
        """
        numerator, denominator = self.threshold_ratio
        return total_size * (denominator - numerator) // (denominator + numerator)

    def are_similar(self, left_text: Column, right_text: Column) -> Column:
        """Check whether the exact Jaccard similarity of two texts' shingles meets the threshold."""

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
            difference = len(np.setxor1d(left, right, assume_unique=True))
            return difference <= self.allowed_difference(len(left) + len(right))

        def iter_sets(texts: pa.Array):
            return (
                shingles
                for batch in iter_text_batches(texts)
                for shingles in self.shingle_sets(batch)
            )

        @F.arrow_udf("boolean")
        def exact_jaccard_test(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                map(meets_threshold, iter_sets(left), iter_sets(right)), pa.bool_()
            )

        return exact_jaccard_test(left_text, right_text)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation, and a lookup table of the second by position and shift."""
        positions = np.arange(1 << self.universe_bits, dtype=np.int32)
        rng = np.random.default_rng(self.seed)
        num_hashes = self.bands * self.band_rows
        wrapped = np.resize(rng.permutation(positions), len(positions) + num_hashes - 1)
        return rng.permutation(positions), sliding_window_view(wrapped, num_hashes)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which a bit is set if an odd number of shingles hash to it.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference (Sandes et al. 2020). The size is a power of two, with a
    few bits per shingle, and XORing a bitmap's two halves gives the bitmap of half the size.
    """
    target_bits = max(PARITY_BITS_PER_SHINGLE * len(shingles), 256)
    size = min(1 << (target_bits - 1).bit_length(), MAX_PARITY_BITS)
    counts = np.bincount(shingles.view(np.int64) & (size - 1), minlength=size)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
