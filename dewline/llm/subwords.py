"""Represent texts as bags of hashed character n-grams."""

import unicodedata
from collections.abc import Iterator

import numpy as np

from dewline.llm.texts import SPACE, offsets

BUCKET_BITS = 20
NUM_BUCKETS = 1 << BUCKET_BITS
SHORTEST, LONGEST = 3, 5

# Separators, punctuation and control characters end a word. Symbols such as $ do not, and neither
# do @ and *, the punctuation marks most often substituted for a letter.
_SEPARATOR_CODE_POINT_LIMIT = 0x3100
_IS_SEPARATOR = np.array(
    [
        unicodedata.category(character)[0] in "ZPC" and character not in "@*"
        for character in map(chr, range(_SEPARATOR_CODE_POINT_LIMIT))
    ]
    + [False]
)


def subword_buckets(texts: list[bytes]) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Hash the character n-grams of each word, lower-cased and padded with a space on both sides.

    Returns one array per n-gram length and the offsets of the texts in those arrays. Each element
    is the bucket of the n-gram starting at that character, or ``NUM_BUCKETS`` if there is none.
    """
    lowered = [text.decode(errors="replace").lower() for text in texts]
    bounds = offsets([len(text) + 1 for text in lowered])
    codes = np.frombuffer(
        " ".join(["", *lowered, " " * LONGEST]).encode("utf-32-le"), np.uint32
    )
    in_word = ~_IS_SEPARATOR.take(codes, mode="clip")
    codes = np.where(in_word, codes, np.uint32(SPACE))
    num_chars = bounds[-1]

    def iter_buckets_by_length() -> Iterator[np.ndarray]:
        hashes = np.zeros(num_chars, np.uint32)
        is_valid = np.ones(num_chars, bool)
        for length in range(1, LONGEST + 1):
            hashes = (hashes + codes[length - 1 :][:num_chars]) * np.uint32(0x9E3779B1)
            if length >= SHORTEST:
                is_valid &= in_word[length - 2 :][:num_chars]
                yield np.where(
                    is_valid, hashes >> (32 - BUCKET_BITS), np.uint32(NUM_BUCKETS)
                )

    return iter_buckets_by_length(), bounds


def subword_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct buckets as parallel arrays of text index, bucket and count."""
    bucket_arrays, bounds = subword_buckets(texts)
    text_keys = np.repeat(np.arange(len(texts)) << BUCKET_BITS, np.diff(bounds))
    keys = np.concatenate(
        [(text_keys + buckets)[buckets < NUM_BUCKETS] for buckets in bucket_arrays]
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    return unique_keys >> BUCKET_BITS, unique_keys & (NUM_BUCKETS - 1), counts
