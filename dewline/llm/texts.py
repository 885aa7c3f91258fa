"""Split texts into words and shingles within a task, using vectorised NumPy operations."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Process texts in batches of this many bytes so that the intermediate arrays fit in the CPU cache.
TEXT_BATCH_BYTES = 1 << 18

WHITE_SPACE = b" \t\n\v\f\r"
SPACE = ord(" ")

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 texts in order, in batches of about ``TEXT_BATCH_BYTES``.

    Nulls become empty texts.
    """
    batch, size = [], 0
    for scalar in texts.cast(pa.large_binary()):
        batch.append(scalar.as_py() or b"")
        size += len(batch[-1]) + 1
        if size >= TEXT_BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def map_texts(
    func: Callable[[list[bytes]], pa.Array], text: Column, data_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a batch of texts and returns one value per text."""

    @F.arrow_udf(data_type)
    def map_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in iter_text_batches(texts)])

    return map_batches(text)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(offsets(sizes).astype(np.int32), values)


def offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return segment_ids, np.arange(len(segment_ids)) - offsets(sizes)[segment_ids]


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of ``data``, which must end in eight bytes of padding."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        block = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return splitmix64_finalise(block + remaining.astype(np.uint64) * _GOLDEN_RATIO)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    segment_ids, block_indices = segment_indices((lengths[long_spans] - 1) // 8)
    span = long_spans[segment_ids]
    offset = 8 * (block_indices + 1)
    np.add.at(hashes, span, hash_blocks(starts[span] + offset, lengths[span] - offset))
    return hashes


def build_word_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a translation table that maps ``separators`` to spaces and, optionally, A-Z to a-z."""
    upper = string.ascii_uppercase.encode() if fold_case else b""
    return bytes.maketrans(separators + upper, b" " * len(separators) + upper.lower())


class WordBatch:
    """The words in a batch of texts, indexed across the whole batch.

    ``data`` holds the translated texts, and ``starts`` and ``ends`` are the words' byte offsets in
    it. Text ``t`` has ``counts[t]`` words starting at index ``bounds[t]``, and word ``w`` belongs
    to text ``owner[w]``.
    """

    def __init__(self, texts: list[bytes], table: bytes):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(table)
        in_word = np.frombuffer(self.data, np.uint8) != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(
            self.starts, offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = hash_spans(self.data, self.starts, self.ends)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every ``size``-word shingle within a text."""
        count = max(len(self.hashes) - size + 1, 0)
        rolling_hash = self.hashes[:count]
        for offset in range(1, size):
            rolling_hash = (
                rolling_hash * _GOLDEN_RATIO + self.hashes[offset : offset + count]
            )
        starts = np.flatnonzero(
            self.owner[:count] == self.owner[size - 1 : size - 1 + count]
        )
        return starts, splitmix64_finalise(rolling_hash[starts])

    def shingles_by_text(self, size: int) -> list[np.ndarray]:
        """Return each text's shingle hashes in order. Fewer than ``size`` words form one shingle."""
        starts, hashes = self.shingles(size)
        hashes_by_text = np.split(hashes, np.searchsorted(starts, self.bounds[1:-1]))
        for text_id in np.flatnonzero((self.counts > 0) & (self.counts < size)):
            rolling_hash = np.zeros(1, np.uint64)
            for word_hash in self.hashes[
                self.bounds[text_id] : self.bounds[text_id + 1]
            ]:
                rolling_hash = rolling_hash * _GOLDEN_RATIO + word_hash
            hashes_by_text[text_id] = splitmix64_finalise(rolling_hash)
        return hashes_by_text

    def count_by_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words per text. ``selection`` is an index array or a boolean mask."""
        return np.bincount(self.owner[selection], minlength=len(self.counts))
