"""Bin and pack training rows into blocks, with one byte per feature and one double per label."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BINS = 256
ROWS_PER_BLOCK = 120_000
# A summary is exact up to this many distinct values, then compressed to this many quantiles.
SUMMARY_SIZE = BINS**2

# A feature's sorted values and the number of rows each one represents.
QuantileSummary = tuple[np.ndarray, np.ndarray]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def batches_by_row_count(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches in this thread's jobs by row count only, which suits narrow rows.

    With a byte limit, Spark measures the batch after every row, which costs more than writing it.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_ARROW_BATCH_BYTES_KEY)
    sc.setLocalProperty(_ARROW_BATCH_BYTES_KEY, str(2**31 - 1))
    try:
        yield
    finally:
        sc.setLocalProperty(_ARROW_BATCH_BYTES_KEY, previous_limit)


def to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack columns of doubles into a ``(columns, rows)`` array. Raises on null or NaN values."""
    matrix = np.stack([column.to_numpy(False) for column in columns])
    if np.isnan(matrix).any():
        raise ValueError("Features and labels must not be null or NaN.")
    return matrix


def matrices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[np.ndarray]:
    """Concatenate batches into ``(columns, rows)`` arrays of about ``rows`` records each."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(to_matrix(batch.columns))
        size += batch.num_rows
        if size >= rows:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if size:
        yield np.hstack(buffer)


def finite_matrices(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[np.ndarray]:
    """Like :func:`matrices`, but also raises on infinite values."""
    for matrix in matrices(batches, rows):
        if np.isinf(matrix).any():
            raise ValueError("Features and labels must not be infinite.")
        yield matrix


def _merge_summaries(one: QuantileSummary, other: QuantileSummary) -> QuantileSummary:
    values, inverse = np.unique(np.concatenate([one[0], other[0]]), return_inverse=True)
    counts = np.bincount(inverse, np.concatenate([one[1], other[1]]))
    if len(values) <= SUMMARY_SIZE:
        return values, counts
    cum_counts = counts.cumsum()
    ends = np.unique(
        cum_counts.searchsorted(np.linspace(0, cum_counts[-1], SUMMARY_SIZE))
    )
    return values[ends], np.diff(cum_counts[ends], prepend=0)


def _summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summaries = {}
    for matrix in finite_matrices(batches, 4 * SUMMARY_SIZE):
        for feature, values in enumerate(matrix):
            previous = summaries.get(feature, ([], []))
            summaries[feature] = _merge_summaries(
                previous, np.unique(values, return_counts=True)
            )
    for feature, summary in summaries.items():
        yield pa.record_batch(
            {"feature": [feature], "summary": [np.stack(summary).tobytes()]}
        )


def _edges_from_summary(summary: QuantileSummary, bins: int) -> np.ndarray:
    """Return approximately equal-frequency bin edges, placed at midpoints between values."""
    values, counts = summary
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    cum_counts = counts.cumsum().tolist()
    stride = target = cum_counts[-1] / bins
    edge_indices = []
    for i in range(len(midpoints)):
        if abs(cum_counts[i] - target) < abs(cum_counts[i + 1] - target):
            edge_indices.append(i)
            target += stride
    return midpoints[edge_indices]


def compute_bin_edges(features: DataFrame, bins: int) -> list[np.ndarray]:
    """Compute the upper edges of all but the last bin for each double column, without sampling."""
    edges = (
        features.mapInArrow(_summarise_batches, "feature bigint, summary binary")
        .rdd.mapValues(
            lambda summary_bytes: tuple(np.frombuffer(summary_bytes).reshape(2, -1))
        )
        .reduceByKey(_merge_summaries, len(features.columns))
        .mapValues(partial(_edges_from_summary, bins=bins))
        .collectAsMap()
    )
    return [edges[feature] for feature in sorted(edges)]


def bin_features(edges: list[np.ndarray], features: Sequence) -> np.ndarray:
    """Map each feature's values to bin indices."""
    return np.array(list(map(np.searchsorted, edges, features)), np.uint8)


def packed(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """Pack rows into blocks of feature-major ``bins`` and ``labels`` (the last input column)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *features, labels in finite_matrices(batches, ROWS_PER_BLOCK):
            bins = bin_features(edges, features)
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "labels": [labels.tobytes()]}
            )

    return rows.mapInArrow(pack, "bins binary, labels binary")
