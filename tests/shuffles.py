"""Helpers for counting the rows a job shuffles. Adaptive query execution must be disabled."""

from collections.abc import Callable, Iterator
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def _iter_shuffle_row_counts(node) -> Iterator[int]:
    if node.nodeName() == "Exchange":
        yield node.metrics().apply("shuffleRecordsWritten").value()
    children = node.children()
    for index in range(children.size()):
        yield from _iter_shuffle_row_counts(children.apply(index))


def get_shuffle_row_counts(job: Callable[[], DataFrame]) -> list[int]:
    """Return the row count of each shuffle in a job's result and Parquet writes, largest first."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def record_shuffles(df: DataFrame) -> None:
        plan = df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        row_counts.extend(_iter_shuffle_row_counts(plan))

    def record_shuffles_and_write(writer: DataFrameWriter, path: str) -> None:
        record_shuffles(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_shuffles_and_write):
        record_shuffles(job())
    return sorted(row_counts, reverse=True)
