"""Skew-resistant joins and window operations that stay parallel when one site has most rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

NUM_SALTS = 512


def salted_join(
    skewed_df: DataFrame, site_df: DataFrame, salt_source_col: str
) -> DataFrame:
    """Join ``skewed_df`` to ``site_df`` on ``site_id``, salted with a hash of ``salt_source_col``.

    Each site's row is replicated only for the salts it uses, so small sites add little overhead.
    """
    salted = skewed_df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_source_col), F.lit(NUM_SALTS))
    )
    replicated = salted.select("site_id", "salt").distinct().join(site_df, "site_id")
    return salted.join(replicated.hint("merge"), ["site_id", "salt"]).drop("salt")


def count_preceding_rows(window: WindowSpec) -> Column:
    """Return the cumulative sum of a histogram's ``count`` column, excluding the current row."""
    return F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("count")


def with_row_numbers(
    df: DataFrame, key_col: str, block: Column, order_cols: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``row_no`` per key without sorting all of a key's rows in one task.

    ``block`` must be non-decreasing when sorted by ``order_cols``. Rows are numbered within their
    block and then offset by the total size of the preceding blocks.
    """
    blocks = df.withColumn("block", block)
    preceding_count = count_preceding_rows(Window.partitionBy(key_col).orderBy("block"))
    offsets = (
        blocks.groupBy(key_col, "block")
        .count()
        .select(key_col, "block", preceding_count.alias("offset"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(key_col, "block").orderBy(*order_cols)
    )
    numbered = blocks.withColumn("place", block_row_number).join(
        offsets.hint("merge"), [key_col, "block"]
    )
    return numbered.select(
        *df.columns, (F.col("offset") + F.col("place")).alias("row_no")
    )


def with_running_sum(
    df: DataFrame,
    key_cols: Sequence[str],
    block: Column,
    order_col: str,
    value_col: str,
) -> DataFrame:
    """Add the ``running_sum`` of ``value_col`` per key, using blocks as in :func:`with_row_numbers`."""
    blocks = df.withColumn("block", block)
    block_sums = blocks.groupBy(*key_cols, "block").agg(F.sum(value_col).alias("count"))
    preceding_sum = count_preceding_rows(Window.partitionBy(*key_cols).orderBy("block"))
    offsets = block_sums.select(*key_cols, "block", preceding_sum.alias("offset"))
    block_running_sum = F.sum(value_col).over(
        Window.partitionBy(*key_cols, "block").orderBy(order_col)
    )
    running_sum = (F.col("offset") + block_running_sum).alias("running_sum")
    return blocks.join(offsets, [*key_cols, "block"]).select(*df.columns, running_sum)


def with_previous(
    df: DataFrame,
    key_cols: Sequence[str],
    block: Column,
    order_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``previous``, the one-row lag of ``value_col`` per key.

    Uses blocks as in :func:`with_row_numbers`. Ties in ``order_col`` are broken by ``value_col``.
    """
    blocks = df.withColumn("block", block)
    last_values = blocks.groupBy(*key_cols, "block").agg(
        F.max_by(value_col, F.struct(order_col, value_col)).alias("last")
    )
    previous_block_value = F.lag("last").over(
        Window.partitionBy(*key_cols).orderBy("block")
    )
    boundary_values = last_values.select(
        *key_cols, "block", previous_block_value.alias("carried")
    )
    lag_within_block = F.lag(value_col).over(
        Window.partitionBy(*key_cols, "block").orderBy(order_col, value_col)
    )
    previous = F.coalesce(lag_within_block, "carried").alias("previous")
    return blocks.join(boundary_values, [*key_cols, "block"]).select(
        *df.columns, previous
    )
