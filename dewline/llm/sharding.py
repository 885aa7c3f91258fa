"""Split a table into balanced shards along a Hilbert curve over its metadata columns.

Sorting by one column enables data skipping for that column only. A range of the curve is a compact
region in all the chosen columns at once, so a filter on any of them skips most shards and files.

The rows are shuffled once, by range partitioning on the curve index. Ties are broken per row, so a
hot value spreads over many tasks, and the number of tasks does not depend on the number of shards.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dewline.llm.hilbert import hilbert_index
from dewline.session import materialize

# monotonically_increasing_id() stores the partition ID above this many low bits.
_ROW_BITS = 33


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shard_count: int,
    weight: Column | None = None,
    tie_breakers: Sequence[Column | str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's zero-based position in its shard.

    Each dimension is a numeric, temporal or string column. It is quantised by exact rank into
    ``2 ** bits`` levels, nulls first. Rows are ordered by their cell's Hilbert index and then by
    ``tie_breakers``; duplicate rows get adjacent slots.

    A row is assigned to the shard containing the midpoint of its ``weight``, so no shard deviates
    from the mean by more than the largest row weight, and a shard may be empty. Weights are
    integers; nulls and values below 1 count as 1. Without weights, row counts differ by at most
    one. Existing columns with the same names as the three new ones are replaced.
    """
    if shard_count < 1 or not 0 < bits * len(dimensions) <= 63 or bits > 16:
        raise ValueError(
            "Needs a shard, and 1 to 16 bits per dimension that add up to at most 63."
        )
    axes = [df[name].alias(f"axis_{i}") for i, name in enumerate(dimensions)]
    indexed_df = df.select(
        F.struct("*").alias("row"),
        _curve_index(axes, _fit_quantisation_scales(df.select(axes), bits), bits).alias(
            "curve_index"
        ),
        F.struct(*tie_breakers).alias("ties"),
        F.greatest(F.lit(weight).cast("long"), F.lit(1)).alias("weight"),
    )
    sorted_df = _sort_and_materialize(indexed_df, ["curve_index", "ties"])

    segments_df = _shard_segments(
        sorted_df.select("block", "place", "weight"), shard_count
    )
    return (
        sorted_df.join(F.broadcast(segments_df), "block")
        .filter(F.col("place").between(F.col("first_place"), F.col("last_place")))
        .select(
            *(
                F.col("row")[name].alias(name)
                for name in df.drop("curve_index", "shard", "slot").columns
            ),
            "curve_index",
            "shard",
            (F.col("first_slot") + F.col("place") - F.col("first_place")).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, dimensions: Sequence[str], folder: str) -> None:
    """Write the rows partitioned by shard, then a manifest of each shard's min/max per dimension.

    The tables must not exist yet. Only the manifest's partial aggregates are shuffled.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(f"{folder}/rows")
    ranges = [
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    sharded_df.limit(0).write.parquet(f"{folder}/schema")
    sharded_df.groupBy("shard").agg(*ranges).write.parquet(f"{folder}/manifest")


def read_shards(spark: SparkSession, folder: str, **ranges: tuple) -> DataFrame:
    """Read the rows within inclusive ``(low, high)`` ranges, pruning shards outside them."""
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    for name, (low, high) in ranges.items():
        manifest_df = manifest_df.filter(
            (F.col(name)["high"] >= low) & (F.col(name)["low"] <= high)
        )
    shards = [row.shard for row in manifest_df.select("shard").collect()]
    schema = spark.read.parquet(f"{folder}/schema").schema
    df = spark.read.schema(schema).parquet(f"{folder}/rows")
    conditions = [F.col(name).between(*bounds) for name, bounds in ranges.items()]
    return reduce(DataFrame.where, conditions, df.filter(F.col("shard").isin(shards)))


def _fit_quantisation_scales(axes_df: DataFrame, bits: int) -> list[pa.Table]:
    """Return each axis's non-empty levels and their minimum values, in ascending order."""
    names = axes_df.columns
    axis_index = sum(i * (1 - F.grouping(name)) for i, name in enumerate(names))
    counts_df = axes_df.groupingSets([[name] for name in names], *names).agg(
        axis_index.alias("axis"), F.count("*").alias("weight")
    )
    # All axes have the same total weight, so splitting their concatenation splits each one evenly.
    parts_df = _split_by_weight(
        _sort_and_materialize(counts_df, ["axis", *names]), len(names) << bits
    )
    minima_df = parts_df.groupBy("part").agg(
        *(F.min(name).alias(name) for name in names)
    )
    levels = (
        minima_df.withColumn("level", F.col("part") % (1 << bits))
        .toArrow()
        .sort_by("part")
    )
    return [levels.select(["level", name]).drop_null() for name in names]


def _curve_index(axes: list[Column], scales: list[pa.Table], bits: int) -> Column:
    def quantise(values: pa.Array, scale: pa.Table) -> np.ndarray:
        levels, minima = (column.to_numpy() for column in scale.columns)
        encoded = values.dictionary_encode()
        indices = np.searchsorted(
            minima, encoded.dictionary.to_numpy(zero_copy_only=False), "right"
        )
        return (
            pa.array(levels[indices - 1]).take(encoded.indices).fill_null(0).to_numpy()
        )

    @F.arrow_udf("long")
    def curve_index(*columns: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(list(map(quantise, columns, scales)), bits))

    return curve_index(*axes)


def _sort_and_materialize(df: DataFrame, sort_cols: list[str]) -> DataFrame:
    """Sort the rows and add an increasing ``place``, consecutive within each partition (``block``).

    Range boundaries come from sampling, so the result is materialized before anything relies on it.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    materialized_df = materialize(
        sorted_df.withColumn("place", F.monotonically_increasing_id())
    )
    return materialized_df.withColumn("block", F.shiftright("place", _ROW_BITS))


def _split_by_weight(sorted_df: DataFrame, part_count: int) -> DataFrame:
    """Add ``part``, the index of the equal-weight range that contains the row's weight midpoint."""
    totals = dict(sorted(sorted_df.groupBy("block").agg(F.sum("weight")).collect()))
    *block_offsets, total = accumulate(totals.values(), initial=0)
    blocks_df = sorted_df.sparkSession.createDataFrame(
        pa.table({"block": list(totals), "before": block_offsets}),
        "block long, before long",
    )
    window = (
        Window.partitionBy("block")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = (F.col("before") + F.sum("weight").over(window)).cast("decimal(20, 0)")
    part = F.call_function(
        "div", (2 * end - F.col("weight")) * part_count, F.lit(2 * total or 1)
    )
    return sorted_df.join(F.broadcast(blocks_df), "block").withColumn(
        "part", part.cast("int")
    )


def _shard_segments(sorted_df: DataFrame, shard_count: int) -> DataFrame:
    """Return the row range of each (block, shard) pair. There are fewer than blocks plus shards."""
    segments_df = (
        _split_by_weight(sorted_df, shard_count)
        .groupBy("block", F.col("part").alias("shard"))
        .agg(F.min("place").alias("first_place"), F.max("place").alias("last_place"))
    )
    length = F.col("last_place") - F.col("first_place") + 1
    cumulative_length = F.sum(length).over(Window.partitionBy("shard").orderBy("block"))
    return materialize(segments_df.withColumn("first_slot", cumulative_length - length))
