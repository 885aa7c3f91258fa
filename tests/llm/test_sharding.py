"""Tests that shards are balanced Hilbert curve ranges that allow data skipping on any dimension."""

import random
from collections import Counter
from datetime import date
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from dewline.llm.hilbert import hilbert_index
from dewline.llm.sharding import assign_shards, read_shards, write_shards
from tests.build import table
from tests.compare import values
from tests.llm.samples import add_conflicting_columns

GRID_SCHEMA = "doc_id bigint, x double, y string"


def assert_contiguous_slots(shard_slots):
    shard_sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(list(cells.T), bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_grid_shards_are_square_and_support_partition_pruning(spark, tmp_path):
    cells = list(product(range(16), repeat=2))
    # The x values grow exponentially; rank-based quantisation must remove this skew.
    rows = [(i, 2.0**x, f"y{y:02}") for i, (x, y) in enumerate(cells)]
    sharded_df = assign_shards(table(GRID_SCHEMA, rows), ["x", "y"], 16)
    assignments = values(sharded_df, "doc_id", "shard")
    squares = {(shard, *np.floor_divide(cells[i], 4)) for i, shard in assignments}
    assert len(squares) == len({shard for shard, _, _ in squares}) == 16

    write_shards(sharded_df, ["x", "y"], str(tmp_path))
    # Corrupt the shards outside the filter range so that the read fails unless they are pruned.
    for shard in (shard for shard, _, y in squares if y != 1):
        for path in Path(tmp_path, "rows", f"shard={shard}").glob("*.parquet"):
            path.write_text("not parquet")
    filtered_df = read_shards(spark, str(tmp_path), y=("y05", "y06"))
    assert values(filtered_df, "doc_id", "x", "y") == [
        row for row in rows if row[2] in ("y05", "y06")
    ]


def test_balances_weights_under_skew_regardless_of_partitioning(spark, many_partitions):
    rng = random.Random(1)
    rows = [(i, 1.0, "hot", rng.randint(1, 99)) for i in range(400)]
    rows += [
        (i, rng.random(), rng.choice("abc"), rng.randint(1, 99))
        for i in range(400, 900)
    ]
    weighted_df = table(f"{GRID_SCHEMA}, size int", rows)
    results = [
        values(assign_shards(df, ["x", "y"], 7, F.col("size")), "shard", "slot", "*")
        for df in (weighted_df, weighted_df.repartition(5))
    ]
    assert results[0] == results[1]

    assert_contiguous_slots([row[:2] for row in results[0]])
    sort_keys = [
        (curve_index, doc_id) for _, _, doc_id, _, _, _, curve_index, _, _ in results[0]
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == len(rows)
    shard_sizes = np.bincount(
        [row[0] for row in results[0]], [row[5] for row in results[0]]
    )
    assert np.abs(shard_sizes - shard_sizes.sum() / 7).max() <= 99


def test_shard_row_counts_differ_by_at_most_one_with_edge_case_rows():
    rows = [(None, None, None, None), (1, float("nan"), "", date(2020, 1, 1))] * 3
    rows += [
        (2, float("-inf"), "😀", None),
        (3, -0.0, "z" * 100_000, date.min),
        (4, 0.0, "ä", None),
    ]
    input_df = add_conflicting_columns(
        table(f"{GRID_SCHEMA}, day date", rows)
    ).withColumn("no", F.lit(None).cast("int"))
    sharded_df = assign_shards(input_df, ["x", "y", "day", "no"], 4)
    shard_slots = values(sharded_df, "shard", "slot")
    assert_contiguous_slots(shard_slots)
    assert sorted(Counter(shard for shard, _ in shard_slots).values()) == [2, 2, 2, 3]
    compared_columns = input_df.drop("x", "curve_index", "shard", "slot").columns
    assert values(sharded_df, *compared_columns) == values(input_df, *compared_columns)


def test_handles_fewer_rows_than_shards():
    assert assign_shards(table(GRID_SCHEMA, []), ["x", "y"], 8).isEmpty()
    single_row_df = assign_shards(
        table(GRID_SCHEMA, [(1, 1.0, "a")]), ["x"], 8, weight=F.lit(None)
    )
    assert values(single_row_df, "shard", "slot") == [(4, 0)]
