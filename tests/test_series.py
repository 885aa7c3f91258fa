"""Test gap filling, time splits and skew-handling operators against plain Python references."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dewline.operators import series, skew
from tests.build import table
from tests.compare import values

pytestmark = pytest.mark.usefixtures("spark")

SERIES_SCHEMA = "site_id bigint, ts int, x double"


def fill_by_hand(cells):
    fill_value = next((cell for cell in cells if cell is not None), None)
    return [(fill_value := fill_value if cell is None else cell) for cell in cells]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.none() | st.integers(-5, 5), max_size=12), min_size=5, max_size=20
    )
)
def test_gaps_are_filled_per_site_regardless_of_row_order(sites):
    def build_rows(fill_fn):
        return [
            (n, *cell)
            for n, cells in enumerate(sites)
            for cell in enumerate(fill_fn(cells))
        ]

    rows = build_rows(list)
    random.Random(0).shuffle(rows)
    assert values(
        series.fill_gaps(table(SERIES_SCHEMA, rows), "site_id", ["x"])
    ) == build_rows(fill_by_hand)


def test_split_assigns_first_80_percent_to_training():
    df = table(
        SERIES_SCHEMA, [(size, ts, 0) for size in (1, 4, 5, 839) for ts in range(size)]
    )
    train_counts = (
        series.split_by_time(df)
        .groupBy("site_id")
        .agg(F.count_if("is_train").alias("n"))
    )
    assert values(train_counts) == [(1, 0), (4, 3), (5, 4), (839, 671)]


def test_split_drops_gap_rows_between_train_and_test():
    split_df = series.split_by_time(
        table(SERIES_SCHEMA, [(1, ts, 0) for ts in range(10)]), gap_rows=4
    )
    assert values(split_df, "ts", "is_train") == [
        (ts, ts < 4) for ts in (0, 1, 2, 3, 8, 9)
    ]


def test_blockwise_row_numbers_are_consecutive():
    rows = [
        (site, ts, x)
        for site in (1, 2)
        for ts in range(0, 60, site * 3)
        for x in range(3)
    ]
    week = F.expr("ts div 7")
    numbered = skew.with_row_numbers(
        table(SERIES_SCHEMA, rows), "site_id", week, ["ts", "x"]
    )
    expected = [
        sum(other[0] == row[0] and other <= row for other in rows) for row in rows
    ]
    assert [row[-1] for row in values(numbered)] == expected


def test_salted_join_keeps_all_matches_and_spreads_skewed_key(spark):
    rooms = table("site_id bigint, room_id int", [(min(n, 3), n) for n in range(300)])
    sites = table(
        "site_id bigint, name string", [(1, "small"), (3, "large"), (4, "empty")]
    )
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        joined = skew.salted_join(rooms, sites, "room_id")
        result = values(
            joined.withColumn("task", F.spark_partition_id()), "room_id", "name", "task"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert [row[:2] for row in result] == [
        (1, "small"),
        *((n, "large") for n in range(3, 300)),
    ]
    assert len({partition_id for _, _, partition_id in result}) == 8
