"""Test per-sensor shuffling and edge-case gap filling in site timeline alignment."""

from collections import Counter

from pyspark.sql import functions as F

from dewline.operators import recent_history
from tests import test_scaling
from tests.build import bucket, sensor, table
from tests.shuffles import get_shuffle_row_counts

estate = test_scaling.estate


def test_alignment_shuffles_full_input_only_once(estate):
    largest, *others = get_shuffle_row_counts(
        lambda: recent_history.align_to_site_timeline(estate.mart)
    )
    assert largest == estate.mart.count()
    assert sum(others) < largest / 10


def test_small_site_is_aligned_in_one_partition(estate):
    small_site_df = table(
        "sensor_mart", [row for n in range(12) for row in sensor(1, f"t{n}", [20])]
    )
    partition_ids = recent_history.align_to_site_timeline(small_site_df).select(
        F.spark_partition_id()
    )
    assert partition_ids.distinct().count() == 1


def test_alignment_handles_nulls_duplicates_and_off_grid_timestamps(spark):
    readings = [
        *sensor(1, "t", {1: 21, 3: None, 9: 23}) * 2,
        *sensor(1, "t", {1: 20}),
        *sensor(1, None, {0: None, 1.5: 7}),
        *sensor(1, "silent", {3: None}),
        *sensor(2, "t", {5: 18}),
        *sensor(None, "t", {2: 1}),
        (1, None, "t", 4),
        (1, None, "timeless", 4),
    ]
    timeline = [0, 1, 1.5, 3, 9]
    # When a bucket has two values, backfill uses the lower and forward fill uses the higher.
    filled = {"t": [20, 21, 21, 21, 23], None: [7] * 5, "silent": [None] * 5}
    observed = {("t", 1), ("t", 9), (None, 1.5)}
    expected = [
        (1, bucket(offset), name, value, (name, offset) in observed, bucket(9))
        for name, sensor_values in filled.items()
        for offset, value in zip(timeline, sensor_values, strict=True)
    ]
    expected.append((2, bucket(5), "t", 18, True, bucket(5)))
    result = recent_history.align_to_site_timeline(table("sensor_mart", readings))
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_alignment_returns_no_rows_for_empty_input(spark):
    assert recent_history.align_to_site_timeline(table("sensor_mart", [])).isEmpty()
