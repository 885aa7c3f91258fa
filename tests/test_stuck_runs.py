"""Test partition sizing and run boundaries in stuck sensor detection."""

from dewline.operators import sensor_health
from tests.build import bucket, sensor, table
from tests.compare import values


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(sensor_health, "SORTED_ROWS_PER_TASK", 30)
    num_sites = 2 * spark.sparkContext.defaultParallelism
    rows = [
        row
        for site in range(num_sites)
        for row in sensor(site, "temperatur", [20] * 30)
    ]
    runs = sensor_health.detect_stuck_runs(table("sensor_mart", rows))
    assert runs.rdd.getNumPartitions() == num_sites
    assert values(runs, "site_id", "buckets") == [
        (site, 30) for site in range(num_sites)
    ]


def test_single_different_value_ends_run(spark):
    mart = table("sensor_mart", sensor(1, "temperatur", [5, 5, 6, 5, None, 5, 7, 7]))

    def collect_runs(min_buckets):
        return values(
            sensor_health.detect_stuck_runs(mart, min_buckets),
            "first_bucket",
            "buckets",
        )

    assert collect_runs(2) == [(bucket(0), 2), (bucket(3), 2), (bucket(6), 2)]
    assert collect_runs(1) == [
        (bucket(0), 2),
        (bucket(2), 1),
        (bucket(3), 2),
        (bucket(6), 2),
    ]
