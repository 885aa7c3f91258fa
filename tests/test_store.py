"""Test store idempotency and recovery from failed writes and interrupted merges."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dewline.errors import SchemaMismatchError
from dewline.sources.store import Store
from dewline.sources.tables import Table, partition_by_day, sum_by_key
from tests.build import bucket, table
from tests.compare import values

COUNTS = Table(
    "counts",
    "time timestamp, amount bigint",
    partition_by_day("time"),
    fold=sum_by_key("time"),
)
MONDAY = bucket(-96)
TUESDAY = bucket(0)
WEDNESDAY = bucket(96)


def counts(*rows):
    return table(COUNTS.schema, rows)


def add_up(stored, changes):
    return stored.union(changes).groupBy("time").agg(F.sum("amount").alias("amount"))


def list_data_files(store, day) -> list[Path]:
    return sorted(Path(store.path(COUNTS), f"day={day.date()}").glob("*.parquet"))


def test_missing_table_reads_as_empty(store):
    assert store.read(COUNTS).dtypes == counts().dtypes
    assert store.read(COUNTS).isEmpty()


def test_append_once_deduplicates_by_load_id_only(store):
    load_ids = ["a/b:c", "a/b:c", "7"]
    assert [
        store.append_once(COUNTS, counts((MONDAY, 1)), load_id) for load_id in load_ids
    ] == [1, 0, 1]
    store.append_once(COUNTS, counts(), "empty")
    assert values(store.read(COUNTS)) == [(MONDAY, 1), (MONDAY, 1)]


def test_failed_load_commits_no_rows_and_can_be_retried(store):
    df = counts((MONDAY, 1), (TUESDAY, 0)).repartition(2)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.append_once(
            COUNTS, df.withColumn("amount", F.expr("1 div amount")), "run"
        )
    assert store.read(COUNTS).isEmpty()
    assert store.append_once(COUNTS, df, "run")


@pytest.mark.parametrize("schema", ["time timestamp", "time timestamp, amount int"])
def test_append_once_rejects_schema_mismatch(store, schema):
    with pytest.raises(SchemaMismatchError):
        store.append_once(COUNTS, table(schema, []), "run")


def test_replace_overwrites_all_partitions(store):
    store.replace(COUNTS, counts((MONDAY, 1)))
    store.replace(COUNTS, counts((TUESDAY, 2)))
    assert values(store.read(COUNTS)) == [(TUESDAY, 2)]


def test_unmanaged_and_append_only_directories_are_not_overwritten(store):
    store.append_once(COUNTS, counts((MONDAY, 1)), "load")
    with pytest.raises(FileExistsError):
        store.replace(COUNTS, counts())
    with pytest.raises(FileExistsError):
        store.upsert(COUNTS, counts((MONDAY, 2)), ["time"])
    assert values(store.read(COUNTS)) == [(MONDAY, 1)]


def test_upsert_rewrites_only_affected_partitions(store):
    store.create(COUNTS, counts((MONDAY, 1), (TUESDAY, 2)))
    monday_files = list_data_files(store, MONDAY)
    store.upsert(COUNTS, counts((TUESDAY, 5), (WEDNESDAY, 6)), ["time"])
    assert values(store.read(COUNTS)) == [(MONDAY, 1), (TUESDAY, 5), (WEDNESDAY, 6)]
    assert monday_files and list_data_files(store, MONDAY) == monday_files


def test_merge_is_idempotent_per_change_id(store):
    for change_id in ("first", "first", "second", "second"):
        store.merge(COUNTS, counts((MONDAY, 1)), add_up, change_id)
    assert values(store.read(COUNTS)) == [(MONDAY, 2)]


@pytest.mark.parametrize("marker", ["_change_batch", "_pending", "_applied"])
def test_merge_recovers_from_interruption_at_any_step(
    spark, store, monkeypatch, marker
):
    store.create(COUNTS, counts((MONDAY, 1), (TUESDAY, 1)))
    changes = counts((TUESDAY, 10), (WEDNESDAY, 10))

    def fail_before_marker(operation, *paths):
        if paths[-1].endswith(marker):
            raise InterruptedError
        operation(*paths)

    monkeypatch.setattr(
        store.files, "touch", partial(fail_before_marker, store.files.touch)
    )
    monkeypatch.setattr(
        store.files, "rename", partial(fail_before_marker, store.files.rename)
    )
    with pytest.raises(InterruptedError):
        store.merge(COUNTS, changes, add_up, "batch")
    if marker == "_applied":
        # Simulate an overwrite that deleted the old partition but failed before moving in the new one.
        for path in list_data_files(store, TUESDAY):
            path.unlink()

    Store(spark, store.root).merge(COUNTS, changes, add_up, "batch")
    assert values(store.read(COUNTS)) == [(MONDAY, 1), (TUESDAY, 11), (WEDNESDAY, 10)]


def count_rows_by_file(store) -> dict[Path, int]:
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(store.root).rglob("*.parquet")
    }


def test_add_changes_writes_only_changed_rows(spark, store):
    day_df = spark.range(100_000).selectExpr(
        "timestamp_millis(id) AS time", "1L AS amount"
    )
    store.create(COUNTS, day_df)
    before = count_rows_by_file(store)
    store.add_changes(COUNTS, day_df.filter("unix_millis(time) % 10000 = 0"), "batch")

    after = count_rows_by_file(store)
    assert before.keys() < after.keys() and sum(after.values()) == 100_010
    assert values(store.read(COUNTS).groupBy("amount").count()) == [
        (1, 99_990),
        (2, 10),
    ]


def test_changes_apply_exactly_once_across_replays_restarts_and_compactions(
    spark, store
):
    store.create(COUNTS, counts((MONDAY, 1)))
    monday_files = list_data_files(store, MONDAY)
    for change_ids in ("ab", "bccdeff"):
        store = Store(spark, store.root, compact_after=3)
        for change_id in change_ids:
            store.add_changes(COUNTS, counts((TUESDAY, 1)), change_id)

    assert values(store.read(COUNTS)) == [(MONDAY, 1), (TUESDAY, 6)]
    assert values(spark.read.parquet(store.path(COUNTS)), "amount") == [(1,), (6,)]
    assert list_data_files(store, MONDAY) == monday_files
    # Each run deletes only the change files it wrote.
    remaining_dirs = {
        path.parent.name
        for path in count_rows_by_file(store)
        if "compacted" in path.parts
    }
    assert remaining_dirs == {"change=000000_a", "change=000001_b"}


@pytest.mark.parametrize("step", ["_pending", "compacted/b", "_applied"])
def test_compaction_recovers_from_interruption_at_any_step(
    spark, store, monkeypatch, step
):
    def fail_before_step(operation, *paths):
        if paths[-1].endswith(step):
            raise InterruptedError
        operation(*paths)

    store = Store(spark, store.root, compact_after=1)
    for name in ("touch", "make_folder", "rename"):
        operation = getattr(store.files, name)
        monkeypatch.setattr(store.files, name, partial(fail_before_step, operation))
    store.add_changes(COUNTS, counts((MONDAY, 1)), "a")
    with pytest.raises(InterruptedError):
        store.add_changes(COUNTS, counts((MONDAY, 10)), "b")

    restarted_store = Store(spark, store.root)
    assert values(restarted_store.read(COUNTS)) == [(MONDAY, 11)]
    for change_id in "bc":
        restarted_store.add_changes(COUNTS, counts((MONDAY, 10)), change_id)
    assert values(restarted_store.read(COUNTS)) == [(MONDAY, 21)]


def test_high_water_mark_never_decreases(store):
    assert store.mark("job") is None
    for value in (9, 10, 3):
        store.raise_mark("job", value)
    assert store.mark("job") == 10
