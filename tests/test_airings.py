"""Tests for shuffle volume and edge-case contact events when measuring airings."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from dewline.operators import contacts, roles, weather
from dewline.queries.rooms import airing_effect
from dewline.session import materialize_copartitioned_join
from dewline.sources.dataset import SCHEMAS
from tests import test_scaling
from tests.build import add_input_file, make_arrow_table, bucket, table
from tests.compare import values
from tests.shuffles import get_shuffle_row_counts

estate = test_scaling.estate

TICK = timedelta(microseconds=1)


def make_airing_events(room_id, opened_at, closed_at) -> list[tuple]:
    return [(room_id, "window", opened_at, True), (room_id, "window", closed_at, False)]


def test_airing_effect_aligns_only_aired_rooms_without_reshuffling_series(estate):
    events = [
        row for n in range(20) for row in make_airing_events(n, bucket(50), bucket(52))
    ]
    add_input_file(
        estate.folder,
        "window_events",
        make_arrow_table(SCHEMAS["window_events"], events),
    )
    sensor_shuffle, room_shuffle, *other_shuffles = get_shuffle_row_counts(
        lambda: airing_effect(estate.spark, estate.folder)
    )
    assert (sensor_shuffle, room_shuffle) == (80 * 400, 20 * 400)
    assert max(other_shuffles) <= 20 * 10


def test_repeated_contact_events_are_shuffled_once(estate):
    events_df = table(
        "window_events", [(1, "door", bucket(n), n in (7, 8)) for n in range(500)]
    )
    largest_shuffle, *other_shuffles = get_shuffle_row_counts(
        lambda: contacts.ventilation_periods(events_df)
    )
    assert largest_shuffle == 500
    assert max(other_shuffles) < 100


def test_large_site_weather_is_replicated_to_few_partitions(estate):
    spans_df = roles.materialize_room_spans(estate.mart, estate.rooms)
    room_weather_df = weather.slice_responses_per_room(
        spans_df, weather.current(estate.responses)
    )
    rows_per_partition = values(
        room_weather_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(count for (count,) in rows_per_partition) == 80
    assert 1 < len(rows_per_partition) <= 3


def test_failed_copartitioned_join_restores_session_config(spark):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        materialize_copartitioned_join(spark.range(1).selectExpr("1 div id AS ratio"))
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_ties_resolve_to_open_across_midnight_and_incomplete_events_are_ignored(spark):
    tied_events = [
        (1, "window", bucket(79), state) for state in (False, True, False, True, False)
    ]
    incomplete_events = [
        (2, "window", None, True),
        (2, None, bucket(0), True),
        (2, "a", bucket(0), None),
    ]
    events = [
        *tied_events,
        (1, "window", bucket(200), False),
        *incomplete_events,
        *make_airing_events(2, bucket(1), bucket(2)) * 2,
        *make_airing_events(None, bucket(1), bucket(2)),
    ]
    actual = values(contacts.ventilation_periods(table("window_events", events)))
    assert actual == [(1, bucket(79), bucket(200)), (2, bucket(1), bucket(2))]
