"""Test that streaming output matches batch output regardless of row order, restarts and replays."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from dewline.plans import features as feature_jobs
from dewline.queries import features, features_sql, streams_sql
from dewline.queries.mart import mart_15min
from dewline.sources.dataset import Dataset
from dewline.sources.tables import RAW
from tests.compare import assert_same_rows, to_pandas, run_duckdb_query, values


def split_randomly(folder, table_name, num_splits):
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    shuffled_indices = random.Random(7).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    return [
        arrow_table.take(shuffled_indices[i::num_splits]) for i in range(num_splits)
    ]


def delete_last_commits(store):
    """Delete each stream's latest commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(store.root).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_stream_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table sensor_data"):
        Dataset(spark, str(tmp_path)).stream("sensor_data")


def test_feature_pipeline_can_restart_after_each_stage(
    spark, folder, store, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    for stage in ("start_ingest", "start_mart_refresh"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(feature_jobs, stage, interrupt)
            features.events_to_features(spark, folder, store)
    features.events_to_features(spark, folder, store)
    delete_last_commits(store)

    expected = run_duckdb_query(folder, features_sql.EVENTS_TO_FEATURES)
    assert_same_rows(
        to_pandas(features.events_to_features(spark, folder, store)), expected
    )
    expected_raw = run_duckdb_query(
        folder, f"FROM sensor_data UNION ALL BY NAME ({streams_sql.STREAM_INGEST})"
    )
    assert store.read(RAW).count() == len(expected_raw)
