"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from dewline.cli import main


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "Whether to ventilate" in capsys.readouterr().out


def test_query_uses_as_of_time_and_writes_output(spark, folder, tmp_path):
    output_path = str(tmp_path / "result")
    as_of_args = ["--as-of", "2030-01-01T00:00:00+01:00"]
    main(
        [
            "query",
            "room_sensor_status",
            "--data",
            folder,
            "--output",
            output_path,
            *as_of_args,
        ]
    )
    statuses = {row.status for row in spark.read.parquet(output_path).collect()}
    assert statuses == {"unset", "never_seen", "stale"}


def test_job_without_data_exits_with_clear_error(folder, store):
    with pytest.raises(SystemExit, match="no rows in the 30 days"):
        main(
            [
                "forecast",
                "--data",
                folder,
                "--store",
                store.root,
                "--as-of",
                "2030-01-01",
            ]
        )


def test_command_cleans_up_intermediate_tables(spark, folder):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("dewline-*"))
    main(["query", "lag_one_training_set", "--data", folder])
    assert set(checkpoint_dir.glob("dewline-*")) == paths_before
