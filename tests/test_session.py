"""Test storage and cleanup of intermediate results in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from dewline.session import materialize, run_concurrently, scratch_scope, get_shared_dir


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(3)))
        )
        assert scoped_file.exists()
    assert outer_file.exists() and not scoped_file.exists()
    assert outer_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
