"""Shared fixtures: a Spark session, and sample input tables extended with edge-case rows."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dewline.session import build_session
from dewline.sources.dataset import SCHEMAS, Dataset
from dewline.sources.store import Store
from tests import odd_rows
from tests.build import add_input_file, make_arrow_table

# Tests run many short jobs, for which the optimising JIT compiler costs more than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone has a half-hour offset and DST, to expose UTC assumptions."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def folder(spark, tmp_path_factory):
    """Build an input directory from the smallest sample tables and the edge-case sites."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.001")
    data_dir = tmp_path_factory.mktemp("tables")
    for table_name, rows in odd_rows.TABLES.items():
        add_input_file(
            data_dir, table_name, pq.read_table(sample_dir / f"{table_name}.parquet")
        )
        add_input_file(
            data_dir, table_name, make_arrow_table(SCHEMAS[table_name], rows)
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def data(spark, folder):
    return Dataset(spark, folder)
