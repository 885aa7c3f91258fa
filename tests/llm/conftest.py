"""Fixtures for the corpus tests, which all use the shared Spark session."""

import pytest


@pytest.fixture(autouse=True)
def active_session(spark):
    return spark


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test partitions are not merged into one."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)
