"""Lookup of predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dewline.queries import (
    features,
    forecasts,
    health,
    ingest,
    mart,
    models,
    rooms,
    steps,
    streams,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    mart,
    health,
    weather,
    features,
    rooms,
    forecasts,
    models,
    streams,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
