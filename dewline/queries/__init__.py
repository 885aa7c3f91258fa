"""Predefined queries: functions that take a Spark session and a folder of input tables.

Each query applies operators or a job to the tables of a :class:`~dewline.sources.dataset.Dataset`
and never modifies its input. Queries that write accept a ``store``, which lets them resume or
repeat earlier runs; without one they start from scratch under ``spark.checkpoint.dir``.

Each module's ``*_sql`` counterpart is an independent reference implementation in plain DuckDB SQL
that is not optimized for scale. The tests compare the results of the two.
"""

from datetime import UTC, datetime

# Default scheduled run time for queries that take an ``as_of``.
AS_OF = datetime(2025, 7, 1, 4, tzinfo=UTC)
