"""Test that queries with DuckDB reference SQL match its results and have scalable plans."""

import re
from importlib import import_module

import pytest

from dewline.queries.catalog import all_queries
from tests.compare import assert_same_rows, to_pandas, run_duckdb_query

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|SinglePartition"
)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, folder, name):
    result = QUERIES[name](spark, folder)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.findall(UNSCALABLE_PLAN_PATTERN, plan)

    expected = run_duckdb_query(folder, STATEMENTS[name])
    assert not expected.empty
    assert_same_rows(to_pandas(result), expected)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
