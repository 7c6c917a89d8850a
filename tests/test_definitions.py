"""Tests that each query with an SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from tests.support import (
    assert_same_rows,
    query_duckdb,
    run_queries_concurrently,
    settings,
)
from tillmart.definitions import get_sql_definition
from tillmart.registry import all_queries

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_sql_definition(query)
}

# Run the edge-case data with non-default settings and auto-broadcast off to cover large-table plans.
SESSION_SETTINGS = {
    "small_history": {},
    "empty_history": {},
    "odd_history": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    },
}


@pytest.fixture(scope="module", params=SESSION_SETTINGS)
def outcome(request, spark):
    folder = request.getfixturevalue(request.param)
    with settings(spark, SESSION_SETTINGS[request.param]):
        return folder, run_queries_concurrently(spark, QUERIES_WITH_SQL, folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(outcome, name):
    folder, futures = outcome
    actual = futures[name].result()
    expected = query_duckdb(folder, get_sql_definition(QUERIES_WITH_SQL[name]))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
