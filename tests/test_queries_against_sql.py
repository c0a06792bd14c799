"""Check each built-in query against its reference SQL statement, where one is defined."""

from __future__ import annotations

import sys
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ledgerlake.cli import get_builtin_queries
from ledgerlake.runtime import temporary_settings
from tests.compare import assert_matches_sql
from tests.conftest import LARGE_DATA_SETTINGS

QUERIES = get_builtin_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def run_selected_queries(request, spark, input_dir: str) -> dict[str, Future]:
    """Run the queries for a class's selected tests concurrently, since planning dominates runtime on small tables."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, input_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


@pytest.fixture(scope="class")
def ordinary_results(request, spark, data_dir):
    return run_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="class")
def odd_results(request, spark, odd_dir):
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        return run_selected_queries(request, spark, odd_dir)


@pytest.mark.parametrize("name", STATEMENTS)
class TestOnOrdinaryTables:
    def test_matches_reference_sql(self, ordinary_results, data_dir, name):
        assert_matches_sql(ordinary_results[name].result(), STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
class TestOnOddTablesWithHotKeys:
    def test_matches_reference_sql(self, odd_results, odd_dir, name):
        assert_matches_sql(odd_results[name].result(), STATEMENTS[name], odd_dir)
