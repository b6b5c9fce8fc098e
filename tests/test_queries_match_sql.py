"""Tests that every query with an exact result matches its reference SQL run in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from closebook.queries.catalog import all_queries
from tests.support import assert_matches_sql, collect_sql_statements

SQL_STATEMENTS = collect_sql_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir) -> dict[str, Future]:
    """Run the selected comparisons concurrently, since a serial run leaves most cores idle."""

    def compare(name: str) -> None:
        assert_matches_sql(
            all_queries()[name](spark, awkward_dir), awkward_dir, SQL_STATEMENTS[name]
        )

    selected = [
        item.callspec.id
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in selected}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
