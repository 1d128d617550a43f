"""Tests that each query with a SQL definition returns exactly the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from platewatch.catalog import discover_queries
from platewatch.definitions import has_sql_definition, load_sql_definition
from tests.compare import assert_matches_sql, connect

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if has_sql_definition(name)
}


@pytest.fixture(scope="module")
def comparisons(request, setting) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since Spark's scheduling overhead dominates on small tables."""
    spark, data_dir = setting
    tests = [
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_definition"
    ]
    selected_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, data_dir),
            connect(data_dir),
            load_sql_definition(name),
        )

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_definition(comparisons, name):
    comparisons[name].result()
