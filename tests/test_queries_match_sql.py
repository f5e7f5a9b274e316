"""Test each exact query against its equivalent SQL on typical, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from adtally.catalog import Query, equivalent_sql, discover_queries
from tests.support import assert_matches_sql

QUERIES = discover_queries()
EXACT_QUERY_NAMES = [name for name, query in QUERIES.items() if equivalent_sql(query)]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir, empty_dir):
    """Run the selected queries' comparisons concurrently, as small jobs leave most cores idle."""

    def compare(query: Query, data_dir: str) -> None:
        assert_matches_sql(query(spark, data_dir), equivalent_sql(query), data_dir)

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    data_dirs = (small_dir, odd_dir, empty_dir)
    pool = ThreadPoolExecutor(8)
    yield {
        name: [pool.submit(compare, QUERIES[name], data_dir) for data_dir in data_dirs]
        for name in (item.callspec.params["name"] for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_matches_equivalent_sql(comparisons, name):
    for future in comparisons[name]:
        future.result()


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
