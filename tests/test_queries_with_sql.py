"""Test that each query with DuckDB reference SQL returns exactly the same columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from meterlake import queries
from meterlake.queries import sql
from meterlake.storage.scratch import materialize
from tests.comparing import assert_matches_sql

QUERIES = queries.get_queries_by_name()
STATEMENTS = sql.load_statements()


@pytest.fixture(scope="module")
def results(spark, awkward_folder, request):
    """Run the selected queries concurrently, since a single query on this small dataset leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name):
        return materialize(QUERIES[name](spark, awkward_folder))

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_reference_sql(results, awkward_folder, name):
    assert_matches_sql(results[name].result(), STATEMENTS[name], awkward_folder)
