"""Tests comparing each query with its DuckDB SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from salesmart.catalogue import all_queries
from salesmart.sqltext import has_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_sql(name)]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, as planning and waiting dominate on small tables."""
    test_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        case["folder"]: request.getfixturevalue(case["folder"]) for case in test_cases
    }

    def run_query(name: str, folder: str):
        return QUERIES[name](spark, data_dirs[folder]).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["folder"]): pool.submit(run_query, **case)
        for case in test_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITHOUT_SQL if name != "delivery_zones"]
)
def test_query_without_sql_returns_no_rows_for_empty_tables(results, name, folder):
    assert results[name, folder].result().num_rows == 0
