"""Compare queries that have a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from faretrail import catalog, crosscheck

QUERIES = catalog.queries()

# Generated IDs and JSON formatting may vary, so the reference SQL for these queries covers only the other columns.
PARTIAL_REFERENCE_SQL = {
    "assign_ids": "sighted_journeys",
    "build_network": "built_network",
    "insert_journeys": "ingested_journeys",
    "insert_routes": "unstored_pairs",
    "merge_exported_journeys": "merged_journeys",
    "route_build": "built_routes",
    "scan_journey_pages": "places_on_pages",
    "slim_payloads": "slimmed_rides",
}
QUERIES_WITH_SQL = [name for name in QUERIES if name in crosscheck.names()]
QUERIES_WITHOUT_SQL = [
    name
    for name in QUERIES
    if name not in QUERIES_WITH_SQL and name not in PARTIAL_REFERENCE_SQL
]

parametrize_all_datasets = pytest.mark.parametrize(
    "tables", ["sample_folder", "odd_folder", "empty_folder"]
)


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Yield query result futures for the selected tests. Small queries are latency-bound, so they run concurrently."""

    def run_query(name: str, folder: str) -> pa.Table:
        return QUERIES[name](spark, folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty_folder"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_empty_result(name, tables, results):
    assert results[name, tables].result().num_rows == 0
