"""Tests for every built-in query on sample, edge-case and empty datasets.

Each query is checked against its reference SQL if it has any, and otherwise by brute force. The
edge-case dataset is also run as if it were large, without broadcasts or small-input optimizations.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import brute_force
from tests.support import QUERIES, to_multiset, records, run_sql, get_reference_sql

LARGE_VARIANT_SUFFIX = "_as_large"


@pytest.fixture(scope="module")
def results(request, spark, no_broadcast, folders):
    """Yield a future per selected case, run concurrently since no case saturates the cores."""

    def run_query(name: str, dataset: str) -> list[dict]:
        session = no_broadcast if dataset.endswith(LARGE_VARIANT_SUFFIX) else spark
        return records(
            QUERIES[name](session, folders[dataset.removesuffix(LARGE_VARIANT_SUFFIX)])
        )

    items = [item for item in request.session.items if "results" in item.fixturenames]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"]) for item in items
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize(
    "data", ["sf0.01", "awkward", "empty", f"awkward{LARGE_VARIANT_SUFFIX}"]
)
def test_query_matches_reference(name, data, results, folders):
    rows = results[name, data].result()
    data_dir = folders[data.removesuffix(LARGE_VARIANT_SUFFIX)]
    if sql := get_reference_sql(name):
        assert to_multiset(rows) == to_multiset(run_sql(data_dir, sql))
    else:
        getattr(brute_force, name)(rows, lambda sql: run_sql(data_dir, sql))
    assert rows or data == "empty"
