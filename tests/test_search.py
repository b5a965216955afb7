"""Tests for individual searches, using a store small enough to verify by hand."""

from datetime import date, datetime

import pytest

from accesslens.functions.urls import KEEP_UNDERSCORE, OntologyNaming
from accesslens.operators.search import (
    filter_endpoint,
    filter_path_token,
    list_requests,
    search,
)
from accesslens.operators.search_batch import answer_searches
from accesslens.reports.parameters import parameter_stats
from accesslens.reports.usage import resource_stats
from accesslens.sources.snapshot import Snapshot
from tests.support import to_multiset, column, write_snapshot

FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)
# Resource id, path, date, country id and parameters of each request.
REQUESTS = [
    (
        1,
        "/ols4/ontologies/efo",
        FIRST,
        1,
        [("ontologyId", "efo"), ("ontologyId", "efo")],
    ),
    (1, "/ols4/terms/EFO_1", SECOND, None, []),
    (1, "/ols4/search", SECOND, 1, [("ontologyId", "efo")]),
    (1, "/ols4/ontologies/efo2", SECOND, 1, [("ontologyId", "EFO")]),
    (2, "/gwas/a_b", FIRST, 2, [("page", "0"), ("page", "0")]),
    (2, "/gwas/aXb", SECOND, 1, [("page", "0"), ("size", "20"), ("size", None)]),
]
SEARCHES = [
    (dict(resource="OLS", ontology_id="efo"), "OLS", 3),
    (
        dict(resource="ols", ontology_id="efo", endpoint="/x", parameters="{broken"),
        "OLS",
        3,
    ),
    (dict(resource="OLS", ontology_id="efo", country="France", start=SECOND), "OLS", 1),
    (dict(resource="OLS", ontology_id="--"), "OLS", 0),
    (dict(resource="ols"), "ols", 0),
    (dict(resource="GWAS", ontology_id="efo"), "GWAS", 2),
    (dict(resource="GWAS", endpoint="/gwas/a_b"), "GWAS", 2),
    (dict(resource="GWAS", endpoint="/\\gwas/a\\_"), "GWAS", 1),
    (dict(resource="GWAS", endpoint="/gwas/\\"), "GWAS", 0),
    (dict(resource="GWAS", parameters='{"page": "0", "size": "20"}'), "GWAS", 1),
    (dict(resource="all", country="All", parameters="{}"), "ALL", 6),
    (dict(resource="ALL", country="France", end=FIRST), "ALL", 1),
    (dict(resource="ALL", country="france"), "ALL", 0),
    (dict(resource="ALL", start=SECOND, end=FIRST), "ALL", 0),
]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    criteria = [
        "resource",
        "start",
        "end",
        "ontology_id",
        "country",
        "endpoint",
        "parameters",
    ]
    indexed_requests = [(n, *request) for n, request in enumerate(REQUESTS)]
    param_rows = [
        (n, day, *pair) for n, _, _, day, _, pairs in indexed_requests for pair in pairs
    ]
    folder = write_snapshot(
        tmp_path_factory.mktemp("search"),
        resources=[(1, "OLS"), (2, "GWAS")],
        countries=[(1, "France"), (2, "Japan")],
        endpoints=[(n, path, resource) for n, resource, path, *_ in indexed_requests],
        requests=[
            (n, day, resource, n, datetime(2025, 1, 1, 23), country)
            for n, resource, _, day, country, _ in indexed_requests
        ],
        request_params=[(n, *row) for n, row in enumerate(param_rows)],
        api_searches=[
            (n, *map(case[0].get, criteria)) for n, case in enumerate(SEARCHES)
        ],
    )
    return Snapshot(spark, folder)


@pytest.mark.parametrize("criteria, resource, count", SEARCHES)
def test_single_search(star, criteria, resource, count):
    assert search(star, **criteria).collect() == ([(resource, count)] if count else [])


def test_batch_search_matches_single_searches(star):
    result = answer_searches(star, star.table("api_searches"))
    expected = [(n, resource, count) for n, (_, resource, count) in enumerate(SEARCHES)]
    assert to_multiset(
        result.select("search_id", "resource", "matching_requests")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "resource, parameters",
    [("", None), ("A", "{broken"), ("A", "[]"), ("A", {"page": 0})],
)
def test_search_rejects_invalid_criteria(star, resource, parameters):
    with pytest.raises(ValueError):
        search(star, resource, parameters=parameters)


def test_ontology_resource_is_configurable(star):
    naming = OntologyNaming(resource="GWAS", parameter="page")
    assert search(star, "gwas", ontology_id="0", naming=naming).collect() == [
        ("GWAS", 2)
    ]


def test_path_token_filter_matches_whole_tokens(star):
    assert column(filter_path_token(star, "Efo").requests, "request_id") == [0, 1]


def test_list_requests_by_path_prefix(star):
    result = list_requests(filter_endpoint(star, "/%/a_b"))
    assert column(result, "endpoint_path") == ["/gwas/aXb", "/gwas/a_b"]


def test_stats_include_nested_top_k_lists(star):
    assert sorted(resource_stats(star, k=1).collect()) == [
        ("GWAS", 2, 2, [(1, "/gwas/aXb", 1)]),
        ("OLS", 4, 4, [(1, "/ols4/ontologies/efo", 1)]),
    ]
    assert sorted(parameter_stats(star).collect()) == [
        ("ontologyId", 4, [(1, "efo", 3), (2, "EFO", 1)]),
        ("page", 3, [(1, "0", 3)]),
        ("size", 2, [(1, "20", 1), (2, None, 1)]),
    ]


def test_token_separator_is_configurable(star):
    naming = OntologyNaming(separator=KEEP_UNDERSCORE)
    assert search(star, "OLS", ontology_id="efo", naming=naming).collect() == [
        ("OLS", 2)
    ]
    first_search = star.table("api_searches").filter("search_id = 0")
    assert answer_searches(star, first_search, naming).first().matching_requests == 2
