"""Brute-force checks for queries whose results are approximate or not fully specified.

Each check is named after its query and takes the result rows and a function that runs SQL on the
same input tables.
"""

import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from operator import itemgetter

import numpy as np
import pytest

from accesslens.queries import shared_sql as shared
from accesslens.queries.wide_sql import (
    EVENT_COLUMNS,
    EVENT_KEY,
    FILE_FEED_CTE,
    RECENT_RESOURCE_SUMMARY,
    STORE_FEED_CTE,
)
from tests.support import to_multiset


def _group_by_key(rows, *key):
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*key)(row)].append(row)
    return groups


def _index_by_key(rows, *key):
    rows_by_key = {itemgetter(*key)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _pair_by_key(rows, expected, *key):
    rows, expected = _index_by_key(rows, *key), _index_by_key(expected, *key)
    assert rows.keys() == expected.keys()
    return [(rows[row_key], expected[row_key]) for row_key in rows]


def _is_within_tolerance(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def _check_dimension(rows, id_column, expected, *key):
    _index_by_key(rows, id_column)
    for row, previous_row in _pair_by_key(rows, expected, *key):
        assert row["previous_id"] == previous_row[id_column]
        assert row[id_column] is not None and previous_row[id_column] in (
            None,
            row[id_column],
        )


def upsert_resources(rows, sql):
    expected = sql(f"""
        WITH {shared.ENTRIES} FROM resources FULL JOIN (
            SELECT DISTINCT resource_name FROM staged
            WHERE NOT broken AND length(resource_name) <= 100) USING (resource_name)""")
    _check_dimension(rows, "resource_id", expected, "resource_name")


def upsert_countries(rows, sql):
    expected = sql(f"""
        WITH {shared.ENTRIES} FROM countries
        FULL JOIN (SELECT DISTINCT country_name FROM sound WHERE country_name != '')
        USING (country_name)""")
    _check_dimension(rows, "country_id", expected, "country_name")


def upsert_endpoints(rows, sql):
    expected = sql(f"""
        WITH {shared.ENTRIES} FROM endpoints JOIN resources USING (resource_id)
        FULL JOIN (SELECT DISTINCT resource_name, endpoint_path FROM sound)
        USING (resource_name, endpoint_path)""")
    _check_dimension(rows, "endpoint_id", expected, "resource_name", "endpoint_path")


def setup_wide_table(rows, sql):
    for row, input_row in _pair_by_key(
        rows, sql(f"WITH {shared.WIDE} FROM wide"), "insert_no"
    ):
        ontology_ids = re.findall("/ols4/ontologies/([^/?]+)", input_row["endpoint"])
        assert row == input_row | {
            "event_id": row["event_id"],
            "endpoint_base": input_row["endpoint"].partition("?")[0],
            "ontology_id": (
                ontology_ids[0]
                if ontology_ids and input_row["resource"] == "OLS"
                else ""
            ),
            "year": input_row["request_date"].year,
            "month": input_row["request_date"].month,
        }
    key = EVENT_KEY.split(", ")
    fingerprints = _group_by_key(rows, "event_id")
    assert None not in fingerprints
    assert (
        len(fingerprints)
        == len(_group_by_key(rows, *key))
        == len(_group_by_key(rows, "event_id", *key))
    )


def recent_resource_summary_approx(rows, sql):
    for row, exact in _pair_by_key(rows, sql(RECENT_RESOURCE_SUMMARY), "resource"):
        assert row["requests"] == exact["requests"]
        assert _is_within_tolerance(row["unique_endpoints"], exact["unique_endpoints"])
        assert _is_within_tolerance(row["countries"], exact["countries"])


def monthly_distinct_endpoints_approx(rows, sql):
    expected = sql("""
        SELECT resource, period, count(*) AS requests, count(DISTINCT endpoint) AS endpoints
        FROM (FROM wide_requests SELECT *, unnest([strftime(request_date, '%Y-%m'), 'ALL']) period)
        GROUP BY ALL""")
    for row, exact in _pair_by_key(rows, expected, "resource", "period"):
        assert row["requests"] == exact["requests"]
        assert _is_within_tolerance(row["unique_endpoints"], exact["endpoints"])


def heavy_urls_approx(rows, sql):
    urls = sql("SELECT url_path FROM web_hits WHERE url_path IS NOT NULL")
    counts = Counter(row["url_path"].partition("?")[0] for row in urls)
    assert to_multiset(rows) == to_multiset(
        {"endpoint_path": path, "hits": hits, "total_hits": len(urls)}
        for path, hits in counts.items()
        if hits * 200 >= len(urls)
    )


def index_lag_quantiles(rows, sql):
    expected = sql(f"""
        WITH {shared.HITS}
        SELECT log_kind, date_trunc('month', request_timestamp)::DATE AS month_start,
            count(*) FILTER ({shared.to_utc("indexed_at")}::DATE > request_timestamp::DATE) AS later,
            list_sort(list((epoch_us(indexed_at) - epoch_us(request_timestamp)) / 1e6)) AS lags
        FROM hits WHERE request_timestamp IS NOT NULL GROUP BY ALL""")
    for row, exact in _pair_by_key(rows, expected, "log_kind", "month_start"):
        n = len(exact["lags"])
        assert (row["hits"], row["next_day_hits"]) == (n, exact["later"])
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            ranks = (
                rank for rank, lag in enumerate(exact["lags"], 1) if lag == row[name]
            )
            assert any(abs(rank - quantile * n) <= n / 1000 + 1 for rank in ranks)


def _check_one_candidate_per_key(rows, candidates, key):
    rows, candidates = _index_by_key(rows, *key.split(", ")), _group_by_key(
        candidates, *key.split(", ")
    )
    assert rows.keys() == candidates.keys()
    assert all(row in candidates[row_key] for row_key, row in rows.items())


def stream_load_staged_files(rows, sql):
    candidates = sql(f"""
        WITH {shared.ENTRIES}, {shared.STORED}
        SELECT {shared.REQUEST_KEY}, first(country ORDER BY pos) AS country_name,
            coalesce(first(parameters ORDER BY pos) FILTER (len(pairs) > 0), '{{}}') AS parameters
        FROM sound ANTI JOIN stored USING ({shared.REQUEST_KEY})
        GROUP BY {shared.REQUEST_KEY}, file_path""")
    _check_one_candidate_per_key(rows, candidates, shared.REQUEST_KEY)


def stream_wide_file_feed(rows, sql):
    _check_one_candidate_per_key(
        rows, sql(f"WITH {FILE_FEED_CTE} SELECT {EVENT_COLUMNS} FROM feed"), EVENT_KEY
    )


def stream_wide_store_feed(rows, sql):
    missing_sql = f"SELECT {EVENT_COLUMNS} FROM feed ANTI JOIN wide USING ({EVENT_KEY})"
    _check_one_candidate_per_key(
        rows, sql(f"WITH {STORE_FEED_CTE}, {shared.WIDE} {missing_sql}"), EVENT_KEY
    )


def _daily_counts(sql) -> dict:
    counts_sql = (
        "SELECT resource_name, request_date, count(*) AS n FROM stored GROUP BY ALL"
    )
    rows = sql(f"WITH {shared.STORED} {counts_sql}")
    return {(row["resource_name"], row["request_date"]): row["n"] for row in rows}


def gap_day_estimates(rows, sql):
    daily_counts = _daily_counts(sql)
    names = sorted({name for name, _ in daily_counts})
    days = sorted({day for _, day in daily_counts})
    counts = np.array(
        [daily_counts.get((name, day), 0) for name in names for day in days],
        dtype=float,
    )
    counts = counts.reshape(len(names), len(days))
    observed = counts > 0
    day_factors = np.ones(len(days))
    for _ in range(20_000):
        resource_factors = counts.sum(axis=1) / (observed @ day_factors)
        day_factors = counts.sum(axis=0) / (resource_factors @ observed)
    reachable = observed
    for _ in names:
        reachable = reachable @ observed.T @ observed
    expected = {
        (name, day): resource_factors[i] * day_factors[j]
        for i, name in enumerate(names)
        for j, day in enumerate(days)
        if reachable[i, j]
        and not observed[i, j]
        and observed[i, :j].any()
        and observed[i, j:].any()
    }
    actual = _index_by_key(rows, "resource_name", "request_date")
    estimates = {key: row["estimated_requests"] for key, row in actual.items()}
    assert estimates == pytest.approx(expected, rel=1e-9)


def daily_traffic_forecast(rows, sql):
    daily_counts = _daily_counts(sql)
    training_totals = Counter()
    for (name, day), requests in daily_counts.items():
        if date(2024, 11, 1) <= day <= date(2025, 2, 14):
            training_totals[name] += requests
    forecast_dates = [
        date(2025, 2, 15) + timedelta(days=offset) for offset in range(14)
    ]
    forecasts = _index_by_key(rows, "resource_name", "request_date")
    assert forecasts.keys() == {
        (name, day) for name in training_totals for day in forecast_dates
    }
    for (name, day), row in forecasts.items():
        assert row["actual"] == daily_counts.get((name, day), 0)
        assert row["baseline"] == pytest.approx(training_totals[name] / 106)
        assert 0 <= row["forecast"] < math.inf


def country_usage_clusters(rows, sql):
    geolocated_requests = sql(
        f"WITH {shared.STORED} FROM stored WHERE country_id IS NOT NULL"
    )
    resources = sorted({request["resource_id"] for request in geolocated_requests})
    actual = _index_by_key(rows, "country_name")
    profiles = {}
    for name, requests in _group_by_key(geolocated_requests, "country_name").items():
        counts = Counter(request["resource_id"] for request in requests)
        profiles[name] = tuple(
            counts[resource] / len(requests) for resource in resources
        )
        assert actual[name]["requests"] == len(requests)
    centroids = {
        cluster: np.mean([profiles[row["country_name"]] for row in members], axis=0)
        for cluster, members in _group_by_key(rows, "cluster_no").items()
    }
    assert centroids.keys() == set(range(min(4, len(set(profiles.values())))))
    for name, row in actual.items():
        distances = {
            cluster: math.dist(profiles[name], centroid)
            for cluster, centroid in centroids.items()
        }
        assert row["distance"] == pytest.approx(distances[row["cluster_no"]], abs=1e-9)
        assert row["distance"] <= min(distances.values()) + 1e-9


def suggest_resource_for_unrouted(rows, sql):
    expected = sql(f"""
        WITH {shared.ROUTED},
        paths AS (
            SELECT endpoint_path, count(*) AS hits
            FROM hits ANTI JOIN rules ON {shared.RULE_MATCHES} WHERE log_kind = 'web' GROUP BY ALL)
        SELECT endpoint_path, hits, if(count(*) = 1, min(resource_name), NULL) AS stored_resource
        FROM paths LEFT JOIN endpoints USING (endpoint_path) LEFT JOIN resources USING (resource_id)
        GROUP BY endpoint_path, hits""")
    names = {row["resource_name"] for row in sql("FROM resources")}
    for row, exact in _pair_by_key(rows, expected, "endpoint_path"):
        assert exact.items() <= row.items()
        assert row["suggested_resource"] in names and 0 <= row["confidence"] <= 1


def detect_automated_traffic(rows, sql):
    actual = _index_by_key(rows, "resource_name", "request_date")
    assert {key: row["requests"] for key, row in actual.items()} == _daily_counts(sql)
    for row in rows:
        category_counts = (
            row["human_requests"],
            row["monitor_requests"],
            row["crawler_requests"],
        )
        assert sum(category_counts) == row["requests"]
        assert (row["monitored_path"] is not None) == (row["monitor_requests"] > 0)
