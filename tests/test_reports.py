"""Tests for reports and audits on synthetic tables small enough to verify by hand."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import QUERIES, entry, staged, write_snapshot

DAY = date(2025, 2, 10)
NOON = datetime(2025, 2, 10, 12)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: sorted(
        QUERIES[name](spark, write_snapshot(tmp_path, **tables)).collect()
    )


def store(
    urls: list[str], timestamps: list[datetime] | None = None
) -> dict[str, list[tuple]]:
    """Build store tables with one request per URL, all for the OLS resource."""
    timestamps = timestamps or [NOON + timedelta(seconds=n) for n in range(len(urls))]
    parts = [url.partition("?") for url in urls]
    paths = sorted({path for path, _, _ in parts})
    params = [
        (n, param)
        for n, part in enumerate(parts)
        for param in part[2].split("&")
        if param
    ]
    return {
        "resources": [(1, "OLS")],
        "endpoints": [(n, path, 1) for n, path in enumerate(paths)],
        "requests": [
            (n, ts.date(), 1, paths.index(parts[n][0]), ts, None)
            for n, ts in enumerate(timestamps)
        ],
        "request_params": [
            (i, n, timestamps[n].date(), *param.split("="))
            for i, (n, param) in enumerate(params)
        ],
    }


def test_more_than_twenty_path_variants_collapse_into_template(report):
    urls = [f"/many/{n}/x" for n in range(21)] + [f"/few/{n}" for n in range(20)]
    actual = report(
        "endpoint_templates", **store([*urls, "/many/0/x", "/a/b/c/d/e/f/g", "//"])
    )
    assert actual[:2] == [("OLS", "/", 1, 1), ("OLS", "/a/b/c/d/e/**", 1, 1)]
    assert len(actual) == 23 and actual[-1] == ("OLS", "/many/*/x", 21, 22)


def test_heavy_hitter_prefix_count_excludes_heavy_hitter_descendants(report):
    urls = ["/a/b"] * 90 + ["/a/x", "/a/y", "/a/z"] + ["/c/d"] * 5 + ["/c/e", "/f"]
    assert report("heavy_path_prefixes", **store(urls)) == [
        ("OLS", "/", 0, 2, 100),
        ("OLS", "/a", 1, 3, 93),
        ("OLS", "/a/b", 2, 90, 90),
        ("OLS", "/c/d", 2, 5, 5),
    ]


def test_peak_rate_window_spans_midnight_and_excludes_upper_bound(report):
    window_start = datetime(2025, 2, 10, 23, 59, 30)
    timestamps = [
        NOON,
        *(window_start + timedelta(seconds=n) for n in (0, 40, 59.999999, 60)),
    ]
    assert report("peak_request_rates", **store(["/"] * 5, timestamps)) == [
        ("OLS", DAY, 2, 3, window_start),
        ("OLS", date(2025, 2, 11), 3, 3, timestamps[2]),
    ]


def test_frequent_parameter_sets_require_min_support_of_five(report):
    urls = ["/?a=1&b=1&c=1"] * 4 + ["/?a=2&b=2&b=3", "/?c=1", "/?a=1", "/?a=1", "/"]
    assert report("frequent_parameter_sets", **store(urls)) == [
        ("OLS", '["a","b"]', 2, 5, 5 / 8),
        ("OLS", '["a"]', 1, 7, 7 / 8),
        ("OLS", '["b"]', 1, 5, 5 / 8),
        ("OLS", '["c"]', 1, 5, 5 / 8),
    ]


def test_request_counts_once_per_ontology_and_ties_share_rank(report):
    urls = ["/ols4/ontologies/efo?ontologyId=efo", "/terms/EFO_1", "/?ontologyId=go"]
    urls += ["/ols4/ontologies/go?ontologyId=HP"]
    assert report("ontology_usage_ranking", **store(urls)) == [
        ("efo", 2, 1, 2, 1),
        ("go", 1, 1, 2, 1),
        ("hp", 0, 0, 0, 3),
    ]


def test_term_ids_are_normalized_before_counting(report):
    urls = [
        "/x%252FEFO_0000123?id=efo:0000123",
        "/?id=EFO%3a0000123",
        "/EFO_0000009/EFO_000001",
    ]
    assert report(
        "ontology_term_usage", **store([*urls, "/vex_core:1234567/a:b:1234567"])
    ) == [
        ("efo", "0000009", 1, 1, 0, 2),
        ("efo", "0000123", 2, 1, 0, 1),
        ("vex_core", "1234567", 1, 1, 0, 1),
    ]


def test_rolling_summary_uses_eight_day_window(report):
    days = [DAY + timedelta(days=n) for n in range(15)]
    hits = [(days[0], "/a", "Peru"), (days[0], "/a", ""), (days[7], "/b", "Peru")]
    rows = [
        (n, day, NOON, "A", path, country, "{}")
        for n, (day, path, country) in enumerate(hits)
    ]
    daily_metrics = [(2, 1, 2)] * 7 + [(3, 2, 2)] + [(1, 1, 1)] * 7
    expected = [("A", day, *metrics) for day, metrics in zip(days, daily_metrics)]
    assert report("rolling_resource_summary", wide_requests=rows) == expected


def test_endpoint_counts_as_returning_after_inactive_month(report):
    usage = [("/a", 1), ("/b", 1), ("/a", 2), ("/c", 2), ("/b", 4)]
    tables = store(
        [path for path, _ in usage], [datetime(2025, month, 9) for _, month in usage]
    )
    assert report("endpoint_turnover", **tables) == [
        ("OLS", date(2025, 1, 1), 2, 2, 0, 0, 0),
        ("OLS", date(2025, 2, 1), 2, 1, 1, 0, 1),
        ("OLS", date(2025, 4, 1), 1, 0, 0, 1, 0),
    ]


def test_form_inputs_are_normalized_before_search(report):
    params = [
        {"param_name": n, "param_value": v}
        for n, v in [("a", "0"), ("a", "1"), ("a", "")]
    ]
    forms = [
        (1, "ols", None, None, "EFO", None, "/ignored", None),
        (2, "OLS", None, None, " ", "", "/x", params),
        (3, "ALL", None, DAY - timedelta(days=1), None, None, "", []),
        (4, "", None, None, None, None, None, None),
    ]
    tables = store(["/efo", "/x?a=1", "/x?a=0", "/y?a=1"])
    assert report("answer_form_searches", form_searches=forms, **tables) == [
        (1, "efo", None, None, "OLS", "ok", 1),
        (2, None, "/x", '{"a":"1"}', "OLS", "ok", 1),
        (3, None, None, None, "ALL", "no_match", 0),
        (4, None, None, None, "", "invalid", None),
    ]


def test_index_reconciliation_reports_requests_missing_on_either_side(report):
    hits = [
        (n, str(NOON), "h", url, None, NOON)
        for n, url in enumerate(["/a", "/a?x=1", "/b"])
    ]
    tables = store(["/a", "/c", "/d"], [NOON] * 3) | {
        "resource_config": [("OLS", "h", ["/*"])]
    }
    actual = report("reconcile_index_with_store", web_hits=hits, **tables)
    assert actual == [("OLS", DAY, 2, 3, 1, 2)]


WIDE_ROWS = [
    (1, DAY, NOON, "OLS", "/a?x=1", "Peru", '{"x": "1"}'),
    (2, DAY, NOON, "OLS", "/a", "Peru", '{"x":"1"}'),
    (3, DAY, NOON, "OLS", "/a", "", '{"x":"1"}'),
    (4, DAY, NOON, "OLS", "/a", "Peru", "{}"),
    (5, DAY, NOON, "OLS", "/b", "Peru", "{}"),
]


def test_wide_table_reconciliation_uses_millisecond_precision(report):
    tables = store(["/a", "/a", "/c"], [NOON, NOON + timedelta(microseconds=999), NOON])
    actual = report("reconcile_store_with_wide", wide_requests=WIDE_ROWS, **tables)
    assert actual == [("OLS", DAY, 3, 5, 1, 1, 1)]


def test_request_ingested_from_both_feeds_is_reported_as_double_counted(report):
    actual = report("wide_double_counts", wide_requests=WIDE_ROWS)
    assert actual == [("OLS", "/a", NOON, '{"x":"1"}', 2, 3, 3)]


def test_natural_key_deduplicates_across_countries_and_parameters(report):
    hits = [
        ("/a", "Peru"),
        ("/a", "Peru"),
        ("/a", None),
        ("/b?x=1", None),
        ("/b?x=2", None),
    ]
    file = staged("2025/02/10/A/1.json", *(entry(str(NOON), *hit) for hit in hits))
    assert report("natural_key_losses", staged_files=[file]) == [
        ("A", 5, 2, 4, 1, 2, 1, 1)
    ]


def test_load_parity_reports_requests_dropped_by_row_by_row_loader(report):
    def make_hit(fields: dict) -> dict:
        return {"_source": {"@timestamp": str(NOON), **fields}}

    edge_cases = [
        make_hit({"file_name": "/f"}),
        make_hit({"file_name": "/g"}),
        make_hit({"url.path": "/a", "geo": None}),
    ]
    files = [
        staged(
            "2025/02/10/A/1.json",
            *edge_cases,
            make_hit({"@timestamp": "1999-01-01", "url.path": None}),
        ),
        staged(
            "2025/02/10/A/2.json", entry(str(NOON), "/b"), entry("1999-01-01", "/old")
        ),
    ]
    assert report("load_parity_report", staged_files=files) == [("A", DAY, 4, 3, 2, 1)]
