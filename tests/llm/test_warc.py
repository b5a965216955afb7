import gzip
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from accesslens.llm.warc import (
    build_archive_manifest,
    assemble_captures,
    build_page_records,
)
from accesslens.llm.warc_files import read_archives, write_archives
from tests.llm.support import edge_case_texts, table
from tests.support import to_multiset

PAGES_SCHEMA = "page_id bigint, url string, html string"
WHEN = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)
ROWS = [
    (n, f"http://a.org/{n}?q#f", html)
    for n, html in enumerate([*edge_case_texts(), FAKE_WARC_HEADER])
]
ROWS += [(20, None, "one"), (None, "http://a.org/ \r\nWARC-Type: x", "one"), ROWS[4]]


def round_trip_warc(spark, work_dir, rows, **options):
    pages = table(spark, rows, PAGES_SCHEMA).selectExpr("*", "0 AS payload", "1 AS key")
    assert write_archives(
        build_page_records(pages, WHEN, **options), work_dir / "a b"
    ) == 3 * len(rows)
    return read_archives(work_dir / "a b")


@pytest.mark.parametrize("least", [0, 4])
def test_manifest_matches_brute_force_after_round_trip(spark, work, least):
    payloads = {page_id: (html or "").encode() for page_id, _, html in ROWS}
    expected = []
    for page_id, data in payloads.items():
        canonical_id = max(
            n for n, other in payloads.items() if other == data and n is not None
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if page_id != canonical_id and len(data) >= least
            else ("response", None)
        )
        expected.append(
            (page_id, len(data), b32encode(sha1(data).digest()).decode(), *type_and_ref)
        )
    manifest = build_archive_manifest(
        round_trip_warc(spark, work, ROWS, min_revisit_bytes=least)
    )
    assert to_multiset(row[:5] for row in manifest.collect()) == to_multiset(expected)


def test_capture_contains_response_request_and_metadata(spark, work, tmp_path):
    (capture,) = assemble_captures(round_trip_warc(spark, work, [ROWS[10]])).collect()
    (request,), (metadata,) = capture.requests, capture.metadata
    assert capture.response.payload == FAKE_WARC_HEADER.encode()
    assert capture.response.date == "2025-01-02T03:04:05Z"
    assert request.http_head == "GET /10?q HTTP/1.1\r\nHost: a.org\r\n\r\n"
    assert metadata.payload == b"page-id: 10\r\n"
    (file,) = (tmp_path / "a b").iterdir()
    assert gzip.decompress(file.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    with pytest.raises(FileExistsError):
        round_trip_warc(spark, work, ROWS)


def test_captures_follow_links_in_both_directions_and_keep_orphan_records(spark):
    rows = [
        ("response", "a", []),
        *[("request", "a1", ["a", "a"])] * 2,
        ("metadata", "a2", ["a"]),
        ("metadata", "both", ["a", "b", None]),
        ("revisit", "b", ["b1", "absent", "a"]),
        ("request", "b1", None),
        ("metadata", "b2", ["b1"]),
        ("resource", "c", None),
        ("request", "d1", ["d"]),
        ("metadata", "d2", ["d"]),
        ("request", "e1", []),
        ("metadata", "b3", ["b2", "b4"]),
        ("metadata", "b4", []),
        ("metadata", "d3", ["d1"]),
        ("warcinfo", "info", []),
        (None, None, None),
    ]
    schema = "record_type string, record_id string, concurrent_to array<string>"
    records = table(spark, rows, schema)
    captures = assemble_captures(
        records.selectExpr("*", "1 AS id", "2 AS capture_id")
    ).select(
        "capture_id", "response.record_type", "requests.record_id", "metadata.record_id"
    )
    assert sorted(captures.collect()) == [
        ("a", "response", ["a1"], ["a2", "both"]),
        ("b", "revisit", ["b1"], ["b2", "b3", "b4", "both"]),
        ("c", "resource", [], []),
        ("d", None, ["d1"], ["d2", "d3"]),
        ("e1", None, ["e1"], []),
    ]


def test_reads_format_variants_and_reports_corrupt_files(work, tmp_path):
    record = b"WARC/1.0\nwarc-type:resource \nWARC-Target-URI: a\n\tb\ncontent-length: 2\n\nhi\n\n"
    # The last three files are intentionally corrupted.
    files = {
        "whole.warc.gz": gzip.compress(record * 2),
        "cut.warc": record + record[:-3],
    }
    files |= {
        "torn.warc.gz": gzip.compress(record) + gzip.compress(record)[:20],
        "x.warc": b"?",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    rows = (
        read_archives(work)
        .select("record_type", "target_uri", "payload", "error")
        .collect()
    )
    assert [row[:3] for row in rows if not row.error] == [
        ("resource", "a b", b"hi")
    ] * 4
    assert sum(bool(row.error) for row in rows) == 3


def test_empty_input_returns_no_rows(spark, work):
    assert build_archive_manifest(round_trip_warc(spark, work, [])).collect() == []
