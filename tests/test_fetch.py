"""Tests for the fetch step, its config and the staging directory."""

import json
from datetime import date, datetime

import pytest

from accesslens.operators.entries import pack_files, parse_files
from accesslens.operators.routing import RULE_KEY, filter_rule
from accesslens.sources.config import ConfigError, read_config
from accesslens.sources.snapshot import Snapshot
from tests.support import column, write_text_file, tree

TODAY = date(2025, 3, 1)
CONFIG = """
resources:
  - name: SITE
    destination-host: www.example.org
    endpoints: ["/*", "/pub/databases/site*"]
  - name: IDLE
"""


def web_hits(count: int, days: int = 1) -> list[tuple]:
    indexed_at = datetime(2025, 3, 1)
    return [
        (
            n,
            f"2025-02-{28 - n % days}T10:00:00Z",
            "www.example.org",
            f"/{n}",
            None,
            indexed_at,
        )
        for n in range(count)
    ]


def staged_ids(root) -> list[int]:
    return sorted(
        hit["sort"][1] for text in tree(root).values() for hit in json.loads(text)
    )


@pytest.fixture
def config(tmp_path):
    write_text_file(tmp_path, "resources.yaml", CONFIG)
    return str(tmp_path / "resources.yaml")


def test_pack_files_splits_by_size(spark):
    entries_df = spark.range(10, numPartitions=1).selectExpr(
        "'A' resource_name", "0 request_timestamp", "id digest", "repeat('1', 40) entry"
    )
    texts = column(pack_files(entries_df, "day", "hits", max_bytes=100), "file_text")
    assert sorted(len(json.loads(text)) for text in texts) == [2, 2, 3, 3]


def test_filter_rule_is_consistent_with_routing(spark, folders):
    data = Snapshot(spark, folders["awkward"])
    routed = data.routed().select(*RULE_KEY, "hit_id").collect()
    for rule in data.rules().select(*RULE_KEY).collect():
        filtered = filter_rule(data.logs(), rule.rule_host, rule.pattern)
        assert column(filtered, "hit_id") == sorted(
            hit.hit_id for hit in routed if hit[:3] == rule
        )


def test_read_config_parses_resources(spark, config):
    assert read_config(spark, config).collect() == [
        ("SITE", "www.example.org", ["/*", "/pub/databases/site*"]),
        ("IDLE", None, []),
    ]


@pytest.mark.parametrize(
    "text, complaint",
    [
        (None, "not found"),
        ("a: [", "not valid YAML"),
        ("other: 1", "'resources'"),
        ("resources: [{endpoints: []}]", "needs a name"),
        ("resources: [{name: A, endpoints: /a}]", "must be a list"),
        ("resources: [{name: A, endpoints: [1]}]", "must be text"),
    ],
)
def test_invalid_config_raises_descriptive_error(spark, tmp_path, text, complaint):
    if text:
        write_text_file(tmp_path, "resources.yaml", text)
    with pytest.raises(ConfigError, match=complaint):
        read_config(spark, str(tmp_path / "resources.yaml"))
