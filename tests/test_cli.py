"""End-to-end CLI tests, from raw hits to reports."""

import json
from datetime import date, datetime

import pytest

from accesslens.cli import main
from accesslens.plans import nightly
from tests.support import entry, write_text_file, tree, write_snapshot

CONFIG = (
    "resources: [{name: OLS, destination-host: h, endpoints: [/ols4/]}, {name: IDLE}]"
)
URLS = [
    "/ols4/ontologies/efo?lang=en",
    "/ols4/x",
    "/ols4/x",
    f"/ols4/?{'k' * 101}=1",
    "/other",
]
FETCH_ARGS = "--config {0}/resources.yaml --hits {0} --today 2025-03-01"
NIGHTLY_COMMAND = f"nightly {FETCH_ARGS} --staging {{0}}/staging --store {{0}}/store --wide {{0}}/wide"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands {0} to tmp_path; a trailing --output returns the rows."""
    write_text_file(tmp_path, "resources.yaml", CONFIG)
    geo = {"country_name": "Peru"}
    indexed_at = datetime(2025, 3, 1)
    hits = [(n, "2025-02-28", "h", url, geo, indexed_at) for n, url in enumerate(URLS)]
    write_snapshot(tmp_path, web_hits=hits)
    output_paths = (f"{tmp_path}/output-{n}" for n in range(100))

    def run_command(command: str):
        argv = command.format(tmp_path).split()
        if argv[-1] != "--output":
            return main(argv)
        assert main([*argv, output_path := next(output_paths)]) == 0
        return sorted(spark.read.parquet(output_path).collect())

    return run_command


def test_nightly_run_produces_queryable_tables(run, tmp_path):
    idle_row = ("IDLE", 0, 0, 0, 0, 0)
    assert run(f"{NIGHTLY_COMMAND} --output") == [idle_row, ("OLS", 4, 1, 2, 2, 3)]
    assert run(f"{NIGHTLY_COMMAND} --archive --output") == [
        idle_row,
        ("OLS", 0, 0, 0, 0, 0),
    ]
    assert (
        not tree(tmp_path / "staging") and len(tree(tmp_path / "processed-logs")) == 1
    )

    assert run("search --store {0}/store --resource OLS --ontology efo --output") == [
        ("OLS", 1)
    ]
    assert run("resources --store {0}/store --output") == [("OLS", 1)]
    assert run("countries --store {0}/store --output") == [("Peru", 1)]
    report_command = "report --wide {0}/wide --today 2025-03-01"
    assert run(f"{report_command} --output") == [("OLS", 3, 3, 1, 1)]
    assert run(f"{report_command} --ontology efo --output") == [(1,)]
    assert run(f"{report_command} --parameter OLS lang en --output") == [(1,)]
    assert run("check --store {0}/store") == 0


def test_maintenance_commands_on_bucketed_store_and_wide_table(run, tmp_path):
    for command in [
        "setup --store {0}/store --wide {0}/wide --buckets 2",
        f"{NIGHTLY_COMMAND} --archive --archive-folder {{0}}/kept",
        "dedup --wide {0}/wide --day 2025-02-28",
        "delete --store {0}/store --drop-resource OLS",
        "restore --wide {0}/wide --store {0}/store",
        "rename --store {0}/store --wide {0}/wide --new-name OLS Lookup",
    ]:
        assert run(command) == 0
    assert run("salvage --store {0}/store --target {0}/sound --output") == []
    assert run("search --store {0}/sound --resource Lookup --output") == [("Lookup", 2)]
    assert len(tree(tmp_path / "kept")) == 1


def test_failed_nightly_run_stops_early_and_next_run_catches_up(
    run, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("disk lost")

    monkeypatch.setattr(nightly, "load_entries", fail)
    with pytest.raises(OSError):
        run(f"{NIGHTLY_COMMAND} --archive")
    assert len(tree(tmp_path / "staging")) == 1 and not (tmp_path / "wide").exists()

    monkeypatch.undo()
    next_run_command = f"{NIGHTLY_COMMAND} --today 2025-03-02 --output"
    # Simulate a truncated file that is repaired before the following run.
    text = json.dumps(entry("2025-01-01", "/ols4/old"))
    write_text_file(tmp_path / "staging", "2025/01/01/OLS/old.json", text[:9])
    assert run(next_run_command)[1] == ("OLS", 4, 1, 2, 2, 3)
    write_text_file(tmp_path / "staging", "2025/01/01/OLS/old.json", text)
    assert run(next_run_command)[1] == ("OLS", 1, 0, 1, 1, 1)


def test_invalid_arguments_return_nonzero_exit_code(run, caplog):
    assert run("fetch --config {0}/absent.yaml --hits {0} --staging {0}/staging") == 1
    assert run("fetch --config {0}/resources.yaml --staging {0}/staging") == 1
    assert run("search --store {0}/absent --resource ALL") == 1
    assert run("compact --wide {0}/wide --target {0}/wide/") == 1
    assert (
        "resource config not found" in caplog.text
        and "there is no store" in caplog.text
    )


def test_runs_query_by_name(run, capsys):
    assert run("query --name hit_query_parameters --data {0}") == 0
    assert "lang" in capsys.readouterr().out
