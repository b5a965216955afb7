"""Tests for performance on large and skewed tables: pruning, salting and task balancing."""

import re
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from accesslens.operators import hits, search_batch
from accesslens.operators.joins import lookup, find_missing_rows
from accesslens.operators.layout import repartition_by_date, count_rows_by_day
from accesslens.operators.ordering import page_cursors, with_position
from accesslens.operators.search import search
from accesslens.operators.tuning import BLOOM_SCAN_SETTING
from accesslens.plans.maintenance import copy_star
from accesslens.queries import logs_sql
from accesslens.reports.recent import count_ontology_recent
from accesslens.session import clone_session
from accesslens.sources.filesystem import Location
from accesslens.sources.scratch import Scratch, get_shared_root
from accesslens.sources.snapshot import Snapshot
from accesslens.sources.store import Store
from tests.support import (
    QUERIES,
    to_multiset,
    column,
    explain_plan,
    records,
    run_sql,
    get_reference_sql,
)


def partition_sizes(df) -> list[int]:
    return column(df.groupBy(spark_partition_id()).count(), "count")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(no_broadcast, how):
    facts = no_broadcast.range(3000).selectExpr(
        "if(id < 1000, 7, nullif(id % 50, 3)) AS key"
    )
    dimension = no_broadcast.range(60).selectExpr("id % 40 AS key", "id AS value")
    assert to_multiset(lookup(facts, dimension, "key", how)) == to_multiset(
        facts.join(dimension, "key", how)
    )


@pytest.mark.parametrize(
    "types", [("int", "bigint"), ("bigint", "smallint"), ("int", "double")]
)
def test_salted_lookup_handles_mismatched_key_types(no_broadcast, types):
    facts = no_broadcast.range(3000).selectExpr(
        f"{types[0]}(if(id < 2000, 7, id % 50)) AS key"
    )
    dimension = no_broadcast.range(50).selectExpr(f"{types[1]}(id) AS key")
    assert lookup(facts, dimension, "key").count() == 3000


def test_lookup_spreads_identical_hot_key_rows_across_partitions(no_broadcast):
    facts = no_broadcast.range(0, 90_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) key"
    )
    joined = lookup(facts, no_broadcast.range(90_000).selectExpr("id AS key"), "key")
    assert "Broadcast" not in explain_plan(joined)
    assert partition_sizes(joined)[-1] < 90_000 / 3


def test_find_missing_rows_broadcasts_small_batch(spark):
    missing = find_missing_rows(spark.range(5_000_000), spark.range(-2, 3), ["id"])
    assert "BroadcastHashJoin LeftSemi" in explain_plan(missing)
    assert column(missing, "id") == [-2, -1]


@pytest.fixture
def bloom_session(no_broadcast):
    return clone_session(no_broadcast, {BLOOM_SCAN_SETTING: 0})


def test_find_missing_rows_uses_bloom_filter_for_large_batch(
    bloom_session, work, monkeypatch
):
    scratch = Scratch(bloom_session, work)
    saved_dfs = []
    save = Scratch.save
    existing = scratch.save(bloom_session.range(200_000))
    batch = scratch.save(bloom_session.range(-2, 1000))
    monkeypatch.setattr(
        Scratch, "save", lambda self, df: saved_dfs.append(df) or save(self, df)
    )
    assert column(find_missing_rows(existing, batch, ["id"]), "id") == [-2, -1]

    assert (
        "might_contain" in explain_plan(filtered := saved_dfs[-1])
        and len(filtered.collect()) == 1000
    )
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", explain_plan(filtered)
    )
    assert 1000 <= max(map(float, shuffle_row_counts)) < 5000


@pytest.mark.parametrize("name", ["load_staged_files", "sync_wide_recent"])
def test_bloom_filters_do_not_change_results(bloom_session, folders, name):
    rows = records(QUERIES[name](bloom_session, folders["awkward"]))
    assert to_multiset(rows) == to_multiset(
        run_sql(folders["awkward"], get_reference_sql(name))
    )


def test_repartition_by_date_balances_skewed_dates(spark):
    date_expr = "date_from_unix_date(int(if(id % 2 = 0, 0, id % 10))) AS request_date"
    df = spark.range(400_000).selectExpr("id", date_expr)
    sizes = partition_sizes(
        repartition_by_date(df, "request_date", count_rows_by_day(df))
    )
    assert sum(sizes) == 400_000
    assert sizes[-1] <= 1.2 * 400_000 / min(20, spark.sparkContext.defaultParallelism)
    assert (
        repartition_by_date(df, "request_date", {date(2025, 1, 1): 1}).count()
        == 400_000
    )


def test_positions_are_consecutive_across_range_partitions(no_broadcast):
    df = no_broadcast.range(0, 4000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, 'small', NULL) AS kind", "if(id % 3 = 0, id, 2000) AS value"
    )
    result = with_position(df, ["kind"], [desc("value")]).collect()
    for kind, size in (("small", 1000), (None, 3000)):
        group = sorted(
            (row for row in result if row.kind == kind), key=lambda row: row.position
        )
        assert [(row.position, row.group_size) for row in group] == [
            (n, size) for n in range(size)
        ]
        assert [row.value for row in group] == sorted(
            (row.value for row in group), reverse=True
        )


def test_page_cursors_handle_ties_at_page_boundaries(no_broadcast, folders):
    data = Snapshot(no_broadcast, folders["awkward"])
    expected = run_sql(
        folders["awkward"], logs_sql.INDEX_PAGE_CURSORS.replace("5000", "7")
    )
    assert to_multiset(
        records(page_cursors(data.logs(), data.rules(), page_size=7))
    ) == to_multiset(expected)


@pytest.fixture
def three_days(spark, snapshot, work):
    """A persisted store with one request and one parameter on each of three days."""
    days = [date(2025, 2, day) for day in (1, 2, 3)]
    store = Store(spark, work / "store")
    data = snapshot(
        resources=[(7, "A")],
        endpoints=[(1, "/", 7)],
        requests=[(d.day, d, 7, 1, datetime(2025, 2, d.day), None) for d in days],
        request_params=[(d.day, d.day, d, "page", "0") for d in days],
    )
    copy_star(data, store)
    return store


def test_batch_search_prunes_partitions_and_pushes_down_filters(
    three_days, snapshot, monkeypatch
):
    days = [date(2025, 2, 1), date(2025, 2, 3), date(2025, 2, 3)]
    search_rows = [
        (n, "A", day, day, None, None, None, '{"page":"0"}')
        for n, day in enumerate(days)
    ]
    plans, save = [], Scratch.save
    monkeypatch.setattr(
        Scratch,
        "save",
        lambda self, df: plans.append(explain_plan(df)) or save(self, df),
    )
    searches = snapshot(api_searches=search_rows).table("api_searches")
    result = search_batch.answer_searches(three_days.read(), searches)
    assert column(result, "matching_requests") == [1, 1, 1]
    pruned_scans = re.findall(r"PartitionFilters: .*2025-02-01.*2025-02-03", plans[-1])
    assert (
        len(pruned_scans)
        == len(re.findall(r"Location: .*/store/request", plans[-1]))
        >= 2
    )
    assert (
        "EqualTo(param_name,page)" in plans[-1]
        and "EqualTo(resource_id,7)" in plans[-1]
    )


@pytest.mark.parametrize("name", ["heavy_path_prefixes"])
def test_report_cleans_up_intermediate_data(no_broadcast, folders, name):
    shared_root = Location(no_broadcast, get_shared_root(no_broadcast))
    before = set(shared_root.names())
    result = QUERIES[name](no_broadcast, folders["awkward"])
    (result_dir,) = set(shared_root.names()) - before
    assert len((shared_root / result_dir).names()) == 1 and all(
        result_dir in file for file in result.inputFiles()
    )


def test_day_window_filter_is_pushed_down(spark, folders):
    filtered = hits.filter_day_window(
        Snapshot(spark, folders["sf0.001"]).logs(), date(2025, 3, 1)
    )
    assert (
        "GreaterThanOrEqual(ts_text,2025-02-27), LessThan(ts_text,2025-03-02)"
        in explain_plan(filtered)
    )


def test_staged_json_and_timestamps_are_parsed_once_in_jvm(spark, folders):
    plan = explain_plan(QUERIES["natural_key_losses"](spark, folders["sf0.001"]))
    # The second `from_json` is a fallback that only runs on files the first fails to parse.
    assert (plan.count("from_json("), plan.count(" as timestamp)")) == (2, 1)
    assert "Python" not in plan


def test_top_k_limit_is_applied_before_shuffle(spark, folders):
    plan = explain_plan(QUERIES["resource_top_endpoints"](spark, folders["sf0.001"]))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_dirs_use_shared_root_and_clean_up_independently(spark):
    with Scratch(spark) as outer:
        outer_df = outer.save(spark.range(3))
        with Scratch(spark) as inner:
            inner.save(spark.range(3))
        assert get_shared_root(spark).removeprefix("file:") in inner.uri
        assert not inner.exists() and outer_df.count() == 3


def test_large_key_set_is_not_broadcast_despite_small_compressed_size(spark):
    with Scratch(spark) as scratch:
        compressed = scratch.save(spark.range(600_000))
        large = spark.range(5, 2_000_000)
        for existing, batch, expected_count in (
            (compressed, large, 1_400_000),
            (large, compressed, 5),
        ):
            missing = find_missing_rows(existing, batch, ["id"])
            assert (
                "Broadcast" not in explain_plan(missing)
                and missing.count() == expected_count
            )
