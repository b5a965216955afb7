"""Tests for loading the store: deduplication, ID assignment, quarantine, archiving and recovery."""

import json
import shutil
from datetime import date, datetime

import pytest
from pyspark import TaskContext

from accesslens import schemas
from accesslens.operators.entries import LoadRules, parse_files
from accesslens.plans import load
from accesslens.plans.progress import stopping_after
from accesslens.queries.loading import added_requests
from accesslens.sources.journal import Journal
from accesslens.sources.store import Store
from accesslens.sources.table import Table
from tests.support import to_multiset, column, entry, staged

NOON = "2025-01-15T12:00:00Z"
LATE = "2025-01-15T23:30:00-02:00"
FILES = [
    staged(
        "2025/01/15/A/1.json",
        entry(NOON, "/first", "France"),
        entry(NOON, "/first?blank=", "Peru"),
        entry(NOON, "/first?lang=en&q=1", "Spain"),
        entry(NOON, "/first?lang=fr"),
        entry(NOON, "/bare"),
        entry("12:00:00", "/no-date"),
    ),
    staged(
        "2025/01/15/A/2.json",
        entry(NOON, "/bare?x=1", "Japan"),
        entry(LATE, "/late?x=2", ""),
    ),
    staged("2025/01/15/B/1.json", entry("2024-06-01", "/first?y=3")),
]
EXPECTED = [
    ("A", "/first", date(2025, 1, 15), "France", '{"lang":"en","q":"1"}'),
    ("A", "/bare", date(2025, 1, 15), None, "{}"),
    ("A", "/late", date(2025, 1, 15), None, '{"x":"2"}'),
    ("B", "/first", date(2024, 6, 1), None, '{"y":"3"}'),
]


def assert_fully_loaded(store: Store) -> None:
    star = store.read()
    assert to_multiset(added_requests(store).drop("request_timestamp")) == to_multiset(
        EXPECTED
    )
    for name, expected_count in zip(schemas.STORE_SCHEMAS, [2, 4, 4, 4, 4]):
        ids = column(star.table(name), schemas.ID_COLUMN[name])
        assert len(ids) == len(set(ids)) == expected_count
    assert store.quarantine.read().count() == 1
    assert store.journal.is_settled()


def contents(store: Store) -> dict:
    return {
        name: to_multiset(store.read().table(name)) for name in schemas.STORE_SCHEMAS
    }


@pytest.mark.parametrize("steps", range(1, len(load.STEPS) + 1))
def test_load_resumes_after_interruption_at_any_step(spark, snapshot, work, steps):
    files_df = snapshot(staged_files=FILES).files()
    store = Store(spark, work)
    with stopping_after(steps) as stop:
        load.load_files(files_df, store, stop)
        pytest.fail("the load was not stopped")
    partial_contents = contents(store)
    load.load_files(files_df, Store(spark, work))

    assert_fully_loaded(store)
    assert all(partial_contents[name] <= rows for name, rows in contents(store).items())


@pytest.mark.parametrize("id_column", ["request_id", "param_id"])
def test_partial_write_is_recovered_without_source_files(
    spark, snapshot, work, monkeypatch, id_column
):
    original_append = Table.append

    def fail_after_partial_write(table, df, *args, **kwargs):
        if table.id_column != id_column:
            return original_append(table, df, *args, **kwargs)
        original_append(table, df.limit(1), *args, **kwargs)
        raise OSError("disk lost")

    store = Store(spark, work)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append", fail_after_partial_write)
        load.load_files(snapshot(staged_files=FILES).files(), store)
    with pytest.raises(TimeoutError):
        store.read_settled(timeout=0)

    load.load_files(snapshot().files(), store)
    assert_fully_loaded(store)


@pytest.mark.parametrize(
    "rules, paths",
    [
        (LoadRules(), ["/future", "/pub/f"]),
        (LoadRules(years=(2024, 2027), ftp_fallback=False), [""]),
    ],
)
def test_year_range_and_ftp_fallback_are_configurable(
    spark, snapshot, work, rules, paths
):
    ftp_entry = {"_source": {"@timestamp": NOON, "file_name": "/pub/f"}}
    files = [staged("2025/01/15/A/1.json", entry("2028-01-01", "/future"), ftp_entry)]
    store = Store(spark, work, rules=rules)
    load.load_files(snapshot(staged_files=files).files(), store)
    assert column(store.read().endpoints, "endpoint_path") == paths


def test_extreme_json_values_do_not_drop_entries(snapshot):
    # The extreme and malformed values are synthetic.
    nested_member = '"x": ' + "[" * 1100 + '"]"' + "]" * 1100
    members = {
        "deep": f'{nested_member}, "y": ' + '{"a":' * 1100 + "1" + "}" * 1100,
        "number": '"x": -' + "7" * 1200 + ".5",
        "name": '"' + "k" * 60_000 + '" : 1',
        "damaged": f'{nested_member}, "y": 0' + "7" * 1200,
    }
    valid = json.dumps(entry(NOON, "/good"))
    files = [
        (
            f"2025/01/15/{name}/1.json",
            f"[{valid}, {{{member}, {valid[1:]}]",
            datetime(2025, 3, 1),
        )
        for name, member in members.items()
    ]
    parsed_df = parse_files(snapshot(staged_files=files).files())
    expected = [(name, "sound", "/good") for name in ("deep", "number", "name")] * 2
    actual = to_multiset(parsed_df.select("resource_name", "verdict", "endpoint_path"))
    assert actual == to_multiset([*expected, ("damaged", "bad_file", "")])


def test_empty_store_is_readable_as_views_and_plain_parquet(spark, work):
    Store(spark, work).create().register_views("empty_")
    assert spark.table("empty_daily_request_stats").count() == 0
    for name in schemas.STORE_SCHEMAS:
        parquet_df = spark.read.parquet(f"{work}/{name}")
        assert (
            parquet_df.dtypes == spark.table(f"empty_{name}").dtypes
            and parquet_df.isEmpty()
        )


def test_append_does_not_commit_output_of_killed_job(spark, work, tmp_path):
    spark.range(5).coalesce(1).write.parquet(f"{work}/killed")
    shutil.copytree(
        tmp_path / "killed", tmp_path / "table/_temporary/0/task_1_0001_m_000000"
    )
    table = Table(work / "table", "id bigint")
    table.append(spark.range(2))
    assert column(table.read(), "id") == [0, 1]


def test_ids_stay_unique_across_task_retries(spark, work):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    table = Table(work, "id bigint", id_column="id")
    df = spark.range(0, 40, numPartitions=4).mapInArrow(fail_first_attempt, "id bigint")
    with Journal(work / "_pending").record(table.with_new_ids(df)) as journaled_df:
        assert table.append(journaled_df, keep_ids=True).count == 40
    assert table.append(df).count == 40
    assert table.read().distinct().count() == table.read().count() == 80


def test_dimension_ids_are_contiguous_across_partitions_and_task_retries(spark, work):
    def fail_first_partition_once(batches):
        yield from batches
        if (TaskContext.get().partitionId(), TaskContext.get().attemptNumber()) == (
            0,
            0,
        ):
            raise OSError("executor lost")

    retried_df = spark.range(7, numPartitions=1).mapInArrow(
        fail_first_partition_once, "id bigint"
    )
    df = retried_df.union(spark.range(600, numPartitions=199).filter("id % 12 > 5"))
    table = Table(work, "id bigint", id_column="id", base=spark.range(1, 4))
    table.append(df)
    assert column(table.read(), "id") == list(range(1, 311))


def test_ids_stay_unique_when_last_id_marker_is_lost(spark, work):
    table = Table(work, "id bigint", id_column="id", base=spark.range(100, 103))
    table.append(spark.range(0, 50, numPartitions=5))
    (work / "_last_id").write()
    append_result = table.append(spark.range(0, 50, numPartitions=5))

    ids = column(table.read(), "id")
    assert len(set(ids)) == len(ids) == 103
    assert column(append_result.rows(), "id") == ids[-50:]
