"""Queries that replay the snapshot through a streaming job, with restarts, and read its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from accesslens.operators import entries as staged
from accesslens.operators.hits import union_sources
from accesslens.operators.star import with_dimension_names
from accesslens.operators.wide import EVENT_COLUMNS
from accesslens.plans.load import STEPS
from accesslens.plans.maintenance import daily_stats_table
from accesslens.plans.progress import stopping_after
from accesslens.queries import RULES
from accesslens.queries.loading import added_requests
from accesslens.schemas import REQUEST_KEY
from accesslens.sources.scratch import Scratch
from accesslens.sources.snapshot import Snapshot
from accesslens.sources.staging import ARCHIVE_NAME, Arrivals, StagingFolder
from accesslens.sources.store import Store
from accesslens.sources.wide_table import WideTable
from accesslens.streaming import counters, ingest
from accesslens.streaming.replay import assign_arrival_batch, replay, replay_folder
from accesslens.streaming.runner import Run


def stream_load_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged files from a folder into a copy of the store and return the added requests."""
    data = Snapshot(spark, data_dir)
    store = Store(spark, Scratch(spark), base=data, rules=RULES)
    replay_folder(
        lambda folder, runner: ingest.ingest_stream(folder, store, runner),
        data.table("staged_files"),
    )
    return added_requests(store)


def stream_load_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and archive files as they arrive in a folder, and return the outcome for each file.

    The stream is stopped after its first batch is stored but before it is archived. More files
    arrive before the restart.
    """
    files = Snapshot(spark, data_dir).table("staged_files")
    scratch = Scratch(spark)
    staging = StagingFolder(spark, scratch / "staging")
    archive = scratch / ARCHIVE_NAME
    store = Store(spark, scratch / "store", rules=RULES)
    arrivals = Arrivals(
        staging, f"{scratch}/arrivals", max_files=files.count() // 3 + 1
    )
    ingest_args = arrivals, store, Run(f"{scratch}/checkpoint"), archive
    is_early = assign_arrival_batch(files, "modified_at", 2) == 0
    staging.write(files.filter(is_early))
    with stopping_after(len(STEPS)) as stop:
        ingest.ingest_stream(*ingest_args, stop)
    staging.write(files.filter(~is_early))
    ingest.ingest_stream(*ingest_args)

    unarchived = staging.contents().selectExpr("*", "file_path AS final_path")
    archived = staging.archive_folder.contents().selectExpr(
        "*", f"'{ARCHIVE_NAME}/' || file_path"
    )
    outcome = expr("if(bool_or(broken), 'failed', 'processed') AS outcome")
    valid_entries = staged.sound(staged.parse_files(archived, RULES))
    stored_requests = (
        valid_entries.selectExpr("origin AS file_path", *REQUEST_KEY)
        .distinct()
        .join(with_dimension_names(store.read(), country=False), REQUEST_KEY)
    )
    return (
        unarchived.union(archived)
        .selectExpr(
            "file_path", "final_path", "bigint(length(file_text)) AS text_chars"
        )
        .join(
            store.load_reports().groupBy("file_path").agg(outcome), "file_path", "left"
        )
        .join(stored_requests.groupBy("file_path").count(), "file_path", "left")
        .fillna({"outcome": "ignored", "count": 0})
        .selectExpr(
            "file_path",
            "outcome",
            "final_path",
            "text_chars",
            "count AS stored_requests",
        )
    )


def stream_wide_file_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged files into an empty wide table and return its events."""
    table = WideTable(spark, Scratch(spark))
    replay(
        lambda files, runner: ingest.feed_wide_from_files(files, table, runner),
        (Snapshot(spark, data_dir).table("staged_files"), "modified_at"),
    )
    return table.read().select(*EVENT_COLUMNS)


def stream_wide_store_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stored requests into a copy of the wide table and return the new events."""
    data = Snapshot(spark, data_dir)
    table = WideTable(spark, Scratch(spark), base=data.table("wide_requests"))
    replay(
        lambda requests, runner: ingest.feed_wide_from_store(
            requests, lambda: data, table, runner
        ),
        (data.requests, "request_id"),
    )
    return table.written().select(*EVENT_COLUMNS)


def stream_daily_request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily stats table incrementally from a stream of stored requests."""
    data = Snapshot(spark, data_dir)
    table = daily_stats_table(Scratch(spark))
    replay(
        lambda requests, runner: counters.count_daily_requests(
            requests, lambda: data, table, runner
        ),
        (data.requests, "request_id"),
    )
    return table.read()


def stream_route_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly hits per resource and log type as the hits are indexed."""
    data = Snapshot(spark, data_dir)
    hourly = counters.HourlyHits(Scratch(spark))
    replay(
        lambda web, ftp, runner: hourly.start(
            union_sources(web, ftp), data.rules(), runner
        ),
        (data.table("web_hits"), "indexed_at"),
        (data.table("ftp_hits"), "indexed_at"),
    )
    return hourly.counts()


def stream_ontology_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily usage of the `efo` ontology from separate request and parameter streams."""
    data = Snapshot(spark, data_dir)
    usage = counters.OntologyUsage(Scratch(spark), "efo")
    replay(
        lambda requests, params, runner: usage.start(
            requests, params, lambda: data, runner
        ),
        (data.requests, "request_timestamp"),
        (data.request_params, "param_id"),
    )
    return usage.counts()


def stream_resource_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactivity gaps of over an hour that remain after all late data has arrived."""
    data = Snapshot(spark, data_dir)
    gaps = counters.InactivityGaps(Scratch(spark))
    replay(
        lambda requests, runner: gaps.start(requests, lambda: data, runner),
        (data.requests, "request_id"),
    )
    return gaps.current()
