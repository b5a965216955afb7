"""Queries that populate the wide table and report on it."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from accesslens import schemas
from accesslens.operators.ordering import CHUNK_SIZE
from accesslens.operators.wide import EVENT_COLUMNS
from accesslens.plans import sync
from accesslens.plans.progress import stopping_after
from accesslens.queries import NOW, TODAY
from accesslens.reports import recent
from accesslens.sources.scratch import Scratch
from accesslens.sources.snapshot import Snapshot
from accesslens.sources.table import Table
from accesslens.sources.wide_table import WideTable

MAX_SYNC_ROWS = 500_000


def _read_wide_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).table("wide_requests")


def setup_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a wide table, insert all rows, and read them back with their computed columns."""
    table = WideTable(spark, Scratch(spark))
    table.create()
    table.insert(_read_wide_requests(spark, data_dir))
    return table.read()


def compact_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the wide table, keeping the last inserted row for each event."""
    table = WideTable(spark, Scratch(spark))
    sync.compact(_read_wide_requests(spark, data_dir), table)
    return table.read().select("insert_no", *EVENT_COLUMNS)


def sync_wide_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yesterday's staged files into a copy of the wide table, and return the new events."""
    snapshot = Snapshot(spark, data_dir)
    table = WideTable(spark, Scratch(spark), base=snapshot.table("wide_requests"))
    sync.sync_day(snapshot, table, TODAY - timedelta(days=1))
    return table.written().select(*EVENT_COLUMNS)


def sync_wide_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the last 30 days of the store to a copy of the wide table, and return the new events."""
    snapshot = Snapshot(spark, data_dir)
    table = WideTable(spark, Scratch(spark), base=snapshot.table("wide_requests"))
    sync.sync_recent(snapshot, table, NOW, days_back=30)
    return table.written().select(*EVENT_COLUMNS)


def sync_wide_recent_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the last 30 days' backlog in capped runs, and return the events added by each run.

    Each run is capped at a third of the backlog or MAX_SYNC_ROWS, whichever is smaller.
    """
    snapshot = Snapshot(spark, data_dir)
    table = WideTable(spark, Scratch(spark), base=snapshot.table("wide_requests"))
    remaining = sync.count_recent_backlog(snapshot, table, NOW, days_back=30)
    row_limit = min(MAX_SYNC_ROWS, math.ceil(remaining / 3))
    run_no = 0
    runs = Table(
        Scratch(spark), f"{schemas.WIDE_REQUESTS}, run_no int, remaining bigint"
    )
    while remaining:
        result = sync.sync_recent(snapshot, table, NOW, days_back=30, limit=row_limit)
        run_no, remaining = run_no + 1, result.remaining
        runs.append(
            result.rows().selectExpr("*", f"{run_no} run_no", f"{remaining}L remaining")
        )
    return runs.read().drop("insert_no")


def backfill_wide_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the wide table from the whole store, stopping after one step and then resuming."""
    snapshot = Snapshot(spark, data_dir)
    table = WideTable(spark, Scratch(spark))
    # Use smaller chunks for small datasets so the backfill does not finish in a single step.
    chunk_size = min(
        CHUNK_SIZE, snapshot.requests.count() // (2 * sync.CHUNKS_PER_STEP) + 1
    )
    with stopping_after(1) as progress:
        sync.backfill(snapshot, table, chunk_size, progress=progress)
    sync.backfill(snapshot, table)
    return table.read().select(*EVENT_COLUMNS)


def recent_ontology_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests to the `efo` ontology's pages in the last 30 days."""
    return recent.count_ontology_recent(
        _read_wide_requests(spark, data_dir), "efo", TODAY
    )


def recent_parameter_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GWAS requests with `trait=diabetes` in the last 30 days."""
    wide_df = _read_wide_requests(spark, data_dir)
    return recent.count_param_recent(wide_df, "GWAS", "trait", "diabetes", TODAY)


def recent_resource_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, distinct endpoints and countries per resource in the last seven days."""
    return recent.resource_summary(_read_wide_requests(spark, data_dir), TODAY)


def recent_resource_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day summary with approximate distinct counts."""
    summary = recent.resource_summary(
        _read_wide_requests(spark, data_dir), TODAY, exact=False
    )
    return summary.drop("place")


def rolling_resource_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling seven-day summary as of each day in the history."""
    return recent.rolling_resource_summary(_read_wide_requests(spark, data_dir))


def monthly_distinct_endpoints_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HLL sketches and merge them to estimate monthly and total distinct endpoints."""
    sketches = Scratch(spark).save(
        recent.daily_sketches(_read_wide_requests(spark, data_dir))
    )
    return recent.distinct_endpoints_by_period(sketches)
