"""Sync the wide table from a day's staged files, recent requests or the full history.

Every job appends only missing events, so each is safe to rerun. Use a single feed per table:
staged files keep the query string in the endpoint, while the store does not.
"""

import json
import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, timestamp_seconds, unix_seconds

from accesslens.functions.times import to_partition_date
from accesslens.operators import entries as staged
from accesslens.operators.layout import count_rows_by_day
from accesslens.operators.ordering import CHUNK_SIZE, plan_chunks
from accesslens.operators.search import filter_dates
from accesslens.operators.star import Star
from accesslens.operators.wide import dedup_wide, distinct_events, wide_from_entries
from accesslens.plans.backlog import Backlog
from accesslens.plans.progress import COMPLETE, ProgressCallback, log_step, open_run
from accesslens.session import run_concurrently
from accesslens.sources.scratch import Scratch
from accesslens.sources.snapshot import Snapshot
from accesslens.sources.staging import StagingFolder
from accesslens.sources.store import Store
from accesslens.sources.table import AppendResult
from accesslens.sources.wide_table import WideTable

log = logging.getLogger(__name__)

CHUNKS_PER_STEP = 100


@dataclass(frozen=True)
class SyncResult(AppendResult):
    """An append result plus the number of events deferred to later runs by the limit."""

    remaining: int = 0


def sync_day(
    staging: StagingFolder | Snapshot, wide_table: WideTable, day: date | None = None
) -> AppendResult:
    """Sync one day's staged files, defaulting to yesterday (UTC). A missing folder adds no rows."""
    return sync_files(
        staging.files(day or datetime.now(UTC).date() - timedelta(days=1)), wide_table
    )


def sync_files(files: DataFrame, wide_table: WideTable) -> AppendResult:
    """Sync events from a DataFrame of staged files with `file_path` and `file_text` columns."""
    with Scratch(wide_table.spark) as scratch:
        return sync_entries(scratch.save(staged.parse_files(files)), wide_table)


def sync_entries(entries: DataFrame, wide_table: WideTable) -> AppendResult:
    """Sync the materialized output of `parse_files` and quarantine unparsable entries."""
    parsable_entries = staged.filter_parsable(entries)
    utc_day_counts, _ = run_concurrently(
        wide_table.spark,
        lambda: count_rows_by_day(
            parsable_entries, to_partition_date("request_timestamp")
        ),
        lambda: wide_table.quarantine.add(
            staged.build_quarantine_rows(entries, staged.PARSABLE_STATUSES)
        ),
    )
    result = wide_table.add_events(
        dedup_wide(wide_from_entries(parsable_entries)), utc_day_counts
    )
    log.info("synced %d rows from files", result.count)
    return result


def sync_requests(star: Star, wide_table: WideTable) -> AppendResult:
    """Sync the star schema's requests to the wide table as deduplicated events."""
    result = wide_table.add_events(*distinct_events(star))
    log.info("synced %d rows from the store", result.count)
    return result


def sync_recent(
    source: Store | Star,
    wide_table: WideTable,
    now: datetime,
    days_back: int = 1,
    limit: int | None = None,
) -> SyncResult:
    """Sync requests newer than `now` (UTC if naive) minus `days_back` days.

    If `limit` is set, only the oldest `limit` missing events are added; rerun until none remain.
    Existing events do not count toward the limit, and only the first run scans the full `Backlog`.
    """
    cutoff = _cutoff(now, days_back)
    if limit is not None:
        backlog = Backlog(source, wide_table, cutoff)
        result = backlog.take(limit)
        log.info(
            "synced %d rows from the store; %d events remain",
            result.count,
            backlog.remaining,
        )
        return SyncResult(**vars(result), remaining=backlog.remaining)
    if isinstance(source, Store):
        # The store is partitioned by the date as logged, which is at most a day behind the UTC date.
        source = filter_dates(
            source.read_settled(), start=cutoff.date() - timedelta(days=1)
        )
    recent_requests = source.requests.filter(col("request_timestamp") > cutoff)
    return SyncResult(
        **vars(sync_requests(source.replace(requests=recent_requests), wide_table))
    )


def count_recent_backlog(
    source: Store | Star, wide_table: WideTable, now: datetime, days_back: int = 1
) -> int:
    """Count the events that `sync_recent` would add without a limit."""
    return Backlog(source, wide_table, _cutoff(now, days_back)).remaining


def _cutoff(now: datetime, days_back: int) -> datetime:
    now = now.astimezone(UTC) if now.tzinfo else now.replace(tzinfo=UTC)
    return now - timedelta(days=days_back)


def backfill(
    source: Store | Star,
    wide_table: WideTable,
    chunk_size: int = CHUNK_SIZE,
    chunks_per_step: int = CHUNKS_PER_STEP,
    progress: ProgressCallback = log_step,
) -> int:
    """Backfill all requests in timestamp order and return the number of events this call added.

    Each step copies `chunks_per_step` consecutive chunks in parallel to fully use the cluster.
    The plan and completed steps are checkpointed under `_backfills`, so an interrupted backfill
    resumes with its original plan and loses at most one step of work.
    """
    star = source.read_settled() if isinstance(source, Store) else source
    checkpoint_dir = open_run(wide_table.root / "_backfills")
    if not (checkpoint_dir / "steps").exists():
        planned_steps = _plan_steps(star.requests, chunk_size, chunks_per_step)
        (checkpoint_dir / "steps").publish(json.dumps(planned_steps))
    steps = json.loads((checkpoint_dir / "steps").read_text())
    total = sum(step["requests"] for step in steps)
    if steps:
        time_range = _epoch_to_iso(steps[0]["first_second"]), _epoch_to_iso(
            steps[-1]["last_second"]
        )
        log.info("backfilling %d requests from %s to %s", total, *time_range)

    copied_count = added_count = 0
    for step_no, step in enumerate(steps, 1):
        copied_count += step["requests"]
        completion_marker = checkpoint_dir / f"finished-{step_no}"
        if not completion_marker.exists():
            requests = star.requests.filter(
                f"request_date BETWEEN DATE'{step['first_date']}' AND DATE'{step['last_date']}'"
                f" AND request_timestamp >= timestamp_seconds({step['first_second']:d})"
                f" AND request_timestamp < timestamp_seconds({step['last_second'] + 1:d})"
            )
            added_count += sync_requests(
                star.replace(requests=requests), wide_table
            ).count
            completion_marker.write()
            progress(
                f"chunk {step['last_chunk']}: {copied_count} of {total} ({copied_count / total:.1%})"
            )
    (checkpoint_dir / COMPLETE).write()
    return added_count


def _plan_steps(
    requests: DataFrame, chunk_size: int, chunks_per_step: int
) -> list[dict]:
    """Return the epoch-second range, request count and partition date range of each step."""
    if chunks_per_step < 1:
        raise ValueError(f"chunks_per_step must be positive, got {chunks_per_step}")
    # Split on whole seconds to keep an event's requests in one chunk and reduce the shuffle.
    epoch_seconds = unix_seconds("request_timestamp")
    timestamps = requests.select(
        timestamp_seconds(epoch_seconds).alias("request_timestamp")
    )
    steps, partition_bounds = run_concurrently(
        requests.sparkSession,
        plan_chunks(timestamps, [chunk_size])
        .groupBy(ceil(col("chunk_no") / chunks_per_step).alias("step"))
        .agg(
            unix_seconds(F.min("first_timestamp")).alias("first_second"),
            unix_seconds(F.max("last_timestamp")).alias("last_second"),
            F.max("chunk_no").alias("last_chunk"),
            F.sum("requests").alias("requests"),
        )
        .collect,
        requests.groupBy("request_date")
        .agg(F.min(epoch_seconds), F.max(epoch_seconds))
        .collect,
    )

    def with_date_range(step: Row) -> dict:
        start, end = step.first_second, step.last_second
        days = [
            day
            for day, earliest, latest in partition_bounds
            if earliest <= end and latest >= start
        ]
        return step.asDict() | {
            "first_date": str(min(days)),
            "last_date": str(max(days)),
        }

    return [with_date_range(step) for step in sorted(steps)]


def _epoch_to_iso(epoch_seconds: int) -> str:
    return datetime.fromtimestamp(epoch_seconds, UTC).isoformat()


def compact(wide_df: DataFrame, target: WideTable) -> AppendResult:
    """Deduplicate events into another wide table, keeping the last inserted row of each.

    The source is not modified, so an interruption loses no data and a rerun completes the target.
    """
    utc_day_counts = count_rows_by_day(wide_df, to_partition_date("request_timestamp"))
    return target.add_events(dedup_wide(wide_df, "insert_no"), utc_day_counts)
