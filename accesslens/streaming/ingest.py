"""Streaming ingestion for the store and the two wide-table feeds.

There is no watermark, because files and requests can arrive months late. Rows are deduplicated
against the target tables, so reprocessing a batch is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators.star import Star
from accesslens.operators.tuning import repartition_if_small
from accesslens.plans.load import load_files
from accesslens.plans.progress import ProgressCallback, log_step
from accesslens.plans.sync import sync_files, sync_requests
from accesslens.sources.filesystem import Location
from accesslens.sources.scratch import Scratch
from accesslens.sources.staging import Arrivals, StagingFolder
from accesslens.sources.store import Store
from accesslens.sources.wide_table import WideTable
from accesslens.streaming.runner import Run


def ingest_stream(
    arrivals: Arrivals,
    store: Store,
    runner: Run,
    archive_dir: str | Location | None = None,
    progress: ProgressCallback = log_step,
) -> StreamingQuery:
    """Load files into the store as they arrive in a staging folder.

    If `archive_dir` is set, each file is moved there once its rows are stored. An interrupted batch
    is retried, reads its files from either location, and archives the remaining ones. Malformed
    files stay in staging and are picked up again once they are fixed.
    """
    staging = arrivals.staging
    if archive_dir:
        staging = StagingFolder(
            staging.spark, staging.root, archive_dir, staging.whole_bytes
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with Scratch(store.spark) as scratch:
            listing = scratch.save(_latest_file_versions(batch_df))
            report = load_files(staging.read(listing), store, progress).report
            if archive_dir:
                staging.archive(
                    listing.join(report.filter("NOT broken"), "file_path", "left_semi")
                )
                progress("archiving")

    return runner.follow(arrivals.stream(), process_batch)


def feed_wide_from_folder(
    arrivals: Arrivals, wide_table: WideTable, runner: Run
) -> StreamingQuery:
    """Load files into the wide table as they arrive in a staging folder, without archiving them."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with Scratch(wide_table.spark) as scratch:
            sync_files(
                arrivals.staging.read(scratch.save(_latest_file_versions(batch_df))),
                wide_table,
            )

    return runner.follow(arrivals.stream(), process_batch)


def feed_wide_from_files(
    files: DataFrame, wide_table: WideTable, runner: Run
) -> StreamingQuery:
    """Load a stream with `file_path` and `file_text` columns into the wide table."""
    return runner.start(
        files,
        lambda df, _: sync_files(repartition_if_small(df, "file_path"), wide_table),
    )


def feed_wide_from_store(
    requests: DataFrame,
    get_star: Callable[[], Star],
    wide_table: WideTable,
    runner: Run,
) -> StreamingQuery:
    """Load a stream of stored requests into the wide table.

    `get_star` is called for every batch, and its result must contain the batch's dimensions and
    parameters. `Store.read_settled` guarantees this by waiting for any running load to finish.
    """
    return runner.start(
        requests,
        lambda df, _: sync_requests(get_star().replace(requests=df), wide_table),
    )


def _latest_file_versions(listing: DataFrame) -> DataFrame:
    latest_version = F.max(struct("modified_at", "size")).alias("last")
    return (
        listing.groupBy("file_path").agg(latest_version).select("file_path", "last.*")
    )
