"""Nightly pipeline: fetch logs, load the store and sync the wide table."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from accesslens.operators import entries as staged
from accesslens.operators.joins import find_missing_rows
from accesslens.plans.fetch import HitSource, fetch_logs
from accesslens.plans.load import load_entries
from accesslens.plans.progress import ProgressCallback, log_step
from accesslens.plans.sync import sync_entries
from accesslens.schemas import LISTED_FILES
from accesslens.sources.config import read_config
from accesslens.sources.scratch import Scratch, checkpoint
from accesslens.sources.staging import StagingFolder
from accesslens.sources.store import Store
from accesslens.sources.table import Table
from accesslens.sources.wide_table import WideTable


def nightly_run(
    source: HitSource,
    config: DataFrame | str,
    staging: StagingFolder,
    store: Store,
    wide: WideTable,
    today: date,
    days_back: int = 1,
    archive: bool = False,
    progress: ProgressCallback = log_step,
) -> DataFrame:
    """Run fetch, load and sync in order, and return their metrics per configured resource.

    Any failure aborts the run. Each run processes all pending staged files regardless of date, so
    it also catches up after failed runs and retries malformed files. Files are parsed once for
    both targets, and are marked processed and optionally archived only after both writes succeed.
    """
    if isinstance(config, str):
        config = read_config(store.spark, config)
    fetch_logs(source, config, staging, today, days_back, progress=progress)
    staged_files = staging.staged()
    processed_files = Table(store.root / "nightly_files", LISTED_FILES)
    with Scratch(store.spark) as scratch:
        pending_files = scratch.save(
            find_missing_rows(
                processed_files.read(), staged_files, staged_files.columns
            )
        )
        entries = scratch.save(
            staged.parse_files(staging.read(pending_files), store.rules)
        )
        load_result = load_entries(entries, store, progress)
        sync_result = sync_entries(entries, wide)
        progress("wide table")

        star = store.read()
        entry_rows = entries.filter("pos >= 0")
        metrics = {
            "staged": _count_by_resource_name(entry_rows),
            "rejected": _count_by_resource_name(
                staged.build_quarantine_rows(entry_rows)
            ),
            "new_endpoints": star.with_resource_name(
                _count_by_resource_id(load_result.added.endpoints.rows())
            ),
            "new_requests": star.with_resource_name(
                _count_by_resource_id(load_result.added.requests.rows())
            ),
            "new_wide_rows": _count_by_resource_name(
                sync_result.rows().withColumnRenamed("resource", "resource_name")
            ),
        }
        report = checkpoint(_combine_metrics(config.select("resource_name"), metrics))
        processed_files.append(
            pending_files.join(
                load_result.report.filter("NOT broken"), "file_path", "left_semi"
            )
        )
    if archive:
        staging.archive(
            staged_files.join(processed_files.read(), staged_files.columns, "left_semi")
        )
    return report


def _count_by_resource_name(rows: DataFrame) -> DataFrame:
    return rows.groupBy("resource_name").count()


def _count_by_resource_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("resource_id").count()


def _combine_metrics(
    resource_names: DataFrame, metrics: dict[str, DataFrame]
) -> DataFrame:
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            counts.withColumnRenamed("count", metric)
            for metric, counts in metrics.items()
        ),
        resource_names,
    )
    totals = (coalesce(F.sum(metric), lit(0)).alias(metric) for metric in metrics)
    return combined.groupBy("resource_name").agg(*totals)
