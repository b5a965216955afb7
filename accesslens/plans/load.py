"""Load the store: upsert the dimensions, then append new requests and their parameters.

Every write inserts only missing rows, so loads are idempotent and can resume from any point.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, inline

from accesslens import schemas
from accesslens.operators import entries as staged
from accesslens.operators import star as model
from accesslens.operators.joins import prefilter_by_keys
from accesslens.operators.layout import count_rows_by_day
from accesslens.operators.tuning import fits_broadcast
from accesslens.plans.progress import ProgressCallback, log_step
from accesslens.session import run_concurrently
from accesslens.sources.scratch import Scratch, releasing_scratch
from accesslens.sources.staging import StagingFolder
from accesslens.sources.store import Store
from accesslens.sources.table import AppendResult

log = logging.getLogger(__name__)

# Steps reported to the progress callback, in order.
STEPS = ("resources and countries", "endpoints", "requests", "request_params")


@dataclass(frozen=True)
class LoadResult:
    """The endpoints and requests inserted by a load."""

    endpoints: AppendResult
    requests: AppendResult


@dataclass(frozen=True)
class FileLoadResult:
    """The rows inserted by a load, and a report with one row per staged file processed."""

    added: LoadResult
    report: DataFrame


def upsert_resources(store: Store, entries: DataFrame) -> AppendResult:
    """Insert new resources referenced by the parsed entries."""
    return store.table("resources").append(
        model.find_new_resources(store.read(), entries)
    )


def upsert_countries(store: Store, entries: DataFrame) -> AppendResult:
    """Insert new countries referenced by valid entries."""
    return store.table("countries").append(
        model.find_new_countries(store.read(), staged.sound(entries))
    )


def upsert_endpoints(store: Store, entries: DataFrame) -> AppendResult:
    """Insert new endpoints referenced by valid entries. Their resources must already exist."""
    unmapped = model.find_unmapped_endpoints(store.read(), staged.sound(entries))
    return store.table("endpoints").append(unmapped)


def load_staging(
    staging: StagingFolder,
    store: Store,
    day: date | None = None,
    archive: bool = False,
    progress: ProgressCallback = log_step,
) -> FileLoadResult:
    """Load all staged files, or only those for `day`.

    With `archive`, files are archived once their rows are stored. Malformed files stay in staging
    so they can be fixed and retried.
    """
    result = load_files(staging.files(day), store, progress)
    if archive:
        staging.archive(result.report.filter("NOT broken"))
    return result


def load_files(
    files: DataFrame, store: Store, progress: ProgressCallback = log_step
) -> FileLoadResult:
    """Load staged files from `file_path` and `file_text` columns, parsing each file once."""
    with Scratch(store.spark) as scratch:
        return load_entries(
            scratch.save(staged.parse_files(files, store.rules)), store, progress
        )


def load_entries(
    entries: DataFrame, store: Store, progress: ProgressCallback = log_step
) -> FileLoadResult:
    """Load the materialized output of `parse_files` and write a report under `load_reports`."""
    added, report = run_concurrently(
        store.spark,
        lambda: load_parsed(entries, store, model.first_in_files, progress),
        lambda: _write_report(entries, store),
    )
    return FileLoadResult(added, report)


def load_routed(
    routed: DataFrame, store: Store, progress: ProgressCallback = log_step
) -> LoadResult:
    """Load routed hits without staging them."""
    with Scratch(store.spark) as scratch:
        entries = scratch.save(staged.parse_routed(routed, store.rules))
        return load_parsed(entries, store, model.first_in_index, progress)


def recover_interrupted_loads(store: Store) -> None:
    """Write any tokens, requests and parameters left pending by an interrupted load or merge."""
    store.update_tokens()
    for batch in store.journal.unfinished():
        log.warning("finishing a load that was stopped")
        complete_batch(store, batch)


def complete_batch(store: Store, batch: DataFrame) -> AppendResult:
    """Insert the missing requests and parameters of a batch with preassigned request ids."""
    daily_counts, (requests, params) = count_rows_by_day(batch), map(
        store.table, schemas.FACT_TABLES
    )
    added = requests.append_missing(
        batch, schemas.PARENT_KEY, daily_counts, keep_ids=True
    )
    if "params" in batch.columns:
        param_rows = batch.select(*schemas.PARENT_KEY, inline("params"))
        params.append_missing(param_rows, ["param_id"], daily_counts, keep_ids=True)
    else:
        param_key = [*schemas.PARENT_KEY, "param_name"]
        params.append_missing(model.request_parameters(batch), param_key, daily_counts)
    return added


def load_parsed(
    entries: DataFrame,
    store: Store,
    deduplicate: model.Picker,
    progress: ProgressCallback,
) -> LoadResult:
    """Load materialized entries in the `parse_files` format, with a `url` or JSON `parameters`."""
    recover_interrupted_loads(store)
    valid_entries = staged.sound(entries)
    endpoints, requests, params = map(store.table, ("endpoints", *schemas.FACT_TABLES))
    daily_counts, *_ = run_concurrently(
        store.spark,
        lambda: count_rows_by_day(valid_entries),
        lambda: store.quarantine.add(staged.build_quarantine_rows(entries)),
        lambda: upsert_resources(store, entries),
        lambda: upsert_countries(store, entries),
        *(table.last_id for table in (endpoints, requests, params)),
    )
    progress("resources and countries")
    if not daily_counts:
        return LoadResult(AppendResult(endpoints), AppendResult(requests))

    with releasing_scratch():
        scratch = Scratch(store.spark)
        star = _prune_star_to_batch(valid_entries, store.read(daily_counts), scratch)
        new_endpoints = endpoints.append(
            model.find_unmapped_endpoints(star, valid_entries)
        )
        progress("endpoints")
        store.update_tokens()

        if new_endpoints.count:
            combined = star.endpoints.unionByName(new_endpoints.rows())
            star = star.replace(
                endpoints=(
                    combined if fits_broadcast(combined) else scratch.save(combined)
                )
            )
        to_insert = model.new_requests(
            star, deduplicate(model.resolve_keys(star, valid_entries))
        )
        params_column = "url" if "url" in to_insert.columns else "parameters"
        requests_with_ids = requests.with_new_ids(to_insert).select(
            *requests.schema.names, params_column
        )
        with store.journal.record(requests_with_ids) as batch:
            new_requests = requests.append(batch, daily_counts, keep_ids=True)
            progress("requests")
            if new_requests.count:
                params.append(model.request_parameters(batch), daily_counts)
            progress("request_params")
    log.info(
        "added %d requests and %d endpoints", new_requests.count, new_endpoints.count
    )
    return LoadResult(new_endpoints, new_requests)


def _prune_star_to_batch(
    valid_entries: DataFrame, star: model.Star, scratch: Scratch
) -> model.Star:
    """Prune stored requests to the batch's timestamps, and endpoints to its paths."""
    star = star.replace(
        requests=prefilter_by_keys(star.requests, valid_entries, ["request_timestamp"])
    )
    if fits_broadcast(star.endpoints):
        return star
    paths = scratch.save(valid_entries.select("endpoint_path").distinct())
    candidates = prefilter_by_keys(star.endpoints, paths, paths.columns)
    return star.replace(
        endpoints=scratch.save(candidates.join(paths, "endpoint_path", "semi"))
    )


def _write_report(entries: DataFrame, store: Store) -> DataFrame:
    path = f"{store.root}/load_reports/load={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    totals = Observation()
    staged.compute_load_stats(entries).observe(
        totals,
        count("*").alias("files"),
        count_if("broken").alias("broken_files"),
        F.sum("total_entries").alias("entries"),
        F.sum("processed").alias("processed"),
    ).write.parquet(path)
    log.info("read %s; per file in %s", totals.get, path)
    return store.spark.read.schema(schemas.FILE_REPORT).parquet(path)
