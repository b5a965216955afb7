"""Fetch recent hits, route them to resources and write them to staging."""

import json
import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, regexp_extract

from accesslens.operators import entries as staged
from accesslens.operators.hits import day_window, filter_days
from accesslens.operators.routing import (
    hit_counts,
    route_logs,
    rules_from_config,
    stats_from_counts,
)
from accesslens.plans.progress import COMPLETE, ProgressCallback, log_step, open_run
from accesslens.sources.config import ConfigError, read_config
from accesslens.sources.filesystem import Location
from accesslens.sources.scratch import Scratch
from accesslens.sources.slice_digests import SliceDigests
from accesslens.sources.staging import StagingFolder

log = logging.getLogger(__name__)

# Takes routing rules and an inclusive UTC date range; returns one row per hit and matching rule.
HitSource = Callable[[DataFrame, date, date], DataFrame]

_INVALID_FOLDER_NAME_REGEX = r"\A\.{0,2}\z|[/\x00]"
_FILE_DATE_RANGE_REGEX = r"/([\d-]{10})_([\d-]{10})_fetched_[^/]*\z"
_HIT_COUNTS_SCHEMA = pa.schema(
    {"resource_name": pa.string(), "pattern": pa.string(), "hits": pa.int64()}
)


def table_source(logs: DataFrame) -> HitSource:
    """Create a hit source backed by a DataFrame."""
    return lambda rules, start, end: route_logs(filter_days(logs, start, end), rules)


@dataclass(frozen=True)
class FetchResult:
    """A fetch window's staging `day`, hit `stats`, and number of entries `added` per resource."""

    day: date
    stats: DataFrame
    added: Counter[str]


def fetch_logs(
    source: HitSource,
    config: DataFrame | str,
    staging: StagingFolder,
    today: date,
    days_back: int = 1,
    days_per_step: int = 15,
    max_hits: int = staged.MAX_HITS_PER_FILE,
    progress: ProgressCallback = log_step,
) -> FetchResult:
    """Stage hits from the `days_back` days before `today`, skipping those already in their folder.

    `config` is a DataFrame or a YAML file path. The window is fetched in steps, each checkpointed
    under `_fetches` so an interrupted run can resume. After a run completes, the next one queries
    the source again to pick up late-arriving hits and new rules. Archived files count as staged.
    """
    if days_per_step < 1:
        raise ValueError(f"days_per_step must be positive, got {days_per_step}")
    if isinstance(config, str):
        config = read_config(staging.spark, config)
    rules = rules_from_config(config)
    _check_folder_names(rules)
    first_day, last_day = day_window(today, days_back)
    run_dir = open_run(staging.root / f"_fetches/{first_day}_{last_day}")

    counts, added = [], Counter()
    for start, end in _steps(run_dir, first_day, last_day, days_per_step):
        checkpoint = run_dir / f"{start}_{end}/staged"
        if not checkpoint.exists():
            routed = source(rules, start, end)
            checkpoint.publish(
                json.dumps(
                    _stage_missing_hits(
                        routed, staging, first_day, start, end, max_hits
                    )
                )
            )
            progress(f"staging {start} to {end}")
        step_result = json.loads(checkpoint.read_text())
        counts += step_result["found"]
        added.update(step_result["added"])
    (run_dir / COMPLETE).write()

    configured_names = config.agg(collect_set("resource_name")).first()[0]
    for name in sorted(
        set(configured_names) - {count["resource_name"] for count in counts}
    ):
        log.warning("no hits for resource %s", name)
    counts_df = staging.spark.createDataFrame(
        pa.Table.from_pylist(counts, _HIT_COUNTS_SCHEMA)
    )
    return FetchResult(first_day, stats_from_counts(counts_df, config), added)


def _steps(
    run_dir: Location, first_day: date, last_day: date, days_per_step: int
) -> list[tuple[date, date]]:
    """Return the run's recorded date ranges, followed by new ones for the rest of the window."""
    steps = [
        tuple(map(date.fromisoformat, name.split("_"))) for name in run_dir.names()
    ]
    start = steps[-1][1] + timedelta(days=1) if steps else first_day
    while start <= last_day:
        steps.append((start, min(last_day, start + timedelta(days=days_per_step - 1))))
        start += timedelta(days=days_per_step)
    return steps


def _stage_missing_hits(
    routed: DataFrame,
    staging: StagingFolder,
    day: date,
    start: date,
    end: date,
    max_hits: int,
) -> dict:
    """Stage one step's missing hits and return counts of hits `found` and entries `added`.

    Files are written atomically, so an interrupted step leaves no partial files.
    """
    with Scratch(staging.spark) as scratch:
        entries = scratch.save(
            routed.select(
                "resource_name",
                "pattern",
                "request_timestamp",
                staged.source_digest(routed).alias("digest"),
                staged.entry_json(routed).alias("entry"),
            )
        )
        counts = hit_counts(entries).collect()
        added = sum(
            (Counter({row.resource_name: row.hits}) for row in counts), Counter()
        )
        digests = SliceDigests(staging, day)
        if (
            missing := digests.missing(
                entries, _file_may_overlap_dates(start, end), scratch
            )
        ) is not None:
            entries = scratch.save(missing)
            added = dict(entries.groupBy("resource_name").count().collect())
        label = f"{start}_{end}_fetched_{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        if added:
            digests.write(
                staged.pack_files(entries, staged.day_folder(day), label, max_hits)
            )
    return {"found": [row.asDict() for row in counts], "added": added}


def _file_may_overlap_dates(start: date, end: date) -> Column:
    """Match files whose name has either an overlapping date range or no date range."""
    file_start, file_end = (
        regexp_extract("file_path", _FILE_DATE_RANGE_REGEX, group) for group in (1, 2)
    )
    return (file_start == "") | ((file_start <= str(end)) & (file_end >= str(start)))


def _check_folder_names(rules: DataFrame) -> None:
    invalid_rule = rules.filter(
        col("resource_name").rlike(_INVALID_FOLDER_NAME_REGEX)
    ).first()
    if invalid_rule:
        raise ConfigError(
            f"resource name {invalid_rule.resource_name!r} cannot be a folder name"
        )
