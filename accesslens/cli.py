"""Command-line interface: `python -m accesslens COMMAND`."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from accesslens import schemas
from accesslens.functions.urls import PLAIN_SEPARATOR, OntologyNaming
from accesslens.operators import search as searching
from accesslens.operators.entries import LoadRules
from accesslens.operators.hits import day_window
from accesslens.operators.integrity import ADVISORY, check_integrity
from accesslens.operators.routing import rules_from_config
from accesslens.operators.star import Star, daily_request_stats
from accesslens.plans import load as loading
from accesslens.plans import maintenance, sync
from accesslens.plans.fetch import HitSource, fetch_logs, table_source
from accesslens.plans.in_place import dedup_in_place, purge_in_place
from accesslens.plans.merge import merge_stores
from accesslens.plans.nightly import nightly_run
from accesslens.plans.rename import rename_resources
from accesslens.plans.repair import repair_parameters
from accesslens.plans.restore import restore_from_wide
from accesslens.plans.salvage import salvage as salvage_store
from accesslens.queries.catalog import all_queries
from accesslens.reports import recent
from accesslens.reports.paths import endpoint_tokens
from accesslens.session import build_session
from accesslens.sources.config import read_config
from accesslens.sources.database import SHORT_NAMES, Database
from accesslens.sources.filesystem import Location
from accesslens.sources.index_client import (
    FTP_INDEX,
    WEB_INDEX,
    HttpTransport,
    IndexClient,
)
from accesslens.sources.search_index import SearchIndex, import_export
from accesslens.sources.snapshot import Snapshot
from accesslens.sources.staging import Arrivals, StagingFolder
from accesslens.sources.store import Quarantine, Store
from accesslens.sources.wide_table import WideTable
from accesslens.streaming import ingest
from accesslens.streaming.runner import Run

log = logging.getLogger("accesslens")

Arguments = argparse.Namespace
MAX_DISPLAY_ROWS = 500

_OPTIONS = {
    "config": {"required": True, "help": "YAML file that lists the resources"},
    "staging": {"required": True, "help": "staging folder"},
    "store": {"required": True, "help": "store folder; for reading, also a JDBC URL"},
    "wide": {"required": True, "help": "folder of the wide table"},
    "target": {"required": True, "help": "folder to write the result to"},
    "checkpoint": {
        "required": True,
        "help": "folder in which the stream records its progress",
    },
    "data": {
        "required": True,
        "help": "snapshot folder, with one NAME.parquet per table",
    },
    "name": {"required": True, "choices": sorted(all_queries()), "metavar": "QUERY"},
    "resource": {"required": True, "help": "resource name, or ALL"},
    "hits": {
        "help": "snapshot folder with web_hits and ftp_hits, instead of the live indices"
    },
    "web-url": {"help": "address of the web log's search service"},
    "ftp-url": {"help": "address of the FTP log's search service, if it differs"},
    "export": {
        "nargs": 2,
        "metavar": ("WEB", "FTP"),
        "help": "read these dumps of the indices",
    },
    "web-index": {
        "default": WEB_INDEX,
        "help": "name pattern of the web log's indices",
    },
    "ftp-index": {
        "default": FTP_INDEX,
        "help": "name pattern of the FTP log's indices",
    },
    "connections": {"type": int, "default": SearchIndex.connections},
    "ca-file": {"help": "certificates to trust for the search service"},
    "today": {"type": date.fromisoformat, "help": "default: the current UTC day"},
    "now": {"type": datetime.fromisoformat, "help": "default: the current time"},
    "day": {"type": date.fromisoformat, "help": "day folder to read"},
    "days-back": {"type": int, "default": 1},
    "limit": {"type": int, "help": "add only this many missing events, oldest first"},
    "chunks-per-step": {"type": int, "default": sync.CHUNKS_PER_STEP},
    "years": {
        "type": int,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "accept only these",
    },
    "no-ftp-fallback": {
        "action": "store_true",
        "help": "never take a file name as the path",
    },
    "separator": {
        "default": PLAIN_SEPARATOR,
        "help": "pattern that separates a path's tokens",
    },
    "max-files": {"type": int, "help": "handle at most this many files in one batch"},
    "primary-keys": {
        "action": "store_true",
        "help": "the database cannot hold a row twice",
    },
    "chunk-size": {"type": int, "default": sync.CHUNK_SIZE},
    "archive": {
        "action": "store_true",
        "help": "move loaded files to the archive folder",
    },
    "archive-folder": {"help": "default: processed-logs, beside the staging folder"},
    "buckets": {
        "type": int,
        "help": "split a new store's facts by request id into this many",
    },
    "new-name": {
        "nargs": 2,
        "action": "append",
        "required": True,
        "metavar": ("OLD", "NEW"),
    },
    "short-names": {
        "action": "store_true",
        "help": "the database calls columns id, name and path",
    },
    "interval": {
        "help": "keep running, e.g. '5 minutes'; default: stop when caught up"
    },
    "before": {
        "type": date.fromisoformat,
        "help": "purge requests dated before this day",
    },
    "drop-resource": {
        "action": "append",
        "default": [],
        "help": "purge this resource's requests",
    },
    "start": {"type": date.fromisoformat},
    "end": {"type": date.fromisoformat},
    "ontology": {},
    "country": {},
    "endpoint": {"help": "path prefix; %% is any run of characters and _ any one"},
    "parameters": {"help": "JSON object of the names and values to require"},
    "parameter": {"nargs": 3, "metavar": ("RESOURCE", "NAME", "VALUE")},
    "output": {"help": "write the whole result here as Parquet instead of showing it"},
}
_INDEX_OPTIONS = "web-url ftp-url web-index ftp-index connections ca-file"
_FETCH_OPTIONS = f"config hits export {_INDEX_OPTIONS} today days-back"
_READ_OPTIONS = "store short-names primary-keys"
_LOAD_OPTIONS = "store years no-ftp-fallback"
_STAGING_OPTIONS = "staging archive-folder"
_COMMANDS: dict[Callable, list[str]] = {}


def command(options: str) -> Callable:
    """Register a subcommand with the given options. Any DataFrame it returns is displayed."""

    def register(function: Callable) -> Callable:
        _COMMANDS[function] = options.split()
        return function

    return register


def _build_staging_folder(spark: SparkSession, args: Arguments) -> StagingFolder:
    return StagingFolder(spark, args.staging, args.archive_folder)


def _get_output_folder(args: Arguments) -> str:
    return next(
        getattr(args, name) for name in ("staging", "target", "store") if name in args
    )


def _build_hit_source(spark: SparkSession, args: Arguments) -> HitSource:
    if args.hits:
        return table_source(Snapshot(spark, args.hits).logs())
    if args.export:
        window = day_window(args.today, args.days_back)
        quarantine = Quarantine(
            Location(spark, _get_output_folder(args)) / "quarantine"
        )
        return table_source(import_export(*args.export, *window, quarantine))
    credentials = [
        os.environ.get(f"ACCESSLENS_INDEX_{suffix}") for suffix in ("USER", "PASSWORD")
    ]
    if not (args.web_url and all(credentials)):
        raise ValueError(
            "give --hits, or --web-url with ACCESSLENS_INDEX_USER and ACCESSLENS_INDEX_PASSWORD"
        )
    transport = HttpTransport(
        args.web_url, args.ftp_url or args.web_url, *credentials, args.ca_file
    )
    client = IndexClient(transport, args.web_index, args.ftp_index)
    return SearchIndex(client, args.connections).scan


def _routed(spark: SparkSession, args: Arguments) -> DataFrame:
    rules = rules_from_config(read_config(spark, args.config))
    return _build_hit_source(spark, args)(
        rules, *day_window(args.today, args.days_back)
    )


def _create_target_store(spark: SparkSession, args: Arguments) -> Store:
    rules = LoadRules(args.years, ftp_fallback=not args.no_ftp_fallback)
    return Store(spark, args.store, rules=rules).create().keep_tokens()


def _build_stream_inputs(spark: SparkSession, args: Arguments) -> tuple[Arrivals, Run]:
    arrivals = Arrivals(
        _build_staging_folder(spark, args), f"{args.checkpoint}/notes", args.max_files
    )
    return arrivals, Run(f"{args.checkpoint}/batches", args.interval)


def _build_database(url: str, args: Arguments) -> Database:
    env_vars = {"user": "ACCESSLENS_DB_USER", "password": "ACCESSLENS_DB_PASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    return Database(url, credentials, **(SHORT_NAMES if args.short_names else {}))


def _source(spark: SparkSession, args: Arguments) -> Store | Star:
    if args.store.startswith("jdbc:"):
        return _build_database(args.store, args).read(spark, args.primary_keys)
    return _open_existing_store(spark, args)


def _open_existing_store(spark: SparkSession, args: Arguments) -> Store:
    store = Store(spark, args.store)
    if not store.root.exists():
        raise ValueError(f"there is no store at {args.store}")
    return store


def _star(spark: SparkSession, args: Arguments) -> Star:
    source = _source(spark, args)
    return source.read() if isinstance(source, Store) else source


def _read_source_star(spark: SparkSession, args: Arguments) -> Star:
    source = _source(spark, args)
    return source.read_settled() if isinstance(source, Store) else source


def _require_distinct_target(source: str, target: str) -> str:
    if target.rstrip("/") == source.rstrip("/"):
        raise ValueError("this command writes a copy; give another folder as --target")
    return target


@command("store wide buckets separator")
def setup(spark: SparkSession, args: Arguments) -> None:
    """Create the store, its path tokens and the wide table, preserving existing data."""
    Store(spark, args.store).create(args.buckets).keep_tokens(args.separator)
    WideTable(spark, args.wide).create()


@command(f"{_FETCH_OPTIONS} {_STAGING_OPTIONS} output")
def fetch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage recent hits that are not staged yet, and count them per pattern."""
    staging = _build_staging_folder(spark, args)
    result = fetch_logs(
        _build_hit_source(spark, args), args.config, staging, args.today, args.days_back
    )
    return result.stats.orderBy("resource_name", "pattern")


@command(f"{_STAGING_OPTIONS} {_LOAD_OPTIONS} day archive output")
def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the staged files into the store."""
    staging = _build_staging_folder(spark, args)
    store = _create_target_store(spark, args)
    return loading.load_staging(staging, store, args.day, args.archive).report


@command(f"{_FETCH_OPTIONS} {_LOAD_OPTIONS}")
def load_history(spark: SparkSession, args: Arguments) -> None:
    """Load recent hits directly into the store, bypassing staging."""
    loading.load_routed(_routed(spark, args), _create_target_store(spark, args))


@command(f"{_STAGING_OPTIONS} wide day")
def sync_files(spark: SparkSession, args: Arguments) -> None:
    """Sync one day's staged files to the wide table (default: yesterday)."""
    sync.sync_day(
        _build_staging_folder(spark, args), WideTable(spark, args.wide), args.day
    )


@command(f"{_READ_OPTIONS} wide now days-back limit")
def sync_store(spark: SparkSession, args: Arguments) -> None:
    """Sync recent requests from the store to the wide table."""
    wide_table = WideTable(spark, args.wide)
    sync.sync_recent(
        _source(spark, args), wide_table, args.now, args.days_back, args.limit
    )


@command(f"{_READ_OPTIONS} wide chunk-size chunks-per-step")
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the wide table with all requests, resuming any interrupted run."""
    wide_table = WideTable(spark, args.wide)
    sync.backfill(
        _source(spark, args), wide_table, args.chunk_size, args.chunks_per_step
    )


@command(f"{_FETCH_OPTIONS} {_STAGING_OPTIONS} {_LOAD_OPTIONS} wide archive output")
def nightly(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fetch logs, load the store and sync the wide table."""
    return nightly_run(
        _build_hit_source(spark, args),
        args.config,
        _build_staging_folder(spark, args),
        _create_target_store(spark, args),
        WideTable(spark, args.wide),
        args.today,
        args.days_back,
        args.archive,
    ).orderBy("resource_name")


@command(f"{_STAGING_OPTIONS} {_LOAD_OPTIONS} checkpoint interval max-files archive")
def stream_load(spark: SparkSession, args: Arguments) -> None:
    """Load staged files into the store as they arrive."""
    arrivals, runner = _build_stream_inputs(spark, args)
    archive = arrivals.staging.archive_folder.root if args.archive else None
    ingest.ingest_stream(
        arrivals, _create_target_store(spark, args), runner, archive
    ).awaitTermination()


@command(f"{_STAGING_OPTIONS} wide checkpoint interval max-files")
def stream_sync_files(spark: SparkSession, args: Arguments) -> None:
    """Sync staged files to the wide table as they arrive."""
    arrivals, runner = _build_stream_inputs(spark, args)
    ingest.feed_wide_from_folder(
        arrivals, WideTable(spark, args.wide), runner
    ).awaitTermination()


@command("store wide checkpoint interval max-files")
def stream_sync_store(spark: SparkSession, args: Arguments) -> None:
    """Sync requests to the wide table as they are written to the store."""
    store = Store(spark, args.store)
    wide_table = WideTable(spark, args.wide)
    requests = store.table("requests").stream(args.max_files)
    runner = Run(args.checkpoint, args.interval)
    ingest.feed_wide_from_store(
        requests, store.read_settled, wide_table, runner
    ).awaitTermination()


@command(
    f"{_READ_OPTIONS} resource start end ontology country endpoint parameters separator output"
)
def search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the requests that match the given filters."""
    filters = (
        args.start,
        args.end,
        args.ontology,
        args.country,
        args.endpoint,
        args.parameters,
    )
    naming = OntologyNaming(separator=args.separator)
    return searching.search(_star(spark, args), args.resource, *filters, naming)


@command(f"{_READ_OPTIONS} separator output")
def tokens(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the tokens used to match each endpoint in an ontology search."""
    return endpoint_tokens(_star(spark, args), args.separator)


@command(f"{_READ_OPTIONS} output")
def resources(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the resources."""
    return searching.list_resources(_star(spark, args)).orderBy("place")


@command(f"{_READ_OPTIONS} output")
def countries(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the countries."""
    return searching.list_countries(_star(spark, args)).orderBy("place")


@command(f"{_READ_OPTIONS} start end output")
def daily_stats(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count requests by date, resource, path and country."""
    return daily_request_stats(
        searching.filter_dates(_star(spark, args), args.start, args.end)
    )


@command("wide today ontology parameter output")
def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Summarise the last week, or count an ontology or a parameter value over the last 30 days."""
    wide_df = WideTable(spark, args.wide).read()
    if args.ontology:
        return recent.count_ontology_recent(wide_df, args.ontology, args.today)
    if args.parameter:
        return recent.count_param_recent(wide_df, *args.parameter, args.today)
    return recent.resource_summary(wide_df, args.today).orderBy("place")


@command(f"{_READ_OPTIONS} years")
def check(spark: SparkSession, args: Arguments) -> None:
    """Run integrity checks on the store, and fail on any non-advisory violation."""
    results_df = check_integrity(_star(spark, args), LoadRules(args.years))
    violations = sorted(results_df.filter("violations > 0").collect())
    for violation in violations:
        log.info("%s: %s in %d rows", *violation)
    if any((table, rule) not in ADVISORY for table, rule, _ in violations):
        raise ValueError("the store breaks its rules")


@command(f"{_READ_OPTIONS} target buckets")
def copy(spark: SparkSession, args: Arguments) -> None:
    """Copy a store between folders and databases, inserting only ids missing from the target."""
    if args.target.startswith("jdbc:"):
        _build_database(args.target, args).write(_read_source_star(spark, args))
    else:
        target = Store(spark, args.target).create(args.buckets)
        maintenance.copy_star(_read_source_star(spark, args), target)


@command(f"{_READ_OPTIONS} target")
def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a separately loaded store into the target, matching rows by content instead of id."""
    target = Store(spark, _require_distinct_target(args.store, args.target)).create()
    log.info(
        "added %d requests", merge_stores(_read_source_star(spark, args), target).count
    )


@command(f"{_FETCH_OPTIONS} {_READ_OPTIONS} target output")
def repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a copy of the store with request parameters restored from recent hits."""
    star = _read_source_star(spark, args)
    target = Store(spark, _require_distinct_target(args.store, args.target))
    maintenance.copy_star(
        star, target, schemas.STORE_SCHEMAS.keys() - {"request_params"}
    )
    return repair_parameters(star, _routed(spark, args), target)


@command(f"{_READ_OPTIONS} target before drop-resource")
def purge(spark: SparkSession, args: Arguments) -> None:
    """Write a copy of the store, excluding old requests or those for the given resources."""
    target = Store(spark, _require_distinct_target(args.store, args.target))
    maintenance.purge(
        _read_source_star(spark, args), target, args.before, args.drop_resource
    )


@command("wide target")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Write a deduplicated copy of the wide table, compacted into a few large files."""
    target = WideTable(spark, _require_distinct_target(args.wide, args.target))
    sync.compact(WideTable(spark, args.wide).read(), target)


@command("store before drop-resource")
def delete(spark: SparkSession, args: Arguments) -> None:
    """Delete old requests, or those for the given resources, from the store in place."""
    purge_in_place(_open_existing_store(spark, args), args.before, args.drop_resource)


@command("wide day")
def dedup(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the wide table in place, either in full or around a given day."""
    dedup_in_place(WideTable(spark, args.wide), args.day and [args.day])


@command("store wide new-name")
def rename(spark: SparkSession, args: Arguments) -> None:
    """Rename or merge resources throughout the store and the wide table."""
    wide_table = WideTable(spark, args.wide)
    rename_resources(_open_existing_store(spark, args), wide_table, dict(args.new_name))


@command(f"wide {_LOAD_OPTIONS}")
def restore(spark: SparkSession, args: Arguments) -> None:
    """Restore the store's missing requests from the wide table."""
    restore_from_wide(
        WideTable(spark, args.wide).read(), _create_target_store(spark, args)
    )


@command(f"{_READ_OPTIONS} target years output")
def salvage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the valid rows of a corrupt store to the target, and list the rejected rows."""
    target = Store(
        spark,
        _require_distinct_target(args.store, args.target),
        rules=LoadRules(args.years),
    )
    return salvage_store(_star(spark, args), target.create())


@command("name data output")
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a snapshot."""
    return all_queries()[args.name](spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "accesslens", description="Usage statistics from access logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    now = datetime.now(UTC)
    for function, options in _COMMANDS.items():
        name = function.__name__.replace("_", "-")
        help_text = function.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(function=function, now=now, today=now.date())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.function(SparkSession.getActiveSession() or build_session(), args)
    except ValueError as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
