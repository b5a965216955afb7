"""Queries that read the staging folder and load the store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, octet_length

from accesslens import schemas
from accesslens.functions.json_text import parameters_to_json
from accesslens.functions.urls import query_parameters
from accesslens.operators import entries as staged
from accesslens.operators import star as model
from accesslens.operators.integrity import dangling_rows
from accesslens.operators.layout import count_rows_by_day
from accesslens.operators.wide import with_parameters
from accesslens.plans import load
from accesslens.plans.fetch import table_source
from accesslens.plans.nightly import nightly_run
from accesslens.plans.progress import stopping_after
from accesslens.plans.repair import repair_parameters
from accesslens.plans.restore import restore_from_wide
from accesslens.queries import RULES, TODAY
from accesslens.reports.parity import load_parity
from accesslens.sources.scratch import Scratch
from accesslens.sources.snapshot import Snapshot
from accesslens.sources.staging import ARCHIVE_NAME, WHOLE_FILE_BYTES, StagingFolder
from accesslens.sources.store import Quarantine, Store
from accesslens.sources.wide_table import WideTable


def parse_staged_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parsable staged entry as a request, before deduplication."""
    return staged.filter_parsable(Snapshot(spark, data_dir).entries(RULES)).select(
        col("origin").alias("file_path"),
        "pos",
        "resource_name",
        "endpoint_path",
        "request_timestamp",
        "request_date",
        "country_name",
        parameters_to_json(query_parameters("url")).alias("parameters"),
    )


def parse_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the staging folder and validate every entry, reading the larger files in splits."""
    files = Snapshot(spark, data_dir).table("staged_files")
    max_file_bytes = files.agg(F.max(octet_length("file_text"))).first()[0] or 0
    staging = StagingFolder(
        spark, Scratch(spark), whole_bytes=min(WHOLE_FILE_BYTES, max_file_bytes // 4)
    )
    staging.write(files)
    return staged.parse_files(staging.files(), RULES).selectExpr(
        "origin AS file_path",
        "pos",
        "verdict",
        f"if(verdict = '{staged.VALID}', url, NULL) AS url",
        f"if(verdict = '{staged.VALID}', request_timestamp, NULL) AS request_timestamp",
    )


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the files and entries that a load would reject, and return them with reasons."""
    quarantine = Quarantine(Scratch(spark))
    quarantine.add(
        staged.build_quarantine_rows(Snapshot(spark, data_dir).entries(RULES))
    )
    return quarantine.read().selectExpr(
        "origin AS file_path", "int(pos) AS pos", "reason"
    )


def load_stats_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries (total, processed, failed), endpoints and countries per readable file."""
    stats = staged.compute_load_stats(Snapshot(spark, data_dir).entries(RULES))
    return stats.filter("NOT broken").drop("broken")


def resolve_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve valid staged entries to dimension ids and the existing request id, if any."""
    snapshot = Snapshot(spark, data_dir)
    with Scratch(spark) as scratch:
        valid_entries = scratch.save(staged.sound(snapshot.entries(RULES)).drop("url"))
        star = snapshot.on_dates(count_rows_by_day(valid_entries))
        name_columns = ("resource_name", "country_name")
        keyed_entries = model.resolve_keys(star, valid_entries).drop(
            "endpoint_path", *name_columns
        )
        resolved_entries = model.with_stored_request(star, keyed_entries)
    return resolved_entries.selectExpr(
        "origin AS file_path",
        "pos",
        "resource_id",
        "endpoint_id",
        "country_id",
        "request_date",
        "request_timestamp",
        "stored_request_id",
    )


def unmapped_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged paths that are missing from the endpoint dimension."""
    snapshot = Snapshot(spark, data_dir)
    unmapped_df = model.find_unmapped_endpoints(
        snapshot, staged.sound(snapshot.entries(RULES))
    )
    return unmapped_df.select("resource_name", "endpoint_path", "entries")


def _with_previous_id(store: Store, table_name: str, *key: str) -> DataFrame:
    """Return a dimension's current keys and ids, with each row's id in `store.base` as `previous_id`."""
    id_column = schemas.ID_COLUMN[table_name]
    previous_ids = store.base.table(table_name).select(
        *key, col(id_column).alias("previous_id")
    )
    joined_df = store.table(table_name).read().join(previous_ids, list(key), "left")
    return joined_df.select(*key, "previous_id", id_column)


def upsert_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged resources and return the dimension with its previous and current ids."""
    snapshot = Snapshot(spark, data_dir)
    store = Store(spark, Scratch(spark), base=snapshot, rules=RULES)
    load.upsert_resources(store, snapshot.entries(RULES))
    return _with_previous_id(store, "resources", "resource_name")


def upsert_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged countries and return the dimension with its previous and current ids."""
    snapshot = Snapshot(spark, data_dir)
    store = Store(spark, Scratch(spark), base=snapshot, rules=RULES)
    load.upsert_countries(store, snapshot.entries(RULES))
    return _with_previous_id(store, "countries", "country_name")


def upsert_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged endpoints and return the dimension with its previous and current ids."""
    snapshot = Snapshot(spark, data_dir)
    store = Store(spark, Scratch(spark), base=snapshot, rules=RULES)
    with Scratch(spark) as scratch:
        entries = scratch.save(
            snapshot.entries(RULES)
            .select("resource_name", "endpoint_path", "verdict")
            .distinct()
        )
        load.upsert_resources(store, entries)
        load.upsert_endpoints(store, entries)
    endpoints = _with_previous_id(store, "endpoints", "resource_id", "endpoint_path")
    return store.read().with_resource_name(endpoints)


def added_requests(store: Store) -> DataFrame:
    """Return the requests added on top of `store.base`, with dimension names and parameters."""
    additions = store.additions()
    requests = model.with_dimension_names(
        store.read().replace(requests=additions.requests)
    )
    return with_parameters(requests, additions.request_params).select(
        *schemas.REQUEST_KEY, "country_name", "parameters"
    )


def load_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files into a copy of the store and return the inserted requests."""
    snapshot = Snapshot(spark, data_dir)
    store = Store(spark, Scratch(spark), base=snapshot, rules=RULES)
    load.load_files(snapshot.files(), store)
    return added_requests(store)


def load_history_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all logged hits into a copy of the store, bypassing staging, and return the new requests."""
    snapshot = Snapshot(spark, data_dir)
    store = Store(spark, Scratch(spark), base=snapshot, rules=RULES)
    load.load_routed(snapshot.routed(), store)
    return added_requests(store)


def first_load_into_empty_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty store, load the staged files and return summary statistics per resource."""
    store = Store(spark, Scratch(spark), rules=RULES).create()
    load.load_files(Snapshot(spark, data_dir).files(), store)
    star = store.register_views(prefix="new_store_")
    endpoint_counts = star.endpoints.groupBy("resource_id").agg(
        count("*").alias("endpoints")
    )
    param_counts = star.request_params.groupBy(*schemas.PARENT_KEY).count()
    request_stats = (
        star.requests.join(param_counts, schemas.PARENT_KEY, "left")
        .groupBy("resource_id")
        .agg(
            count("*").alias("requests"),
            expr("coalesce(sum(count), 0) AS parameter_rows"),
            count_distinct("country_id").alias("countries"),
            F.min("request_date").alias("first_date"),
            F.max("request_date").alias("last_date"),
        )
    )
    return star.with_resource_name(endpoint_counts.join(request_stats, "resource_id"))


def load_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between the request and parameter writes, rerun it and audit the tables."""
    snapshot = Snapshot(spark, data_dir)
    store = Store(spark, Scratch(spark), base=snapshot, rules=RULES)
    with stopping_after(load.STEPS.index("requests") + 1) as stop_callback:
        load.load_files(snapshot.files(), store, stop_callback)
    load.load_files(snapshot.files(), store)
    star = store.read()

    def audit_table(table_name: str) -> DataFrame:
        return star.table(table_name).agg(
            lit(table_name).alias("table_name"),
            snapshot.table(table_name).agg(count("*")).scalar().alias("rows_before"),
            count("*").alias("rows_after"),
            count_distinct(schemas.ID_COLUMN[table_name]).alias("distinct_ids"),
            dangling_rows(star, table_name)
            .select("violations")
            .scalar()
            .alias("dangling_rows"),
        )

    return reduce(DataFrame.union, map(audit_table, schemas.STORE_SCHEMAS))


def archive_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the staging folder, load it twice with archiving and return each file's outcome."""
    files = Snapshot(spark, data_dir).table("staged_files")
    scratch = Scratch(spark)
    staging = StagingFolder(spark, scratch / "staging")
    store = Store(spark, scratch / "store", rules=RULES)
    staging.write(files)
    first_report = load.load_staging(staging, store, archive=True).report
    second_report = load.load_staging(staging, store, archive=True).report
    archived_files = staging.archive_folder.list_files().selectExpr(
        "file_path", f"concat('{ARCHIVE_NAME}/', file_path) AS archived_path"
    )
    return (
        files.join(first_report.select("file_path", "broken"), "file_path", "left")
        .join(archived_files, "file_path", "left")
        .join(
            second_report.selectExpr("file_path", "true AS read_again"),
            "file_path",
            "left",
        )
        .selectExpr(
            "file_path",
            "CASE WHEN broken THEN 'failed' WHEN NOT broken THEN 'processed'"
            " ELSE 'ignored' END AS outcome",
            "archived_path",
            "coalesce(read_again, false) AS read_again",
        )
    )


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline on copies of the store and the wide table and return its report."""
    snapshot = Snapshot(spark, data_dir)
    scratch = Scratch(spark)
    return nightly_run(
        table_source(snapshot.logs()),
        snapshot.table("resource_config"),
        StagingFolder(spark, scratch / "staging"),
        Store(spark, scratch / "store", base=snapshot, rules=RULES),
        WideTable(spark, scratch / "wide", base=snapshot.table("wide_requests")),
        TODAY,
    )


def load_parity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged requests per resource and date, and how many a row-by-row loader would keep."""
    return load_parity(Snapshot(spark, data_dir).files(), RULES)


def repair_request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the parameter table from the logs and return the affected requests."""
    snapshot = Snapshot(spark, data_dir)
    return repair_parameters(
        snapshot, snapshot.routed(), Store(spark, Scratch(spark), rules=RULES)
    )


def restore_store_from_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore requests found only in the wide table into a copy of the store and return them."""
    snapshot = Snapshot(spark, data_dir)
    store = Store(spark, Scratch(spark), base=snapshot, rules=RULES)
    restore_from_wide(snapshot.table("wide_requests"), store)
    return added_requests(store)
