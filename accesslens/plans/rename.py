"""Rename or merge resources in place across the store and the wide table.

Tables are rewritten in child-to-parent order, from parameters to resources. Each step is derived
from tables that have not been rewritten yet, so rerunning completes an interrupted run.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from accesslens.operators.joins import lookup
from accesslens.operators.layout import count_rows_by_day
from accesslens.operators.wide import with_derived
from accesslens.plans.load import recover_interrupted_loads
from accesslens.plans.progress import ProgressCallback, log_step
from accesslens.schemas import FACT_TABLES, MAX_RESOURCE_NAME, PARENT_KEY
from accesslens.sources.rewrite import PLACE, located_rows, remove_rows, rewrite
from accesslens.sources.scratch import Scratch, releasing_scratch
from accesslens.sources.store import Store
from accesslens.sources.wide_table import WideTable


def rename_resources(
    store: Store,
    wide: WideTable,
    name_map: Mapping[str, str],
    progress: ProgressCallback = log_step,
) -> None:
    """Rename resources using the old-to-new `name_map`, ignoring unknown names.

    If the new name already exists, the resource is merged into it. Endpoints that then share a
    resource and path are deduplicated, keeping the lowest id. Duplicate requests are handled the
    same way, and deletes cascade to their parameters. Wide table rows are renamed but not
    deduplicated. The operation is idempotent.
    """
    name_map = {old: new for old, new in name_map.items() if old != new}
    if chained := name_map.keys() & name_map.values():
        raise ValueError(
            f"{min(chained)!r} is both an old and a new name; rename in two runs"
        )
    if any(not 0 < len(new) <= MAX_RESOURCE_NAME for new in name_map.values()):
        raise ValueError(f"a resource name has 1 to {MAX_RESOURCE_NAME} characters")
    if not name_map:
        return
    recover_interrupted_loads(store)
    with releasing_scratch():
        _rename_in_store(store, name_map, progress)
        rewrite(
            wide,
            located_rows(wide).filter(col("resource").isin(*name_map)),
            lambda df: with_derived(
                df.replace(name_map, subset="resource"), wide.naming
            ),
            progress,
        )


def _rename_in_store(
    store: Store, name_map: dict[str, str], progress: ProgressCallback
) -> None:
    scratch = Scratch(store.spark)
    resources, endpoints = map(store.table, ("resources", "endpoints"))
    matched = located_rows(resources).filter(
        col("resource_name").isin(*name_map, *name_map.values())
    )
    # An existing target name keeps its id; otherwise it takes the lowest id of those renamed to it.
    canonical_ids, id_map = {}, {}
    for row in sorted(
        matched.collect(), key=lambda row: (row.resource_name in name_map, row[0])
    ):
        name = name_map.get(row.resource_name, row.resource_name)
        id_map[row.resource_id] = canonical_ids.setdefault(name, row.resource_id)
    merged_ids = [old for old, new in id_map.items() if old != new]

    if merged_ids:
        is_affected = col("resource_id").isin(*merged_ids, *map(id_map.get, merged_ids))
        remap_exprs = (
            when(col("resource_id") == old, id_map[old]) for old in merged_ids
        )
        resource_id = coalesce(*remap_exprs, "resource_id").cast("bigint")
        min_endpoint_id = F.min("endpoint_id").over(
            Window.partitionBy(resource_id, "endpoint_path")
        )
        affected = (
            located_rows(endpoints)
            .filter(is_affected)
            .withColumn("lowest_id", min_endpoint_id)
        )
        affected = scratch.save(affected.drop("endpoint_path"))
        endpoint_id_map = affected.select("endpoint_id", "lowest_id")
        _merge_requests(store, is_affected, resource_id, endpoint_id_map, progress)

        duplicate_ids = affected.filter("endpoint_id != lowest_id").select(
            "endpoint_id"
        )
        for table in store.tokens.tables().values():
            stale_tokens = located_rows(table).join(
                duplicate_ids, "endpoint_id", "left_semi"
            )
            remove_rows(table, scratch.save(stale_tokens), progress)

        def remap_endpoints(df: DataFrame) -> DataFrame:
            return df.join(duplicate_ids, "endpoint_id", "anti").withColumn(
                "resource_id", resource_id
            )

        needs_rewrite = col("resource_id").isin(merged_ids) | expr(
            "endpoint_id != lowest_id"
        )
        rewrite(endpoints, affected.filter(needs_rewrite), remap_endpoints, progress)

    def apply_renames(df: DataFrame) -> DataFrame:
        return df.filter(~col("resource_id").isin(merged_ids)).replace(
            name_map, subset="resource_name"
        )

    rewrite(
        resources,
        matched.filter(col("resource_name").isin(*name_map)),
        apply_renames,
        progress,
    )


def _merge_requests(
    store: Store,
    is_affected: Column,
    resource_id: Column,
    endpoint_id_map: DataFrame,
    progress: ProgressCallback,
) -> None:
    """Remap requests to `resource_id` and their endpoint's `lowest_id`, dropping duplicates."""
    scratch, requests, params = Scratch(store.spark), *map(store.table, FACT_TABLES)
    new_ids = {
        "resource_id": resource_id,
        "endpoint_id": coalesce("lowest_id", "endpoint_id"),
    }
    dedup_window = Window.partitionBy(
        *new_ids.values(), "request_date", "request_timestamp"
    )
    is_remapped = expr("endpoint_id != lowest_id") | (resource_id != col("resource_id"))
    affected = scratch.save(
        lookup(located_rows(requests), endpoint_id_map, "endpoint_id", "left")
        .filter(is_affected | col("lowest_id").isNotNull())
        .withColumn(
            "is_double", col("request_id") > F.min("request_id").over(dedup_window)
        )
        .filter(col("is_double") | is_remapped)
        .select(*PARENT_KEY, *PLACE, "is_double")
    )
    duplicates = affected.filter("is_double").select(*PARENT_KEY)
    param_rows = located_rows(params, count_rows_by_day(duplicates)).select(
        *PARENT_KEY, *PLACE
    )
    remove_rows(
        params,
        scratch.save(lookup(param_rows, duplicates, PARENT_KEY, "left_semi")),
        progress,
    )

    def remap_requests(df: DataFrame) -> DataFrame:
        deduplicated = df.join(duplicates, PARENT_KEY, "left_anti")
        return lookup(
            deduplicated, endpoint_id_map, "endpoint_id", "left", keys_from=df
        ).withColumns(new_ids)

    rewrite(requests, affected, remap_requests, progress)
