"""Merge an independently loaded store into the main store, remapping its surrogate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from accesslens import schemas
from accesslens.operators import star as model
from accesslens.operators.joins import lookup
from accesslens.operators.layout import count_rows_by_day
from accesslens.plans.load import complete_batch, recover_interrupted_loads
from accesslens.session import run_concurrently
from accesslens.sources.scratch import Scratch
from accesslens.sources.store import Store
from accesslens.sources.table import AppendResult

_ENDPOINT_KEY = ["resource_id", "endpoint_path"]


def merge_stores(source: model.Star, target: Store) -> AppendResult:
    """Insert `source` rows missing from `target` by natural key, and return the added requests.

    Dimensions, including unreferenced rows, match on name and path. Requests match on resource
    name, path, date and time; those already in the target keep their country and parameters.
    Existing rows and `source` are never modified. The merge is idempotent and resumable.
    """
    recover_interrupted_loads(target)
    resources, countries, endpoints = map(
        target.table, ("resources", "countries", "endpoints")
    )
    daily_counts, *_ = run_concurrently(
        target.spark,
        lambda: count_rows_by_day(source.requests),
        lambda: resources.append_missing(source.resources, ["resource_name"]),
        lambda: countries.append_missing(source.countries, ["country_name"]),
    )
    with Scratch(target.spark) as scratch:
        source_endpoints = source.with_resource_name(source.endpoints)
        source_endpoints = scratch.save(
            lookup(source_endpoints, resources.read(), "resource_name")
        )
        endpoints.append_missing(source_endpoints, _ENDPOINT_KEY)
        target.update_tokens()
        star = target.read(daily_counts)
        target_endpoints = star.endpoints.withColumnRenamed("endpoint_id", "our_id")
        id_map = scratch.save(
            source_endpoints.join(target_endpoints, _ENDPOINT_KEY).select(
                "endpoint_id", "our_id"
            )
        )

        to_insert = model.new_requests(star, model.with_dimension_names(source))
        to_insert = scratch.save(
            to_insert.drop("resource_id", "country_id", "endpoint_path")
        )
        to_insert = lookup(
            lookup(to_insert, id_map, "endpoint_id"), star.resources, "resource_name"
        )
        requests_with_ids = (
            lookup(to_insert, star.countries, "country_name", "left")
            .join(_numbered_parameters(source, target), schemas.PARENT_KEY, "left")
            .withColumn("endpoint_id", col("our_id"))
            .withColumn("request_id", _offset_id(source, target, "requests"))
            .select(*star.requests.columns, "params")
        )
        with target.journal.record(requests_with_ids) as batch:
            return complete_batch(target, batch)


def _offset_id(source: model.Star, target: Store, table_name: str) -> Column:
    """Offset source ids past all target ids. Order is preserved because the latest value wins."""
    id_column = col(schemas.ID_COLUMN[table_name])
    min_id = source.table(table_name).agg(F.min(id_column)).first()[0] or 0
    return (id_column - min_id + (target.table(table_name).last_id() + 1)).alias(
        schemas.ID_COLUMN[table_name]
    )


def _numbered_parameters(source: model.Star, target: Store) -> DataFrame:
    param_struct = struct(
        _offset_id(source, target, "request_params"), "param_name", "param_value"
    )
    by_request = source.request_params.groupBy(*schemas.PARENT_KEY)
    return by_request.agg(collect_list(param_struct).alias("params"))
