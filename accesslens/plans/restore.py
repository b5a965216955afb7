"""Restore requests that exist only in the wide table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, length, map_keys, struct, to_json, when

from accesslens.functions.json_text import parse_json_map
from accesslens.functions.times import truncate_to_millis
from accesslens.functions.urls import url_path
from accesslens.operators import entries as staged
from accesslens.operators.joins import find_missing_rows
from accesslens.operators.layout import count_rows_by_day
from accesslens.operators.star import with_dimension_names
from accesslens.operators.wide import EVENT_COLUMNS, UNKNOWN_COUNTRY
from accesslens.plans.load import LoadResult, recover_interrupted_loads, load_parsed
from accesslens.plans.progress import ProgressCallback, log_step
from accesslens.schemas import MAX_PARAMETER_NAME, REQUEST_KEY
from accesslens.sources.scratch import Scratch, releasing_scratch
from accesslens.sources.store import Store

ORIGIN = "wide_requests"


def restore_from_wide(
    wide_df: DataFrame, store: Store, progress: ProgressCallback = log_step
) -> LoadResult:
    """Load the requests that are in the wide table but missing from the store.

    Requests are matched on resource, path, date and millisecond timestamp, regardless of the source
    feed. The last inserted row supplies the country and parameters. Rows that fail the store's
    validation are quarantined under their `insert_no`. The rest go through the regular load, so
    existing rows are unchanged, the restore is idempotent, and a rerun completes an interrupted run.
    """
    recover_interrupted_loads(store)
    wide_requests = wide_df.groupBy(
        col("resource").alias("resource_name"),
        url_path("endpoint").alias("endpoint_path"),
        "request_date",
        truncate_to_millis("request_timestamp").alias("request_timestamp"),
    ).agg(F.max(struct("insert_no", *EVENT_COLUMNS)).alias("last"))
    stored_requests = with_dimension_names(
        store.read(count_rows_by_day(wide_df)), country=False
    )
    stored_requests = stored_requests.withColumn(
        "request_timestamp", truncate_to_millis("request_timestamp")
    )

    param_names = map_keys(parse_json_map(col("parameters")))
    has_long_param_name = (length("parameters") > MAX_PARAMETER_NAME) & exists(
        param_names, lambda name: length(name) > MAX_PARAMETER_NAME
    )
    with releasing_scratch():
        entries = (
            find_missing_rows(stored_requests, wide_requests, REQUEST_KEY)
            .selectExpr(
                "*",
                f"'{ORIGIN}' AS origin",
                "last.insert_no AS pos",
                f"if(last.country IN ('', '{UNKNOWN_COUNTRY}'), NULL, last.country) AS country_name",
                "last.parameters",
            )
            .withColumn(
                "verdict", staged.validation_status(store.rules, has_long_param_name)
            )
            .withColumn("raw", when(col("verdict") != staged.VALID, to_json("last")))
        )
        entries = Scratch(store.spark).save(entries.drop("last"))
        return load_parsed(entries, store, lambda df: df, progress)
