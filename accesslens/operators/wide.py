"""Transforms for the wide reporting table: its two sources, derived columns and deduplication."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from accesslens.functions import urls
from accesslens.functions.json_text import parse_json_map, parameters_to_json
from accesslens.functions.times import to_partition_date, truncate_to_millis
from accesslens.functions.urls import NAMING, OntologyNaming
from accesslens.operators.hits import with_calendar
from accesslens.operators.layout import DailyRowCounts
from accesslens.operators.star import Star, join_on_request_key, with_dimension_names
from accesslens.operators.tuning import is_bucketed_by
from accesslens.schemas import EVENT_KEY, PARENT_KEY

UNKNOWN_COUNTRY = "Unknown"
EVENT_COLUMNS = [
    "request_date",
    "request_timestamp",
    "resource",
    "endpoint",
    "country",
    "parameters",
]


def collect_parameters(request_params: DataFrame) -> DataFrame:
    """Aggregate parameter rows by request into a `param_rows` count and JSON `parameters`.

    Duplicate names are first reduced to their latest value, so the collected list has one
    element per name, as the URL did. Both aggregations and a downstream join share one shuffle,
    and a bucketed table needs none.
    """
    if not is_bucketed_by(request_params, "request_id"):
        request_params = request_params.repartition("request_id")
    pairs = sort_array(collect_list(struct("param_name", "param_value")))
    return (
        request_params.groupBy(*PARENT_KEY, "param_name")
        .agg(
            count("*").alias("rows"),
            max_by("param_value", "param_id").alias("param_value"),
        )
        .groupBy(*PARENT_KEY)
        .agg(
            F.sum("rows").alias("param_rows"),
            parameters_to_json(map_from_entries(pairs)).alias("parameters"),
        )
    )


def with_parameters(requests: DataFrame, request_params: DataFrame) -> DataFrame:
    """Add `param_rows` and `parameters` to every request, defaulting to 0 and `{}`."""
    joined = join_on_request_key(requests, collect_parameters(request_params), "left")
    return joined.fillna({"param_rows": 0, "parameters": "{}"})


def denormalize(star: Star) -> DataFrame:
    """Build one wide row per stored request. `arrival` orders duplicates of the same event."""
    return with_dimension_names(
        star, rows=with_parameters(star.requests, star.request_params)
    ).select(
        "request_date",
        truncate_to_millis("request_timestamp").alias("request_timestamp"),
        col("resource_name").alias("resource"),
        col("endpoint_path").alias("endpoint"),
        coalesce("country_name", lit(UNKNOWN_COUNTRY)).alias("country"),
        "parameters",
        struct("request_timestamp", "request_id").alias("arrival"),
    )


def distinct_events(star: Star) -> tuple[DataFrame, DailyRowCounts]:
    """Return the deduplicated events and the request count per UTC day before deduplication.

    The parameter scan is pruned to the dates and id range of the requests.
    """
    daily_stats = (
        star.requests.groupBy(
            "request_date", to_partition_date("request_timestamp").alias("utc_day")
        )
        .agg(
            expr("count(*) size"),
            expr("min(request_id) low"),
            expr("max(request_id) high"),
        )
        .collect()
    )
    utc_day_counts = Counter()
    for row in daily_stats:
        utc_day_counts[row.utc_day] += row.size
    id_bounds = [bound for row in daily_stats for bound in (row.low, row.high)] or [0]
    star = star.on_dates({row.request_date for row in daily_stats})
    params = star.request_params.filter(
        col("request_id").between(min(id_bounds), max(id_bounds))
    )
    return dedup_wide(denormalize(star.replace(request_params=params))), utc_day_counts


def wide_from_entries(parsable_entries: DataFrame) -> DataFrame:
    """Build one wide row per file entry, keeping the query string in `endpoint`."""
    return parsable_entries.select(
        "request_date",
        truncate_to_millis("request_timestamp").alias("request_timestamp"),
        col("resource_name").alias("resource"),
        col("url").alias("endpoint"),
        coalesce("country_name", lit(UNKNOWN_COUNTRY)).alias("country"),
        parameters_to_json(urls.query_parameters("url")).alias("parameters"),
        struct("origin", "pos").alias("arrival"),
    )


def dedup_wide(df: DataFrame, order_col: str = "arrival") -> DataFrame:
    """Keep the latest row per event by `order_col`, partially aggregating before the shuffle."""
    value_cols = [name for name in df.columns if name not in EVENT_KEY]
    latest = df.groupBy(*EVENT_KEY).agg(
        max_by(struct(*value_cols), order_col).alias("last")
    )
    return latest.select(
        *(name if name in EVENT_KEY else f"last.{name}" for name in df.columns)
    )


def with_ontology_id(df: DataFrame, naming: OntologyNaming = NAMING) -> DataFrame:
    """Add `ontology_id`, extracted from the endpoint for the ontology resource and '' otherwise."""
    is_ontology_resource = col("resource") == naming.resource
    ontology = when(is_ontology_resource, naming.in_path("endpoint")).otherwise("")
    return df.withColumn("ontology_id", ontology)


def with_derived(df: DataFrame, naming: OntologyNaming = NAMING) -> DataFrame:
    """Add the five derived columns of the wide table."""
    derived = {
        "event_id": xxhash64(*EVENT_KEY),
        "endpoint_base": urls.url_path("endpoint"),
    }
    return with_calendar(with_ontology_id(df.withColumns(derived), naming))


def filter_trailing_days(wide_df: DataFrame, today: date, days: int) -> DataFrame:
    """Keep rows dated on or after `today` minus `days`. There is no upper bound."""
    return wide_df.filter(col("request_date") >= today - timedelta(days=days))


def filter_json_param(wide_df: DataFrame, name: str, value: str) -> DataFrame:
    """Keep rows where JSON parameter `name` equals `value`, treating a missing parameter as ''."""
    params_json = col("parameters")
    # JSON without escapes contains values verbatim, so the scan can skip most rows before parsing.
    candidates = wide_df.filter(
        params_json.contains(value) | params_json.contains("\\")
    )
    parsed_value = try_element_at(parse_json_map(params_json), lit(name))
    return candidates.filter(coalesce(parsed_value, lit("")) == value)
