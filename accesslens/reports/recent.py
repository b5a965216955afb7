"""Reports on the wide table. Rows are counted as stored, without deduplicating events."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    row_number,
    sequence,
    xxhash64,
)

from accesslens.functions.urls import NAMING, OntologyNaming
from accesslens.operators.wide import (
    filter_json_param,
    filter_trailing_days,
    with_ontology_id,
)

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _hll_sketch_agg(column: str) -> Column:
    # Hash values first: the sketch ignores empty strings, which must be counted here.
    return hll_sketch_agg(xxhash64(column), _HLL_LG_CONFIG_K)


def count_ontology_recent(
    df: DataFrame,
    ontology_id: str,
    today: date,
    days: int = 30,
    naming: OntologyNaming = NAMING,
) -> DataFrame:
    """Count recent requests to an ontology's pages, returning a single `total` row."""
    if "ontology_id" not in df.columns:
        df = with_ontology_id(df, naming)
    predicate = (col("resource") == naming.resource) & (
        col("ontology_id") == ontology_id
    )
    return (
        filter_trailing_days(df, today, days)
        .filter(predicate)
        .agg(count("*").alias("total"))
    )


def count_param_recent(
    df: DataFrame, resource: str, name: str, value: str, today: date, days: int = 30
) -> DataFrame:
    """Count a resource's recent requests with a parameter value, returning a single `total` row."""
    recent_df = filter_trailing_days(df, today, days).filter(
        col("resource") == resource
    )
    return filter_json_param(recent_df, name, value).agg(count("*").alias("total"))


def resource_summary(
    df: DataFrame, today: date, days: int = 7, exact: bool = True
) -> DataFrame:
    """Count recent requests, distinct endpoints and countries per resource, ranked busiest first.

    If `exact` is false, distinct counts use HyperLogLog estimates to avoid shuffling endpoints.
    """

    def count_distinct(column: str) -> Column:
        return (
            F.count_distinct(column)
            if exact
            else hll_sketch_estimate(_hll_sketch_agg(column))
        )

    return (
        filter_trailing_days(df, today, days)
        .groupBy("resource")
        .agg(
            count("*").alias("requests"),
            count_distinct("endpoint").alias("unique_endpoints"),
            count_distinct("country").alias("countries"),
        )
        .withColumn(
            "place", row_number().over(Window.orderBy(desc("requests"), "resource"))
        )
    )


def rolling_resource_summary(df: DataFrame, days: int = 7) -> DataFrame:
    """Compute the exact summary for each `as_of` date, over that date and the preceding `days`.

    Each occurrence of a value is valid until the value recurs or falls out of the window. This
    counts it once per `as_of` without replicating input rows across overlapping windows.
    """
    daily_counts = (
        df.unpivot(
            ["resource", "request_date"], ["endpoint", "country"], "field", "value"
        )
        .groupBy("resource", "field", "value", "request_date")
        .count()
    )
    value_window = Window.partitionBy("resource", "field", "value").orderBy(
        "request_date"
    )
    last_as_of = date_add("request_date", days)
    valid_until = least(
        last_as_of, date_sub(lead("request_date").over(value_window), 1)
    )
    return (
        daily_counts.withColumn("until", valid_until)
        .groupBy("resource", "field", "request_date", "until")
        .agg(count("*").alias("seen"), F.sum("count").alias("rows"))
        .withColumn("as_of", explode(sequence("request_date", last_as_of)))
        .groupBy("resource", "as_of")
        .agg(
            expr("sum(if(field = 'country', rows, 0)) AS requests"),
            expr(
                "sum(if(field = 'endpoint' AND as_of <= until, seen, 0)) AS unique_endpoints"
            ),
            expr("sum(if(field = 'country' AND as_of <= until, seen, 0)) AS countries"),
        )
    )


def daily_sketches(df: DataFrame) -> DataFrame:
    """Count `requests` and build a mergeable HLL sketch of `endpoints` per resource and day."""
    return df.groupBy("request_date", "resource").agg(
        count("*").alias("requests"), _hll_sketch_agg("endpoint").alias("endpoints")
    )


def distinct_endpoints_by_period(
    sketches: DataFrame, periods: Column | None = None
) -> DataFrame:
    """Merge daily sketches to sum requests and estimate distinct endpoints per resource and period.

    `periods` is an array column of the periods each day belongs to; by default its month and `ALL`.
    """
    if periods is None:
        periods = expr("array(left(string(request_date), 7), 'ALL')")
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("resource", "period")
        .agg(
            F.sum("requests").alias("requests"),
            hll_sketch_estimate(hll_union_agg("endpoints")).alias("unique_endpoints"),
        )
    )
