"""Usage reports by resource, country and endpoint."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    trunc,
    when,
    year,
)

from accesslens.operators.ordering import top_per_group
from accesslens.operators.search import filter_dates
from accesslens.operators.star import Star, path_counts


def _month_start() -> Column:
    return trunc("request_date", "month").alias("month_start")


def _previous_month_value(column: str, *group_columns: str) -> Column:
    """Return the group's `column` value for the previous calendar month, or null if missing."""
    month_window = Window.partitionBy(*group_columns).orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    return when(is_consecutive, lag(column).over(month_window))


def resource_top_endpoints(star: Star, k: int = 10) -> DataFrame:
    """Return each resource's `k` most requested paths, with its totals across all paths."""
    counts = path_counts(star, endpoint_requests=count("*"))
    totals = counts.groupBy("resource_id").agg(
        F.sum("endpoint_requests").alias("total_requests"),
        count("*").alias("unique_endpoints"),
    )
    order_by = [desc("endpoint_requests"), asc("endpoint_path")]
    top_endpoints = top_per_group(counts, ["resource_id"], order_by, k).join(
        totals, "resource_id"
    )
    return star.with_resource_name(top_endpoints).select(
        "resource_name",
        "place",
        "endpoint_path",
        "endpoint_requests",
        "total_requests",
        "unique_endpoints",
    )


def resource_stats(star: Star, k: int = 10) -> DataFrame:
    """Return one row per resource with its totals and a `top_endpoints` array."""
    top_endpoints = collect_list(struct("place", "endpoint_path", "endpoint_requests"))
    return (
        resource_top_endpoints(star, k)
        .groupBy("resource_name", "total_requests", "unique_endpoints")
        .agg(sort_array(top_endpoints).alias("top_endpoints"))
    )


def trending_endpoints(star: Star, today: date, k: int = 10) -> DataFrame:
    """Return each resource's top `k` paths by request increase, last 7 days vs. the prior 7."""
    day = timedelta(days=1)
    is_recent = col("request_date") >= today - 7 * day
    counts = path_counts(
        filter_dates(star, today - 14 * day, today - day),
        this_week=count_if(is_recent),
        last_week=count_if(~is_recent),
    )
    gains = counts.selectExpr("*", "this_week - last_week AS gain").filter("gain > 0")
    trending = top_per_group(
        gains, ["resource_id"], [desc("gain"), asc("endpoint_path")], k
    )
    return star.with_resource_name(trending).select(
        "resource_name", "place", "endpoint_path", "this_week", "last_week", "gain"
    )


def monthly_usage_report(star: Star) -> DataFrame:
    """Return monthly usage per resource, with month-over-month growth and year-to-date requests."""
    monthly_stats = star.requests.groupBy("resource_id", _month_start()).agg(
        count("*").alias("requests"),
        count_distinct("endpoint_id").alias("endpoints"),
        count_distinct("country_id").alias("countries"),
        expr(
            "bigint(bit_count(bit_or(shiftleft(1L, day(request_date))))) AS active_days"
        ),
    )
    ytd_window = Window.partitionBy("resource_id", year("month_start")).orderBy(
        "month_start"
    )
    report = monthly_stats.withColumns(
        {
            "growth": col("requests")
            / _previous_month_value("requests", "resource_id"),
            "year_to_date": F.sum("requests").over(ytd_window),
        }
    )
    return star.with_resource_name(report)


def country_share_by_resource(star: Star) -> DataFrame:
    """Rank each resource's countries by requests, with share and cumulative share.

    Requests without a country are reported under a null `country_name`.
    """
    counts = star.requests.groupBy("resource_id", "country_id").agg(
        count("*").alias("requests")
    )
    resource_window = Window.partitionBy("resource_name")
    rank_window = resource_window.orderBy(
        desc("requests"), asc_nulls_last("country_name")
    )
    total = F.sum("requests").over(resource_window)
    return star.with_resource_name(star.with_country_name(counts)).select(
        "resource_name",
        "country_name",
        "requests",
        row_number().over(rank_window).alias("place"),
        (col("requests") / total).alias("share"),
        (F.sum("requests").over(rank_window) / total).alias("running_share"),
    )


def usage_cube(star: Star) -> DataFrame:
    """Count requests and distinct endpoints over a cube of resource, month and country."""
    cube = (
        star.requests.groupBy(
            "resource_id", _month_start(), "country_id", "endpoint_id"
        )
        .count()
        .cube("resource_id", "month_start", "country_id")
        .agg(
            (grouping("resource_id") == 1).alias("all_resources"),
            (grouping("month_start") == 1).alias("all_months"),
            (grouping("country_id") == 1).alias("all_countries"),
            F.sum("count").alias("requests"),
            count_distinct("endpoint_id").alias("endpoints"),
        )
    )
    return star.with_country_name(
        cube.join(star.resources, "resource_id", "left")
    ).select(
        "all_resources",
        "all_months",
        "all_countries",
        "resource_name",
        "month_start",
        "country_name",
        "requests",
        "endpoints",
    )


def endpoint_turnover(star: Star) -> DataFrame:
    """Count new, retained, reactivated and churned endpoints per resource and month."""
    endpoint_window = Window.partitionBy("resource_id", "endpoint_id").orderBy(
        "month_start"
    )
    monthly_stats = (
        star.requests.select("resource_id", "endpoint_id", _month_start())
        .distinct()
        .withColumn("last_used", lag("month_start").over(endpoint_window))
        .groupBy("resource_id", "month_start")
        .agg(
            count("*").alias("active"),
            expr("count_if(last_used IS NULL) AS first_used"),
            expr("count_if(last_used = add_months(month_start, -1)) AS retained"),
            expr("count_if(last_used < add_months(month_start, -1)) AS returned"),
        )
    )
    prev_active = coalesce(_previous_month_value("active", "resource_id"), lit(0))
    return star.with_resource_name(
        monthly_stats.withColumn("dropped", prev_active - col("retained"))
    )
