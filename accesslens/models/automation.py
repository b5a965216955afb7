"""Detect monitors and crawlers from traffic patterns, as the store has no client identifiers.

A monitor calls one endpoint nearly every day, at a similar rate by night and by day in the
caller's country. A crawl is a single-day spike from one country, far above that country's
baseline. It hits many distinct endpoints and, unlike a single heavy user, accounts for a
substantial share of the resource's requests that day.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lit,
    sqrt,
    struct,
    try_divide,
)

from accesslens.functions.times import utc_hour_of_day
from accesslens.operators.joins import lookup
from accesslens.operators.star import Star
from accesslens.session import run_concurrently
from accesslens.sources.scratch import Scratch

_NIGHT_HOURS = 8


@dataclass(frozen=True)
class Thresholds:
    """Bot detection thresholds. `sigmas` is the minimum excess traffic in standard deviations."""

    sigmas: float = 5.0
    monitor_min_days: int = 7
    monitor_day_coverage: float = 0.6
    monitor_night_share: float = 0.25
    crawl_factor: float = 5.0
    crawl_min_endpoints: int = 15
    crawl_min_share: float = 0.1


def find_monitored_endpoints(
    requests: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the `endpoint_id`s that are polled day and night, with their detection metrics."""
    requests_with_hour = requests.withColumn(
        "hour", utc_hour_of_day("request_timestamp")
    )
    night_windows = Scratch(requests.sparkSession).save(
        _find_country_night_windows(requests_with_hour)
    )
    is_night = expr(f"pmod(hour - night_start, 24) < {_NIGHT_HOURS}")
    metrics = (
        lookup(requests_with_hour, night_windows, "country_id", "left")
        .groupBy("endpoint_id")
        .agg(
            count_distinct("request_date").alias("days"),
            expr("datediff(max(request_date), min(request_date)) + 1 AS span"),
            count("night_start").alias("located"),
            count_if(is_night).alias("at_night"),
            F.sum("night_share").cast("double").alias("expected"),
        )
    )
    return metrics.filter(
        (col("days") >= thresholds.monitor_min_days)
        & (col("days") >= thresholds.monitor_day_coverage * col("span"))
        & (col("at_night") >= thresholds.monitor_night_share * col("located"))
        & (
            col("at_night")
            >= col("expected") + thresholds.sigmas * sqrt(col("expected") + 1)
        )
    )


def _find_country_night_windows(requests_with_hour: DataFrame) -> DataFrame:
    """Find each country's lowest-traffic window: its `night_start` in UTC and share of requests."""
    return (
        requests_with_hour.filter("country_id IS NOT NULL")
        .groupBy("country_id", "hour")
        .count()
        .selectExpr("*", "explode(sequence(0, 23)) AS night_start")
        .groupBy("country_id", "night_start")
        .agg(
            expr(
                f"sum(if(pmod(hour - night_start, 24) < {_NIGHT_HOURS}, count, 0)) / sum(count)"
            )
            .cast("decimal(10,9)")
            .alias("night_share")
        )
        .groupBy("country_id")
        .agg(F.min(struct("night_share", "night_start")).alias("night"))
        .select("country_id", "night.*")
    )


def find_crawls(
    requests: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return likely crawls by (resource, day, nullable country), with their detection metrics."""
    daily_stats = requests.groupBy("resource_id", "request_date", "country_id").agg(
        count("*").alias("requests"), count_distinct("endpoint_id").alias("endpoints")
    )
    resource_window = Window.partitionBy("resource_id")
    first_date = F.min("request_date").over(resource_window)
    last_date = F.max("request_date").over(resource_window)
    country_total = F.sum("requests").over(
        Window.partitionBy("resource_id", "country_id")
    )
    mean_of_other_days = try_divide(
        country_total - col("requests"), datediff(last_date, first_date)
    )
    baseline = col("usual")
    day_total = F.sum("requests").over(
        Window.partitionBy("resource_id", "request_date")
    )
    metrics = {"usual": mean_of_other_days, "share": col("requests") / day_total}
    return daily_stats.withColumns(metrics).filter(
        (col("endpoints") >= thresholds.crawl_min_endpoints)
        & (col("share") >= thresholds.crawl_min_share)
        & (
            col("requests")
            >= thresholds.crawl_factor * baseline
            + thresholds.sigmas * sqrt(baseline + 1)
        )
    )


def label_requests(star: Star, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Add a `traffic` column labelling each request as monitor, crawler or human."""
    spark = star.requests.sparkSession
    requests = star.requests
    scratch = Scratch(spark)
    monitored, crawls = run_concurrently(
        spark,
        lambda: scratch.save(find_monitored_endpoints(requests, thresholds)),
        lambda: scratch.save(find_crawls(requests, thresholds)),
    )
    # A struct join key is null-safe, so requests without a country can also match a crawl.
    crawl_key = struct("resource_id", "request_date", "country_id").alias("visit")
    monitored = monitored.selectExpr("endpoint_id", "'monitor' AS by_endpoint")
    crawls = crawls.select(crawl_key, lit("crawler").alias("by_visit"))
    labelled = lookup(requests.select("*", crawl_key), monitored, "endpoint_id", "left")
    return lookup(labelled, crawls, "visit", "left").selectExpr(
        *requests.columns, "coalesce(by_endpoint, by_visit, 'human') AS traffic"
    )


def exclude_automated_traffic(
    star: Star, thresholds: Thresholds = Thresholds()
) -> Star:
    """Return the star schema filtered to human requests, for use in any request report."""
    human_requests = (
        label_requests(star, thresholds).filter("traffic = 'human'").drop("traffic")
    )
    return star.replace(requests=human_requests)


def automated_traffic_by_day(
    star: Star, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Count requests by type per resource and day, with the top monitored path and crawler country."""

    def top_value_sql(traffic_type: str, column: str) -> str:
        sort_key = f"if(traffic = '{traffic_type}', struct(-count, {column}), NULL)"
        return f"min_by({column}, {sort_key}) AS {column}"

    daily_stats = (
        label_requests(star, thresholds)
        .groupBy(
            "resource_id",
            "request_date",
            "traffic",
            expr("if(traffic = 'monitor', endpoint_id, NULL) AS endpoint_id"),
            expr("if(traffic = 'crawler', country_id, NULL) AS country_id"),
        )
        .count()
        .groupBy("resource_id", "request_date")
        .agg(
            F.sum("count").alias("requests"),
            *(
                expr(
                    f"sum(if(traffic = '{traffic_type}', count, 0)) AS {traffic_type}_requests"
                )
                for traffic_type in ("human", "monitor", "crawler")
            ),
            expr(top_value_sql("monitor", "endpoint_id")),
            expr(top_value_sql("crawler", "country_id")),
        )
    )
    enriched = star.with_country_name(star.with_resource_name(daily_stats))
    return (
        enriched.join(star.paths, "endpoint_id", "left")
        .drop("endpoint_id")
        .withColumnsRenamed(
            {"country_name": "crawler_country", "endpoint_path": "monitored_path"}
        )
    )
