"""Reports computed directly from the raw web and FTP logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    percentile_approx,
    regexp_extract,
    trunc,
    unix_micros,
)

from accesslens.functions import urls
from accesslens.functions.times import utc_day
from accesslens.operators.hits import (
    parse_hits,
    with_valid_request_time,
    with_url_parts,
)
from accesslens.operators.ordering import top_per_group
from accesslens.operators.routing import route_logs, unrouted_logs


def ftp_download_ranking(
    ftp_logs: DataFrame, rules: DataFrame, k: int = 20
) -> DataFrame:
    """Return the `k` most downloaded files per resource and month, counting duplicates once."""
    group_keys = ["resource_name", "month_start"]
    download_counts = (
        parse_hits(route_logs(ftp_logs, rules))
        .filter("request_timestamp IS NOT NULL")
        .withColumn("month_start", trunc("request_date", "month"))
        .groupBy(*group_keys, "endpoint_path")
        .agg(
            count_distinct("request_date", "request_timestamp").alias("downloads"),
            count_distinct("country_name").alias("countries"),
        )
    )
    top = top_per_group(
        download_counts, group_keys, [desc("downloads"), asc("endpoint_path")], k
    )
    return top.select(*group_keys, "place", "endpoint_path", "downloads", "countries")


def unrouted_traffic(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarize hits that match no routing rule, by host and first path segment."""
    first_segment = regexp_extract("endpoint_path", "[^/]+", 0).alias("first_segment")
    return (
        with_url_parts(unrouted_logs(logs, rules))
        .groupBy(
            "log_kind",
            expr("coalesce(lower(dest_host), '') AS dest_host"),
            "endpoint_path",
        )
        .count()
        .groupBy("log_kind", "dest_host", first_segment)
        .agg(
            F.sum("count").alias("hits"),
            count("*").alias("paths"),
            expr("min(struct(-count, endpoint_path)).endpoint_path AS top_path"),
        )
    )


def heavy_hitter_urls(web_logs: DataFrame, one_in: int = 200) -> DataFrame:
    """Return paths that account for at least `1 / one_in` of the web hits with a URL.

    A fixed-size frequent-items summary finds candidates with no false negatives, and a second
    scan counts them. This gives exact counts without shuffling the long tail of paths.
    """
    paths = web_logs.filter("url_path IS NOT NULL").select(
        urls.url_path("url_path").alias("path")
    )
    summary = paths.stat.freqItems(["path"], 1 / (2 * one_in))
    # Safe to broadcast: the summary holds at most 2 * one_in paths regardless of log size.
    candidates = summary.select(explode("path_freqItems").alias("endpoint_path"))
    return (
        paths.join(broadcast(candidates), expr("path = endpoint_path"), "left")
        .groupBy("endpoint_path")
        .agg(count("*").alias("hits"))
        .selectExpr("*", "sum(hits) OVER () AS total_hits")
        .filter(f"endpoint_path IS NOT NULL AND hits * {one_in:d} >= total_hits")
    )


def index_lag_quantiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate quantiles of indexing lag, in seconds, per log kind and month.

    Each quantile has a relative rank error of at most `1 / accuracy`.
    """
    request_day = utc_day("request_timestamp")
    lag_seconds = (unix_micros("indexed_at") - unix_micros("request_timestamp")) / 1e6
    return (
        with_valid_request_time(logs)
        .groupBy("log_kind", trunc(request_day, "month").alias("month_start"))
        .agg(
            count("*").alias("hits"),
            count_if(utc_day("indexed_at") > request_day).alias("next_day_hits"),
            percentile_approx(lag_seconds, [0.5, 0.9, 0.99], accuracy).alias("lags"),
        )
        .selectExpr(
            "* EXCEPT (lags)", "lags[0] AS p50", "lags[1] AS p90", "lags[2] AS p99"
        )
    )
