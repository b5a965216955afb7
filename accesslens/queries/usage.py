"""Usage and traffic reports on the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from accesslens.queries import TODAY
from accesslens.reports import parameters, paths, traffic, usage
from accesslens.sources.snapshot import Snapshot


def resource_top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested paths per resource, with the resource's totals."""
    return usage.resource_top_endpoints(Snapshot(spark, data_dir))


def resource_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per resource for serving, with its totals and its top ten paths as JSON."""
    stats = usage.resource_stats(Snapshot(spark, data_dir))
    return stats.withColumn("top_endpoints", to_json("top_endpoints"))


def trending_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten paths per resource with the largest week-over-week increase in requests."""
    return usage.trending_endpoints(Snapshot(spark, data_dir), TODAY)


def monthly_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request counts, reach, growth and year-to-date totals per resource and month."""
    return usage.monthly_usage_report(Snapshot(spark, data_dir))


def country_share_by_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's share and cumulative share of requests per resource."""
    return usage.country_share_by_resource(Snapshot(spark, data_dir))


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and endpoints over a cube of resource, month and country."""
    return usage.usage_cube(Snapshot(spark, data_dir))


def endpoint_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned endpoints per resource and month."""
    return usage.endpoint_turnover(Snapshot(spark, data_dir))


def parameter_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and the ten most common values of each parameter name."""
    return parameters.parameter_top_values(Snapshot(spark, data_dir))


def parameter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per parameter name for serving, with frequency and top ten values as JSON."""
    stats = parameters.parameter_stats(Snapshot(spark, data_dir))
    return stats.withColumn(
        "top_values", to_json("top_values", {"ignoreNullFields": "false"})
    )


def frequent_parameter_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of parameter names that frequently co-occur in each resource's requests."""
    return parameters.frequent_parameter_sets(Snapshot(spark, data_dir))


def path_depth_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up request counts over the first three levels of the URL path."""
    return paths.path_depth_rollup(Snapshot(spark, data_dir))


def endpoint_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group requested paths into route templates."""
    return paths.endpoint_templates(Snapshot(spark, data_dir))


def heavy_path_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter path prefixes, at any depth, in each resource's traffic."""
    return paths.heavy_path_prefixes(Snapshot(spark, data_dir))


def peak_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-second window with the most requests per resource and day."""
    return traffic.peak_request_rates(Snapshot(spark, data_dir))


def weekly_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each resource's usage by weekday and hour."""
    return traffic.weekly_hour_profile(Snapshot(spark, data_dir))


def traffic_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily traffic spikes per resource, with the top contributing country."""
    return traffic.traffic_spike_days(Snapshot(spark, data_dir))


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no stored requests, which indicate a missed fetch or load."""
    return traffic.load_gaps(Snapshot(spark, data_dir))
