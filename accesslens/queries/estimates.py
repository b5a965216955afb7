"""Queries that fit models to the store's data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from accesslens.models import audiences, automation, forecast, gaps, ownership
from accesslens.operators.hits import WEB, to_log_schema
from accesslens.sources.snapshot import Snapshot


def gap_day_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of lost requests for each day on which a resource has no data."""
    return gaps.gap_day_estimates(Snapshot(spark, data_dir))


def daily_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the second half of February 2025 from the preceding months, alongside actuals."""
    snapshot = Snapshot(spark, data_dir)
    return forecast.daily_traffic_forecast(
        snapshot, date(2024, 11, 1), date(2025, 2, 14)
    )


def country_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into four clusters by resource usage."""
    return audiences.country_usage_clusters(Snapshot(spark, data_dir))


def suggest_resource_for_unrouted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the resource for each web path that matches no routing rule."""
    snapshot = Snapshot(spark, data_dir)
    return ownership.suggest_resources(
        to_log_schema(snapshot.table("web_hits"), WEB), snapshot.rules(), snapshot
    )


def detect_automated_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each resource's daily requests into human, monitor and crawler traffic."""
    return automation.automated_traffic_by_day(Snapshot(spark, data_dir))
