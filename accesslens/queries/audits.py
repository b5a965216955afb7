"""Reconciliation queries across the logs, the staging folder, the store and the wide table."""

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators.entries import sound
from accesslens.queries import RULES
from accesslens.reports import audits
from accesslens.sources.snapshot import Snapshot


def reconcile_index_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged and stored requests per resource and day to find data to refetch."""
    snapshot = Snapshot(spark, data_dir)
    return audits.reconcile_index_with_store(snapshot.routed(), snapshot)


def reconcile_store_with_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the store and the wide table per resource and day to find data to resync."""
    snapshot = Snapshot(spark, data_dir)
    return audits.reconcile_store_with_wide(snapshot, snapshot.table("wide_requests"))


def wide_double_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accesses duplicated in the wide table with different endpoint or parameter formatting."""
    return audits.wide_double_counts(Snapshot(spark, data_dir).table("wide_requests"))


def natural_key_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct staged accesses lost when the load deduplicates on the natural key."""
    return audits.natural_key_losses(sound(Snapshot(spark, data_dir).entries(RULES)))
