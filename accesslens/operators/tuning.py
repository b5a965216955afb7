"""Size checks and execution hints. These affect performance only, never query results."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

SMALL_INPUT_BYTES = 32 << 20
SMALL_INPUT_SETTING = "spark.accesslens.smallInputBytes"
BLOOM_SCAN_SETTING = (
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` in bytes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of `df` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def should_use_bloom_filter(df: DataFrame) -> bool:
    """Return whether runtime Bloom filters are enabled and `df` meets the scan size threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    threshold = df.sparkSession.conf.get(BLOOM_SCAN_SETTING)
    threshold = (
        df.sparkSession._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            threshold
        )
    )
    return conf.runtimeFilterBloomFilterEnabled() and estimated_bytes(df) >= threshold


def is_bucketed_by(df: DataFrame, column: str) -> bool:
    """Return whether `df` can be read already hash-partitioned by `column`."""
    partitioning = df._jdf.queryExecution().sparkPlan().outputPartitioning().toString()
    return re.match(rf"hashpartitioning\({column}#\w+, \d+\)", partitioning) is not None


def has_small_input(df: DataFrame) -> bool:
    """Return whether the total input of `df` is small enough to get only one or two tasks."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(sizes) <= int(
        df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work. No-op for large inputs."""
    if not has_small_input(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small input to one partition so that grouping it needs no shuffle."""
    return df.coalesce(1) if has_small_input(df) and fits_broadcast(df) else df


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that filters do not recompute it.

    Catalyst inlines a projection's expressions into every filter pushed through it, but
    does not push these filters through a generator.
    """
    return df.select("*", explode(array(value)).alias(name))
