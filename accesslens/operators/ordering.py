"""Compute ranks, positions and running totals without sorting a whole group in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    unix_seconds,
)

from accesslens.functions.times import DAY
from accesslens.operators.hits import with_valid_request_time
from accesslens.operators.joins import lookup
from accesslens.operators.routing import route_logs
from accesslens.sources.scratch import Scratch, leaves_only_result

PAGE_SIZE = 5_000
CHUNK_SIZE = 100_000


def top_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so large groups cost nothing extra.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("place", rank).filter(col("place") <= k)


def with_position(
    df: DataFrame, group_cols: list[str], order_cols: list[Column]
) -> DataFrame:
    """Add each row's 0-based `position` within its group, and the `group_size`.

    Rows are range-partitioned into roughly equal partitions regardless of group size; even tied
    rows are split. Each task numbers its own partition, and only the per-partition row counts
    are summed in a single task.
    """
    scratch = Scratch(df.sparkSession)
    numbered = scratch.save(
        df.withColumn("_input", spark_partition_id())
        .repartitionByRange(*group_cols, *order_cols, "_input")
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_n": monotonically_increasing_id()}
        )
        .drop("_input")
    )
    # A struct join key is null-safe, so it also matches where a group column is null.
    join_key = struct(*group_cols, "_range").alias("_part")
    group_window = Window.partitionBy(*group_cols)
    offsets = scratch.save(
        numbered.groupBy(*group_cols, "_range")
        .agg(count("*").alias("rows"), F.max("_n").alias("last"))
        .select(
            join_key,
            (
                F.sum("rows").over(group_window.orderBy("_range")) - 1 - col("last")
            ).alias("_shift"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    with_offsets = lookup(numbered.select("*", join_key), offsets, "_part")
    return with_offsets.selectExpr(*df.columns, "_n + _shift AS position", "group_size")


@leaves_only_result
def page_cursors(
    logs: DataFrame, rules: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each rule's hits, newest first, and return the last hit of each page as its cursor.

    Hits are projected to three columns and materialized first, because range partitioning reads
    its input twice.
    """
    scratch = Scratch(logs.sparkSession)
    rules = scratch.save(rules.withColumn("rule_no", monotonically_increasing_id()))
    routed = with_valid_request_time(route_logs(logs, rules))
    hits = scratch.save(routed.select("rule_no", "request_timestamp", "hit_id"))
    return (
        with_position(hits, ["rule_no"], [desc("request_timestamp"), desc("hit_id")])
        .withColumn("hits", expr(f"pmod(position, {page_size:d}) + 1"))
        .filter(f"hits = {page_size:d} OR position = group_size - 1")
        .join(rules, "rule_no")
        .selectExpr(
            "resource_name",
            "rule_host AS dest_host",
            "pattern",
            f"position div {page_size:d} + 1 AS page_no",
            "hits",
            "request_timestamp AS cursor_time",
            "hit_id AS cursor_hit_id",
        )
    )


def plan_chunks(requests: DataFrame, chunk_sizes: list[int]) -> DataFrame:
    """Split requests into time-ordered chunks of each size; equal timestamps share a chunk.

    The running count is computed hierarchically (by day, second within the day, then timestamp
    within the second), so no window partition exceeds a million rows at any traffic volume.
    """
    if min(chunk_sizes) < 1:
        raise ValueError(f"chunk sizes must be positive, got {chunk_sizes}")
    second = unix_seconds("request_timestamp").alias("second")
    counts_by_second = (
        requests.groupBy(second).count().withColumn("day", floor(col("second") / DAY))
    )
    offsets_by_day = (
        counts_by_second.groupBy("day")
        .agg(F.sum("count").alias("n"))
        .selectExpr(
            "day",
            "sum(n) OVER (ORDER BY day) - n AS earlier",
            "sum(n) OVER () AS total",
        )
    )
    offsets_by_second = counts_by_second.join(offsets_by_day, "day").selectExpr(
        "second",
        "total",
        "earlier + sum(count) OVER (PARTITION BY day ORDER BY second) - count AS earlier",
    )
    running_count_sql = (
        "earlier + sum(count) OVER (PARTITION BY second ORDER BY request_timestamp)"
    )
    return (
        requests.groupBy(second, "request_timestamp")
        .count()
        .join(offsets_by_second, "second")
        .withColumn("through", expr(running_count_sql))
        .withColumn("chunk_size", explode(lit(sorted(set(chunk_sizes)))))
        .groupBy("chunk_size", expr("(through - count) div chunk_size + 1 AS chunk_no"))
        .agg(
            F.min("request_timestamp").alias("first_timestamp"),
            F.max("request_timestamp").alias("last_timestamp"),
            F.sum("count").alias("requests"),
            expr("max(through / total) AS progress"),
        )
    )
