"""Repartition rows for date-partitioned writes, limiting both files per date and task skew."""

import json
import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    from_json,
    get,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from accesslens.operators.tuning import has_small_input

# Row count per day. The keys are also used for partition pruning.
DailyRowCounts = Mapping[date, int]

ROWS_PER_TASK = 4_000_000
# Opening a file takes about as long as writing this many rows.
_FILE_COST = 5_000


def count_rows_by_day(
    df: DataFrame, date_column: Column | str = "request_date"
) -> DailyRowCounts:
    """Collect the row count for each day in `df`. The number of days bounds the result size."""
    return dict(df.groupBy(date_column).count().collect())


def repartition_by_date(
    df: DataFrame, date_column: str, row_counts: DailyRowCounts | None = None
) -> DataFrame:
    """Repartition `df` by date, splitting large dates across partitions.

    Given approximate `row_counts`, dates are mapped to consecutive offset ranges, and the total
    range is divided into equal partitions. Otherwise adaptive query execution splits and
    coalesces partitions by shuffle size.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if not row_counts:
        if has_small_input(df):
            return df.repartition(parallelism, date_column)
        return df.hint("rebalance", date_column)

    days = sorted(row_counts)
    spans = []
    total_cost = 0
    for day in days:
        spans.append({"start": total_cost, "length": row_counts[day]})
        total_cost += row_counts[day] + _FILE_COST
    num_partitions = max(
        math.ceil(total_cost / ROWS_PER_TASK),
        min(parallelism, total_cost // (4 * _FILE_COST)),
    )

    days_array = from_json(lit(json.dumps(list(map(str, days)))), "array<date>")
    spans_array = from_json(
        lit(json.dumps(spans)), "array<struct<start: long, length: long>>"
    )
    span = get(
        spans_array, array_position(days_array, col(date_column)).cast("int") - 1
    )
    offset = span["start"] + pmod(xxhash64(*df.columns), span["length"])
    partition_id = coalesce(
        (offset * (num_partitions / total_cost)).cast("int"),
        F.abs(unix_date(date_column)),
    )
    return df.repartitionById(num_partitions, partition_id)
