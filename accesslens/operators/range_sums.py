"""Compute sums over any date range from two lookups in a series' running totals (prefix sums)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

# Binary search step sizes, enough to cover every day from year 1 to 9999.
_STRIDES = ", ".join(str(1 << bit) for bit in reversed(range(22)))


def running_totals(
    df: DataFrame, series_column: str, date_column: str, amount_sql: str
) -> DataFrame:
    """Return one row per series with `running`, a sorted array of `day` and cumulative `total`.

    Rows are pre-aggregated by day, so a series sends at most one row per day to its task.
    """
    running_total_sql = f"sum(amount) OVER (PARTITION BY {series_column} ORDER BY day)"
    return (
        df.groupBy(series_column, col(date_column).alias("day"))
        .agg(expr(f"sum({amount_sql}) AS amount"))
        .selectExpr(
            series_column,
            f"named_struct('day', day, 'total', {running_total_sql}) AS step",
        )
        .groupBy(series_column)
        .agg(expr("sort_array(collect_list(step)) AS running"))
    )


def sum_between(start_column: str, end_column: str) -> Column:
    """Return the sum of a row's `running` series between two date columns, inclusive.

    A null date leaves that side unbounded. A reversed range or a null series returns 0.
    """
    end_total_sql = _last_total_sql(f"<= nvl({end_column}, DATE'+999999-12-31')")
    return expr(
        f"greatest({end_total_sql} - {_last_total_sql(f'< {start_column}')}, 0)"
    )


def _last_total_sql(predicate: str) -> str:
    """Build SQL for the running total on the last day that satisfies `predicate`, or 0 if none."""
    return f"""
        aggregate(
            array({_STRIDES}),
            0,
            (days, stride) -> if(get(running, days + stride - 1).day {predicate}, days + stride, days),
            days -> coalesce(get(running, days - 1).total, 0))
    """
