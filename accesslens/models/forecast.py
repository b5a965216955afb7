"""Forecast daily requests per resource as a linear trend times a weekday seasonality factor.

Every estimate is a median (Tukey's resistant line), so the fit is robust to crawler spikes,
holidays and days that were never loaded. Window partitions hold one row per day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    median,
    struct,
    try_divide,
    weekday,
    when,
)

from accesslens.operators.search import filter_dates
from accesslens.operators.star import Star, daily_counts

_PASSES = 2


def daily_traffic_forecast(
    star: Star, train_start: date, train_end: date, horizon: int = 14
) -> DataFrame:
    """Forecast the `horizon` days after `train_end`, fitting on the training period only.

    Each row has the `forecast`, the `actual` count and a `baseline` (the daily training mean).
    """
    train_days = (train_end - train_start).days + 1
    if train_days < 1 or horizon < 1:
        raise ValueError(
            "a forecast needs at least one day to learn from and one to predict"
        )
    resource_window = Window.partitionBy("resource_id")
    weekday_window = Window.partitionBy("resource_id", weekday("request_date"))

    series = _daily_series(star, train_start, train_days, horizon).withColumn(
        "trend", lit(1.0)
    )
    for _ in range(_PASSES):
        factor = median(try_divide("seen", "trend")).over(weekday_window)
        series = series.withColumn("factor", coalesce(factor, lit(1.0)))
        series = _with_trend(
            series.withColumn("level", try_divide("seen", "factor")), train_days
        )

    forecast = series.select(
        "resource_id",
        "request_date",
        "actual",
        (F.sum("seen").over(resource_window) / train_days).alias("baseline"),
        (col("trend") * col("factor")).alias("forecast"),
    )
    return star.with_resource_name(forecast.filter(col("request_date") > train_end))


def _daily_series(star: Star, start: date, train_days: int, horizon: int) -> DataFrame:
    """Build a dense series of `actual` counts by zero-based `day`; `seen` is null after training."""
    requests = filter_dates(
        star, start, start + timedelta(days=train_days + horizon - 1)
    ).requests
    return (
        daily_counts(requests)
        .withColumn("day", datediff("request_date", lit(start)))
        .groupBy("resource_id")
        .agg(map_from_entries(collect_list(struct("day", "requests"))).alias("counts"))
        .filter(array_min(map_keys("counts")) < train_days)
        .selectExpr("*", f"explode(sequence(0, {train_days + horizon - 1:d})) AS day")
        .selectExpr("resource_id", "day", "coalesce(counts[day], 0) AS actual")
        .withColumn("request_date", date_add(lit(start), "day"))
        .withColumn("seen", when(col("day") < train_days, col("actual")))
    )


def _with_trend(series: DataFrame, train_days: int) -> DataFrame:
    """Fit `trend` through the median `level` of the training period's first and last thirds."""
    segment_days = max(1, train_days // 3)

    def median_level(condition: Column) -> Column:
        return median(when(condition, col("level"))).over(
            Window.partitionBy("resource_id")
        )

    day = col("day")
    early_median = median_level(day < segment_days)
    late_median = median_level(day >= train_days - segment_days)
    slope = coalesce(
        try_divide(late_median - early_median, lit(train_days - segment_days)), lit(0.0)
    )
    late_midpoint = train_days - (segment_days + 1) / 2
    return series.withColumn(
        "trend", greatest(late_median + slope * (day - late_midpoint), lit(0.0))
    )
