"""Traffic reports over time. Window functions run on pre-aggregated counts, never raw requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    expr,
    lead,
    lit,
    map_from_entries,
    median,
    struct,
    unix_micros,
    weekday,
)

from accesslens.functions.times import MINUTE, utc_day, utc_hour_of_day
from accesslens.operators.star import Star, daily_counts

_MICROS_PER_SECOND = 1_000_000


def load_gaps(star: Star) -> DataFrame:
    """Return date ranges with no requests that fall between two active days of a resource."""
    date_window = Window.partitionBy("resource_id").orderBy("request_date")
    next_active_date = lead("request_date").over(date_window)
    gaps = daily_counts(star.requests).select(
        "resource_id",
        date_add("request_date", 1).alias("gap_start"),
        date_sub(next_active_date, 1).alias("gap_end"),
        (datediff(next_active_date, "request_date") - 1).alias("gap_days"),
        col("requests").alias("requests_before"),
        lead("requests").over(date_window).alias("requests_after"),
    )
    return star.with_resource_name(gaps.filter("gap_days > 0"))


def weekly_hour_profile(star: Star) -> DataFrame:
    """Count requests per resource for all 168 UTC hours of the week. `week_day` 1 is Monday."""
    timestamp = col("request_timestamp")
    hour_of_week = weekday(utc_day(timestamp)) * 24 + utc_hour_of_day(timestamp)
    return star.with_resource_name(
        star.requests.groupBy("resource_id", hour_of_week.alias("hour"))
        .count()
        .groupBy("resource_id")
        .agg(
            map_from_entries(collect_list(struct("hour", "count"))).alias("counts"),
            F.sum("count").alias("total"),
        )
        .selectExpr("*", "explode(sequence(0, 7 * 24 - 1)) AS hour")
        .selectExpr(
            "resource_id",
            "int(hour div 24 + 1) AS week_day",
            "pmod(hour, 24) AS hour_of_day",
            "coalesce(counts[hour], 0) AS requests",
            "coalesce(counts[hour], 0) / total AS share",
        )
    )


def traffic_spike_days(star: Star, factor: float = 3) -> DataFrame:
    """Return days above `factor` times a resource's median daily requests, with the top country."""
    counts = star.requests.groupBy("resource_id", "request_date", "country_id").count()
    daily_stats = (
        star.with_country_name(counts)
        .groupBy("resource_id", "request_date")
        .agg(
            F.sum("count").alias("requests"),
            expr(
                "min(struct(-count, country_name IS NULL, country_name, count)) AS top"
            ),
        )
        .select(
            "resource_id",
            "request_date",
            "requests",
            median("requests")
            .over(Window.partitionBy("resource_id"))
            .alias("usual_requests"),
            col("top.country_name").alias("top_country"),
            col("top.count").alias("top_country_requests"),
        )
    )
    return star.with_resource_name(
        daily_stats.filter(col("requests") > factor * col("usual_requests"))
    )


def peak_request_rates(star: Star, seconds: int = MINUTE) -> DataFrame:
    """Return the peak request count in a sliding window of `seconds`, per resource and UTC day.

    Each window starts at a request. Its count equals that of the window aligned to the start of
    that second, plus the delta from sliding it to the exact timestamp. The maximum delta is
    computed within each second and the aligned counts come from per-second totals, so no window
    partition holds more than two seconds of raw timestamps, however dense a burst is.
    """
    timestamp_counts = (
        star.requests.groupBy(
            "resource_id", unix_micros("request_timestamp").alias("tick")
        )
        .count()
        .transform(
            _with_sliding_window_delta,
            slot_ticks=_MICROS_PER_SECOND,
            span_ticks=seconds * _MICROS_PER_SECOND,
        )
    )
    window_counts = (
        timestamp_counts.groupBy("resource_id", "slot")
        .agg(
            F.sum("count").alias("count"),
            expr("max(struct(gain, -tick, tick)) AS best"),
        )
        .selectExpr(
            "resource_id", "count", "best", f"slot div {_MICROS_PER_SECOND} AS tick"
        )
        .transform(_with_sliding_window_delta, slot_ticks=seconds, span_ticks=seconds)
        .selectExpr(
            "*",
            "in_slot + gain + best.gain AS load",
            "timestamp_micros(best.tick) start",
        )
    )
    return star.with_resource_name(
        window_counts.groupBy("resource_id", utc_day("start").alias("utc_day")).agg(
            F.sum("count").alias("requests"),
            F.max("load").alias("peak_requests"),
            expr("max_by(start, struct(load, -tick)) AS peak_start"),
        )
    )


def _with_sliding_window_delta(
    counts: DataFrame, slot_ticks: int, span_ticks: int
) -> DataFrame:
    """Add each tick's `slot`, the slot total (`in_slot`) and the sliding window delta (`gain`).

    Sliding a window from the slot start to the tick drops requests at its start and adds those
    one window length later. Each count is therefore duplicated, with the opposite sign, one
    window length earlier.
    """
    slot_window = Window.partitionBy("resource_id", "slot")
    preceding_window = slot_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    delta = coalesce(
        F.sum(expr("if(is_own, -count, count)")).over(preceding_window), lit(0)
    )
    return (
        counts.selectExpr("*", f"pmod(tick, {slot_ticks:d}) AS offset")
        .selectExpr("*", "explode(array(true, false)) AS is_own")
        .selectExpr("*", f"tick - offset - if(is_own, 0, {span_ticks:d}) AS slot")
        .withColumns(
            {
                "gain": delta,
                "in_slot": F.sum(expr("if(is_own, count, 0)")).over(slot_window),
            }
        )
        .filter("is_own")
    )
