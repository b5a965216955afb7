"""Normalize the web and FTP logs to a common typed schema."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    lower,
    month,
    struct,
    when,
    year,
)

from accesslens.functions import times, urls

WEB = "web"
FTP = "ftp"


def to_log_schema(hits: DataFrame, log_kind: str) -> DataFrame:
    """Project web or FTP hits onto the common log schema, with nulls for missing columns."""
    source_exprs = (
        name if name in hits.columns else f"string(NULL) AS {name}"
        for name in ("dest_host", "url_path", "file_name")
    )
    return hits.withColumn("log_kind", lit(log_kind)).selectExpr(
        "log_kind", "hit_id", "ts_text", *source_exprs, "geo.country_name", "indexed_at"
    )


def union_sources(web: DataFrame, ftp: DataFrame) -> DataFrame:
    """Union the web and FTP logs without deduplicating."""
    return to_log_schema(web, WEB).union(to_log_schema(ftp, FTP))


def with_request_time(logs: DataFrame) -> DataFrame:
    """Add `request_timestamp` and the local `request_date`; both are null if parsing fails."""
    if "request_timestamp" in logs.columns:
        return logs
    ts_text = col("ts_text")
    parsed = logs.withColumn("_instant", times.instant(ts_text))
    time_fields = struct(
        col("_instant").alias("request_timestamp"),
        when(col("_instant").isNotNull(), times.parse_local_date(ts_text)).alias(
            "request_date"
        ),
    )
    # A generator blocks predicate pushdown, so later filters on these columns don't reparse the text.
    return parsed.select(*logs.columns, inline(array(time_fields)))


def with_valid_request_time(logs: DataFrame) -> DataFrame:
    """Apply `with_request_time` and drop hits whose timestamp cannot be parsed."""
    return with_request_time(logs).filter("request_timestamp IS NOT NULL")


def with_url_parts(logs: DataFrame, ftp_fallback: bool = True) -> DataFrame:
    """Add `url` (web path, else FTP file name if `ftp_fallback`, else '') and `endpoint_path`."""
    url_cols = ["url_path", "file_name"] if ftp_fallback else ["url_path"]
    with_url = logs.withColumn("url", coalesce(*url_cols, lit("")))
    return with_url.withColumn("endpoint_path", urls.url_path("url"))


def with_country(logs: DataFrame) -> DataFrame:
    """Replace an empty `country_name` with null."""
    return logs.withColumn("country_name", expr("nullif(country_name, '')"))


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the `year` and `month` of `request_date`."""
    return df.withColumns(
        {"year": year("request_date"), "month": month("request_date")}
    )


def parse_hits(logs: DataFrame, ftp_fallback: bool = True) -> DataFrame:
    """Derive the request's time, URL and country columns without dropping any hits."""
    return with_country(with_url_parts(with_request_time(logs), ftp_fallback))


def normalize(logs: DataFrame) -> DataFrame:
    """Return one typed row per hit, with URL components and calendar columns."""
    return with_calendar(parse_hits(logs)).select(
        "log_kind",
        "hit_id",
        lower("dest_host").alias("dest_host"),
        "endpoint_path",
        urls.query_string("url").alias("query_string"),
        "country_name",
        "request_timestamp",
        "request_date",
        times.truncate_to_millis("request_timestamp").alias("timestamp_ms"),
        "year",
        "month",
        expr("replace(string(request_date), '-', '/') AS day_label"),
    )


def explode_hit_parameters(web: DataFrame) -> DataFrame:
    """Return one row per web hit and decoded query parameter."""
    parameters = explode(urls.query_parameters("url_path")).alias(
        "param_name", "param_value"
    )
    return web.filter(col("url_path").contains("?")).select("hit_id", parameters)


def filter_days(logs: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Filter hits to an inclusive range of UTC days and add their time columns.

    The logged local date is within one day of the UTC date. That bound on the raw text is pushed
    down to the scan, so most other hits are neither read nor parsed.
    """
    one_day = timedelta(days=1)
    ts_text = col("ts_text")
    timestamp = col("request_timestamp")
    prefilter = (ts_text >= (first_day - one_day).isoformat()) & (
        ts_text < (last_day + 2 * one_day).isoformat()
    )
    start = times.utc_midnight(first_day)
    end = times.utc_midnight(last_day, 1)
    return with_request_time(logs.filter(prefilter)).filter(
        (timestamp >= start) & (timestamp < end)
    )


def day_window(today: date, days_back: int = 1) -> tuple[date, date]:
    """Return the first and last of the `days_back` full days before `today`."""
    if days_back < 0:
        raise ValueError(f"days_back must not be negative, got {days_back}")
    return today - timedelta(days=days_back), today - timedelta(days=1)


def filter_day_window(logs: DataFrame, today: date, days_back: int = 1) -> DataFrame:
    """Filter hits to the `days_back` full UTC days before `today`."""
    return filter_days(logs, *day_window(today, days_back))
