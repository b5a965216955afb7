"""Date and timestamp expressions for log data, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    substring,
    timestamp_millis,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Spark's cast also accepts partial values like "2025" or "07:45:10", so validate the format first.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)?)?\z"


def instant(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, or return null if invalid. The default zone is UTC."""
    has_zone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    text_with_zone = (
        when(octet_length(text) == 10, concat(text, lit("T00:00:00Z")))
        .when(has_zone, text)
        .otherwise(concat(text, lit("Z")))
    )
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp")
    )


def parse_local_date(text: Column) -> Column:
    """Return the local date of a valid timestamp string, which may differ from its UTC date."""
    return substring(text, 1, 10).try_cast("date")


def truncate_to_millis(timestamp: Column | str) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return timestamp_millis(unix_millis(timestamp))


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_bucket(timestamp, HOUR), lit(24)).cast("int")


def to_partition_date(timestamp: Column | str) -> Column:
    """Return the UTC date for partitioning.

    The result is clamped to years 1 to 9999, since a zone offset can push it out of that range.
    """
    return greatest(
        least(utc_day(timestamp), _date_literal(date.max)), _date_literal(date.min)
    )


def utc_midnight(day: date, offset_days: int = 0) -> Column:
    """Return the timestamp at the start of `day` in UTC, shifted by `offset_days`."""
    return timestamp_seconds(lit(((day - date(1970, 1, 1)).days + offset_days) * DAY))


def _date_literal(day: date) -> Column:
    return expr(f"DATE'{day.isoformat()}'")


def on_dates(column: str, dates: Iterable[date]) -> Column:
    """Build a predicate that matches any of `dates` and allows partition pruning."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(dates))
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)


def in_date_ranges(
    column: str, ranges: Iterable[tuple[date | None, date | None]]
) -> Column:
    """Build a predicate that matches any of the inclusive date `ranges`. None means unbounded."""
    merged: list[list[date]] = []
    for start, end in sorted(
        (start or date.min, end or date.max) for start, end in ranges
    ):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        elif start <= end:
            merged.append([start, end])
    predicates = [
        f"`{column}` BETWEEN DATE'{start}' AND DATE'{end}'" for start, end in merged
    ]
    return expr(" OR ".join(predicates) or "false")
