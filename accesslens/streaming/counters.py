"""Streaming counts and inactivity alerts that tolerate late and redelivered input.

Late data is never dropped, so there is no watermark to bound a state store. State that grows with
traffic is therefore stored in date-partitioned tables, and each batch reads only its own dates.
Hourly and daily aggregates are small enough to be partitioned by month.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lead,
    lit,
    timestamp_seconds,
    trunc,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from accesslens.functions.times import HOUR, to_partition_date, time_bucket
from accesslens.functions.urls import NAMING, OntologyNaming
from accesslens.operators.hits import with_valid_request_time
from accesslens.operators.joins import lookup
from accesslens.operators.layout import count_rows_by_day
from accesslens.operators.routing import route_logs
from accesslens.operators.search import filter_resource, path_contains_tokens
from accesslens.operators.star import Star, daily_request_stats
from accesslens.schemas import PARENT_KEY
from accesslens.sources.filesystem import Location
from accesslens.sources.scratch import Scratch
from accesslens.sources.summary import SummaryTable
from accesslens.sources.table import Table
from accesslens.streaming.runner import Run


def count_daily_requests(
    requests: DataFrame, get_star: Callable[[], Star], table: SummaryTable, runner: Run
) -> StreamingQuery:
    """Incrementally update the materialized daily view, applying each batch exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = daily_request_stats(get_star().replace(requests=batch_df))
        table.add(counts, "request_count", batch_id)

    return runner.start(requests, process_batch)


class HourlyHits:
    """Counts routed hits per resource, log kind and UTC hour, deduplicating redelivered hits."""

    _HIT_KEY = ["request_timestamp", "hit_id", "resource_name", "log_kind"]

    def __init__(self, folder: Location):
        self._counts = SummaryTable(
            folder / "counts",
            "resource_name string, log_kind string, hour_start timestamp, hits bigint, month date",
            "month",
        )
        self._seen = Table(
            folder / "seen",
            "request_timestamp timestamp, hit_id bigint, resource_name string, log_kind string, "
            "batch_id bigint, utc_day date",
            date_column="utc_day",
        )

    def counts(self) -> DataFrame:
        """Return the current hourly hit counts."""
        return self._counts.read().drop("month")

    def start(self, logs: DataFrame, rules: DataFrame, runner: Run) -> StreamingQuery:
        """Start a streaming query that counts web and FTP hits."""
        return runner.start(
            logs, lambda hits, batch_id: self._add(route_logs(hits, rules), batch_id)
        )

    def _add(self, routed_hits: DataFrame, batch_id: int) -> None:
        hits = with_valid_request_time(routed_hits).select(
            *self._HIT_KEY,
            to_partition_date("request_timestamp").alias("utc_day"),
            lit(batch_id).cast("long").alias("batch_id"),
        )
        with Scratch(self._seen.spark) as scratch:
            hits = scratch.save(hits)
            dates = count_rows_by_day(hits, "utc_day")
            self._seen.append_missing(hits.distinct(), self._HIT_KEY, dates)
        # Read back by batch ID so that hits written by a failed attempt are also counted.
        new_hits = self._seen.read(dates).filter(col("batch_id") == batch_id)
        hourly_counts = new_hits.groupBy(
            "resource_name",
            "log_kind",
            timestamp_seconds(time_bucket("request_timestamp", HOUR) * HOUR).alias(
                "hour_start"
            ),
            trunc("utc_day", "month").alias("month"),
        ).agg(count("*").alias("hits"))
        self._counts.add(hourly_counts, "hits", batch_id)


class OntologyUsage:
    """Counts daily requests that reference a given ontology.

    A request and its parameters may arrive in either order, with any delay between them. Both are
    recorded in a state table, and a request is counted in the batch that completes its match.
    """

    def __init__(
        self, folder: Location, ontology_id: str, naming: OntologyNaming = NAMING
    ):
        self.ontology_id = ontology_id
        self.naming = naming
        self._counts = SummaryTable(
            folder / "counts",
            "request_date date, matching_requests bigint, month date",
            "month",
        )
        self._evidence = Table(
            folder / "evidence",
            "request_id bigint, request_date date, arrived boolean, named boolean, batch_id bigint",
            date_column="request_date",
            sort_by=["request_id"],
        )

    def counts(self) -> DataFrame:
        """Return the current daily counts of matching requests."""
        return self._counts.read().drop("month")

    def start(
        self,
        requests: DataFrame,
        request_params: DataFrame,
        get_star: Callable[[], Star],
        runner: Run,
    ) -> StreamingQuery:
        """Start a streaming query over the request and request parameter streams."""
        matching_params = request_params.filter(
            (col("param_name") == self.naming.parameter)
            & (col("param_value") == self.ontology_id)
        )
        events = requests.withColumn("arrived", lit(True)).unionByName(
            matching_params.selectExpr(*PARENT_KEY, "false AS arrived"),
            allowMissingColumns=True,
        )
        return runner.start(
            events, lambda df, batch_id: self._add(df, batch_id, get_star())
        )

    def _add(self, batch_df: DataFrame, batch_id: int, star: Star) -> None:
        requests = filter_resource(
            star.replace(requests=batch_df), self.naming.resource
        ).requests
        paths = star.endpoints.filter(
            path_contains_tokens(self.ontology_id, self.naming.separator)
        )
        endpoint_flags = paths.selectExpr("endpoint_id", "true AS named")
        updates = lookup(requests, endpoint_flags, "endpoint_id", "left").unionByName(
            batch_df.filter("NOT arrived").withColumn("named", lit(True))
        )
        dates = count_rows_by_day(batch_df)
        self._evidence.append(
            updates.withColumn("batch_id", lit(batch_id).cast("long")), dates
        )
        state_df = self._evidence.read(dates)
        is_prior_batch = expr(f"nvl(batch_id, -1) < {batch_id:d}")
        batch_keys = state_df.filter(col("batch_id") == batch_id).select(*PARENT_KEY)
        with Scratch(state_df.sparkSession) as scratch:
            # Materialize the keys so Spark knows their size and a small batch avoids a state shuffle.
            new_match_counts = (
                lookup(state_df, scratch.save(batch_keys), PARENT_KEY, "left_semi")
                .groupBy(*PARENT_KEY)
                .agg(
                    (_is_complete(lit(True)) & ~_is_complete(is_prior_batch)).alias(
                        "is_new"
                    )
                )
                .filter("is_new")
                .groupBy("request_date", trunc("request_date", "month").alias("month"))
                .agg(count("*").alias("matching_requests"))
            )
            self._counts.add(new_match_counts, "matching_requests", batch_id)


def _is_complete(condition: Column) -> Column:
    """Check that rows matching `condition` include both the request and an ontology reference."""
    has_request, has_reference = (
        count_if(condition & col(flag)) > 0 for flag in ("arrived", "named")
    )
    return has_request & has_reference


class InactivityGaps:
    """Detects gaps in which a resource received no requests for more than `seconds`.

    No such gap fits inside a time bucket of that length, so the streaming state holds only the first
    and last request time per resource and bucket. It grows with elapsed time, not traffic volume.
    Each batch overwrites only the month partitions whose gaps changed.
    """

    def __init__(self, folder: Location, seconds: int = HOUR):
        self.seconds = seconds
        self._current = SummaryTable(
            folder,
            "resource_name string, last_seen timestamp, next_seen timestamp, "
            "silent_seconds double, month date",
            "month",
        )

    def current(self) -> DataFrame:
        """Return the inactivity gaps based on the requests received so far."""
        return self._current.read().drop("month")

    def start(
        self, requests: DataFrame, get_star: Callable[[], Star], runner: Run
    ) -> StreamingQuery:
        """Start a streaming query over requests. A late request may shorten, split or remove a gap."""
        bucket = time_bucket("request_timestamp", self.seconds).alias("slot")
        buckets = requests.groupBy("resource_id", bucket).agg(
            F.min("request_timestamp").alias("first"),
            F.max("request_timestamp").alias("last"),
        )
        return runner.start(
            buckets, lambda df, _: self._publish(df, get_star()), "complete"
        )

    def _publish(self, buckets: DataFrame, star: Star) -> None:
        next_seen = lead("first").over(
            Window.partitionBy("resource_id").orderBy("slot")
        )
        intervals = buckets.select(
            "resource_id",
            col("last").alias("last_seen"),
            next_seen.alias("next_seen"),
            ((unix_micros(next_seen) - unix_micros("last")) / 1e6).alias(
                "silent_seconds"
            ),
            trunc(to_partition_date("last"), "month").alias("month"),
        )
        gaps = star.with_resource_name(
            intervals.filter(col("silent_seconds") > self.seconds)
        )
        stored_gaps = self._current.read()
        with Scratch(stored_gaps.sparkSession) as scratch:
            latest_gaps = scratch.save(gaps.select(*stored_gaps.columns))
            changes = latest_gaps.exceptAll(stored_gaps).union(
                stored_gaps.exceptAll(latest_gaps)
            )
            if months := count_rows_by_day(changes, "month"):
                is_changed = col("month").cast("string").isin(*map(str, months))
                self._current.replace(latest_gaps.filter(is_changed), months)
