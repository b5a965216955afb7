"""Backfill events missing from the wide table in bounded batches, oldest first.

Missing events are counted once into a per-second histogram stored alongside the table. Each run
uses the running total to select the seconds containing the next batch, joins only their requests,
and sorts only the boundary second where the limit is reached. If that second will fill further
batches, its order is persisted as a queue of request ids to avoid joining and sorting it again.
Rows appended between runs are detected by id, and only the affected seconds are recounted.
"""

import json
import logging
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, timestamp_seconds

from accesslens.functions.times import DAY, to_partition_date, time_bucket
from accesslens.operators.joins import lookup, prefilter_by_keys
from accesslens.operators.marks import Mark
from accesslens.operators.ordering import with_position
from accesslens.operators.star import Star
from accesslens.operators.wide import (
    EVENT_COLUMNS,
    dedup_wide,
    denormalize,
    distinct_events,
)
from accesslens.session import run_concurrently
from accesslens.sources.scratch import Scratch, releasing_scratch
from accesslens.sources.store import Store
from accesslens.sources.table import AppendResult
from accesslens.sources.wide_table import WideTable

log = logging.getLogger(__name__)

# One row per second: the missing event count, and the date and id ranges of their requests.
_HISTOGRAM_SCHEMA = "second bigint, events bigint, first_date date, last_date date, low bigint, high bigint"


@dataclass(frozen=True)
class _BacklogCheckpoint:
    """Backlog state persisted between runs.

    The `histogram` covers `events` events after `cutoff`; the oldest `taken` have been processed.
    It is valid while the tables match their high-water `marks`, which are keyed by id column and
    cover `first_date` onwards. The optional `queue` ranks the deduplicated requests of
    `queued_second` and is valid until that second changes.
    """

    histogram: str
    cutoff: str
    first_date: str
    marks: dict[str, tuple]
    events: int
    taken: int = 0
    queue: str | None = None
    queued_second: int | None = None


class Backlog:
    """Source events after `cutoff` that are missing from a wide table.

    The saved histogram is validated against the tables. It is rebuilt if it is missing or
    exhausted, if rows were deleted, or if a batch's actual event count differs from it.
    """

    def __init__(self, source: Store | Star, wide: WideTable, cutoff: datetime):
        self.wide = wide
        self.cutoff = cutoff
        self.folder = wide.root / "_backlog"
        checkpoint = self._usable_note()
        # Tables are partitioned by the date as logged, which is at most a day before the UTC date.
        self._first_date = (
            checkpoint.first_date
            if checkpoint
            else str(cutoff.date() - timedelta(days=1))
        )
        is_recent = col("request_date") >= date.fromisoformat(self._first_date)
        star = (
            source.read_settled().where_dated(is_recent)
            if isinstance(source, Store)
            else source
        )
        self._star = star.replace(
            requests=star.requests.filter(col("request_timestamp") > cutoff)
        )
        self._watched = {
            "request_id": star.requests,
            "param_id": star.request_params,
            "insert_no": wide.read().filter(is_recent),
        }
        with releasing_scratch():
            self._catch_up(checkpoint)

    @property
    def remaining(self) -> int:
        """The number of events still missing."""
        return self._note.events - self._note.taken

    def take(self, limit: int) -> AppendResult:
        """Append the first `limit` missing events, ordered by exact request timestamp, then id.

        Joins only the requests for those events and for at most two additional seconds. If one
        second spans several runs, only the first and last runs join all of its requests.
        """
        if limit < 1:
            raise ValueError(f"the limit must be positive, got {limit}")
        with releasing_scratch():
            if (added := self._add_oldest(limit)) is None:
                log.warning(
                    "the tables were changed in place; counting the backlog again"
                )
                self._record(self._counts(self._star), self._note.marks)
                added = self._add_oldest(limit)
        if added is None:
            raise RuntimeError("the tables keep changing while they are synced")
        if added.count:
            wide_mark = Mark(
                self._note.marks["insert_no"][0] + added.count, self.wide.last_id()
            )
            marks = self._note.marks | {"insert_no": wide_mark}
            processed = self._note.taken + added.count
            self._leave(replace(self._note, marks=marks, taken=processed))
        return added

    def _add_oldest(self, limit: int) -> AppendResult | None:
        """Append the next batch, or return None without writing if its histogram counts are stale."""
        if not self.remaining:
            return AppendResult(self.wide)
        offset = self._note.taken
        days = (
            self._histogram(self._note)
            .filter(f"through > {offset:d} AND through - events < {offset + limit:d}")
            .groupBy(to_partition_date(timestamp_seconds("second")).alias("day"))
            .agg(
                expr("sum(events) AS events"),
                expr("min(second) AS first_second"),
                expr("max(struct(second, events, through)) AS cut"),
                *(F.min(name).alias(name) for name in ("first_date", "low")),
                *(F.max(name).alias(name) for name in ("last_date", "high")),
            )
            .collect()
        )
        boundary = max(day.cut for day in days)
        utc_days = {day.day: day.events for day in days}
        time_filter = _in_time_range(
            min(day.first_second for day in days), boundary.second
        )
        date_range = min(day.first_date for day in days), max(
            day.last_date for day in days
        )
        id_range = min(day.low for day in days), max(day.high for day in days)
        star = self._star.where_dated(col("request_date").between(*date_range))
        star = star.replace(
            requests=star.requests.filter(
                time_filter & col("request_id").between(*id_range)
            ),
            request_params=star.request_params.filter(
                col("request_id").between(*id_range)
            ),
        )
        expected_count = boundary.through - offset
        excess = max(expected_count - limit, 0)
        if (
            boundary.second == self._note.queued_second
            and (self.folder / self._note.queue).exists()
        ):
            star = self._from_queue(
                star, range(excess, min(boundary.events, expected_count))
            )
            expected_count = expected_count - excess
            excess = 0
        missing = self.wide.missing_events(
            dedup_wide(denormalize(star)), utc_days, time_filter
        )
        missing = Scratch(self.wide.spark).save(missing)
        if missing.count() != expected_count:
            return None
        if excess:
            ranked = with_position(
                missing.filter(_epoch_second() == boundary.second),
                [],
                [desc("arrival")],
            )
            if excess > limit:
                self._keep_queue(ranked, boundary.second)
            oldest = ranked.filter(col("position") >= excess)
            missing = missing.filter(_epoch_second() < boundary.second).union(
                oldest.select(missing.columns)
            )
        return self.wide.insert(missing.select(*EVENT_COLUMNS), utc_days)

    def _keep_queue(self, ranked: DataFrame, second: int) -> None:
        """Persist the queue, ranked newest first so positions stay valid as the oldest are consumed."""
        queue_dir = Scratch(self.wide.spark, self.folder, "queue")
        queue_dir.save(ranked.select("position", "arrival.request_id"), "ids")
        self._leave(replace(self._note, queue=queue_dir.name, queued_second=second))

    def _from_queue(self, star: Star, positions: range) -> Star:
        """Filter the star to requests before the queued second or at the given queue positions."""
        scratch = Scratch(self.wide.spark)
        reader = self.wide.spark.read.schema("position bigint, request_id bigint")
        queue = reader.parquet(f"{self.folder}/{self._note.queue}/ids")
        batch_ids = queue.filter(
            col("position").between(positions[0], positions[-1])
        ).drop("position")
        queued_requests = lookup(
            star.requests, scratch.save(batch_ids), "request_id", "left_semi"
        )
        earlier_requests = star.requests.filter(
            _epoch_second() < self._note.queued_second
        )
        requests = scratch.save(earlier_requests.unionByName(queued_requests))
        params = prefilter_by_keys(star.request_params, requests, ["request_id"])
        return star.replace(requests=requests, request_params=params)

    def _catch_up(self, checkpoint: _BacklogCheckpoint | None) -> None:
        previous_marks = {
            name: Mark(*checkpoint.marks[name]) if checkpoint else Mark()
            for name in self._watched
        }
        checks = (
            partial(previous_marks[name].advance, df, name)
            for name, df in self._watched.items()
        )
        new_marks, append_only = zip(*run_concurrently(self.wide.spark, *checks))
        marks = dict(zip(self._watched, new_marks))
        if not (checkpoint and all(append_only)):
            self._record(self._counts(self._star), marks)
        elif marks == previous_marks and checkpoint.cutoff == self.cutoff.isoformat():
            self._note = checkpoint
        else:
            changed = self._changed_seconds(previous_marks)
            self._record(self._revised_counts(checkpoint, changed), marks)
            if (
                checkpoint.queue
                and changed.filter(col("second") == checkpoint.queued_second).isEmpty()
            ):
                self._leave(
                    replace(
                        self._note,
                        queue=checkpoint.queue,
                        queued_second=checkpoint.queued_second,
                    )
                )

    def _changed_seconds(self, previous_marks: dict[str, Mark]) -> DataFrame:
        """Return the cutoff second and any later seconds with rows added since `previous_marks`."""
        requests, params, wide_rows = (
            previous_marks[name].newer(df, name) for name, df in self._watched.items()
        )
        if (min_parent_id := params.agg(F.min("request_id")).first()[0]) is not None:
            parents = self._star.requests.filter(col("request_id") >= min_parent_id)
            requests = requests.unionByName(
                parents.join(params, "request_id", "left_semi")
            )
        start = floor(self.cutoff.timestamp())
        changed = requests.select(_epoch_second()).union(
            wide_rows.select(_epoch_second())
        )
        changed = changed.filter(f"second > {start}").union(
            self.wide.spark.range(start, start + 1)
        )
        return Scratch(self.wide.spark).save(changed.distinct())

    def _revised_counts(
        self, checkpoint: _BacklogCheckpoint, changed: DataFrame
    ) -> DataFrame:
        """Return the unprocessed part of the histogram, with the `changed` seconds recounted."""
        remaining = (
            self._histogram(checkpoint)
            .filter(
                f"through > {checkpoint.taken:d} AND second > {floor(self.cutoff.timestamp())}"
            )
            .withColumn("events", least("events", col("through") - checkpoint.taken))
        )
        affected = lookup(
            self._star.requests.select("*", _epoch_second()),
            changed,
            "second",
            "left_semi",
        )
        recounted = self._counts(self._star.replace(requests=affected.drop("second")))
        return recounted.unionByName(
            remaining.join(changed, "second", "left_anti").drop("through")
        )

    def _counts(self, star: Star) -> DataFrame:
        events, utc_days = distinct_events(star)
        missing = self.wide.missing_events(events, utc_days) if utc_days else events
        return missing.groupBy(_epoch_second()).agg(
            expr("count(*) AS events"),
            expr("min(request_date) AS first_date"),
            expr("max(request_date) AS last_date"),
            expr("min(arrival.request_id) AS low"),
            expr("max(arrival.request_id) AS high"),
        )

    def _record(self, counts: DataFrame, marks: dict[str, tuple]) -> None:
        """Save a histogram, computing its running total across days and then within each day."""
        histogram_dir = Scratch(self.wide.spark, self.folder, "histogram")
        counts = Scratch(self.wide.spark).save(
            counts.selectExpr("*", f"second div {DAY} AS day")
        )
        days = counts.groupBy("day").agg(F.sum("events").alias("events"))
        days = days.selectExpr(
            "day", "sum(events) OVER (ORDER BY day) - events AS earlier"
        )
        running_total = (
            "earlier + sum(events) OVER (PARTITION BY day ORDER BY second) AS through"
        )
        histogram = counts.join(days, "day").selectExpr(
            "* EXCEPT (day, earlier)", running_total
        )
        event_count = (
            histogram_dir.save(histogram, "seconds").agg(F.max("through")).first()[0]
            or 0
        )
        self._leave(
            _BacklogCheckpoint(
                histogram_dir.name,
                self.cutoff.isoformat(),
                self._first_date,
                marks,
                event_count,
            )
        )

    def _histogram(self, checkpoint: _BacklogCheckpoint) -> DataFrame:
        reader = self.wide.spark.read.schema(f"{_HISTOGRAM_SCHEMA}, through bigint")
        return reader.parquet(f"{self.folder}/{checkpoint.histogram}/seconds")

    def _leave(self, checkpoint: _BacklogCheckpoint) -> None:
        self._note = checkpoint
        (self.folder / "note").write(json.dumps(asdict(checkpoint)))

    def _usable_note(self) -> _BacklogCheckpoint | None:
        if (fields := (self.folder / "note").read_json()) is None:
            return None
        checkpoint = _BacklogCheckpoint(**fields)
        is_usable = (
            datetime.fromisoformat(checkpoint.cutoff) <= self.cutoff
            and checkpoint.taken < checkpoint.events
        )
        return (
            checkpoint
            if is_usable and (self.folder / checkpoint.histogram / "seconds").exists()
            else None
        )


def _epoch_second() -> Column:
    return time_bucket("request_timestamp", 1).alias("second")


def _in_time_range(first_second: int, last_second: int) -> Column:
    return expr(
        f"request_timestamp >= timestamp_seconds({first_second:d})"
        f" AND request_timestamp < timestamp_seconds({last_second + 1:d})"
    )
