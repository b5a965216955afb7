"""Replay existing tables through a streaming job to backfill its output tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators.entries import filter_staged_files
from accesslens.sources.filesystem import Location
from accesslens.sources.scratch import Scratch
from accesslens.sources.staging import Arrivals, StagingFolder
from accesslens.streaming.runner import Run


def replay(
    start_query: Callable[..., StreamingQuery],
    *tables: tuple[DataFrame, str],
    num_batches: int = 3,
) -> None:
    """Replay tables in batches through the job started by `start_query(*streams, runner)`.

    Each table is paired with the numeric or timestamp column that defines its arrival order. The
    job is restarted from its checkpoint for every batch, just as a scheduled run would be.
    """
    spark = tables[0][0].sparkSession
    with Scratch(spark) as scratch:
        feeds = [
            _ReplayFeed(df, arrival_col, num_batches, scratch / f"feed-{index}")
            for index, (df, arrival_col) in enumerate(tables)
        ]
        runner = Run(f"{scratch}/checkpoint")
        for batch_index in range(num_batches):
            for feed in feeds:
                feed.deliver(batch_index)
            start_query(*(feed.stream() for feed in feeds), runner).awaitTermination()


def replay_folder(
    start_query: Callable[[Arrivals, Run], StreamingQuery],
    files: DataFrame,
    num_batches: int = 3,
) -> None:
    """Like `replay`, but write staged files to a real staging folder that the job monitors."""
    with Scratch(files.sparkSession) as scratch:
        staging = StagingFolder(files.sparkSession, scratch / "staging")
        arrivals = Arrivals(staging, f"{scratch}/arrivals")
        runner = Run(f"{scratch}/checkpoint")
        arrival_batch = assign_arrival_batch(files, "modified_at", num_batches)
        for batch_index in range(num_batches):
            staging.write(
                filter_staged_files(files).filter(arrival_batch == batch_index)
            )
            start_query(arrivals, runner).awaitTermination()


def assign_arrival_batch(rows: DataFrame, arrival_col: str, num_batches: int) -> Column:
    """Return each row's batch index, splitting rows into roughly equal batches by `arrival_col`."""
    position = col(arrival_col).cast("long")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        rows.agg(percentile_approx(position, quantiles, 100)).first()[0] or []
    )
    return sum(((position > bound).cast("int") for bound in upper_bounds[:-1]), lit(0))


class _ReplayFeed:
    """Splits a table into roughly equal batches, moved one at a time to a stream's input folder."""

    def __init__(
        self, rows: DataFrame, arrival_col: str, num_batches: int, folder: Location
    ):
        self.rows = rows
        self.waiting = folder / "waiting"
        self.inbox = folder / "inbox"
        arrival_batch = assign_arrival_batch(rows, arrival_col, num_batches)
        rows.withColumn("part", arrival_batch).write.partitionBy("part").parquet(
            self.waiting.uri
        )
        self.inbox.mkdir()

    def deliver(self, batch_index: int) -> None:
        pending_dir = self.waiting / f"part={batch_index}"
        if pending_dir.exists():
            pending_dir.rename(self.inbox / f"part-{batch_index}")

    def stream(self) -> DataFrame:
        return self.rows.sparkSession.readStream.schema(self.rows.schema).parquet(
            f"{self.inbox}/*"
        )
