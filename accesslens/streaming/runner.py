"""Run streaming queries that process their micro-batches with `foreachBatch`."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class Run:
    """Runs a streaming query with a given checkpoint location and trigger interval.

    Without an `interval` such as "5 minutes", the query processes the available data and stops. A
    checkpoint belongs to one job and its tables: keep or delete them together.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` with each batch and its ID. A batch may be retried after a failure."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def follow(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Like `start`, but for a rate-limited source that cannot report where its backlog ends.

        Without an `interval`, this blocks until a poll finds no new data, then stops the query.
        """
        if self.interval:
            return self.start(df, process_batch)
        query = replace(self, interval="0 seconds").start(df, process_batch)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return query
