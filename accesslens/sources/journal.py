"""Crash recovery for batches that require multiple writes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from accesslens.sources.filesystem import Location
from accesslens.sources.scratch import Scratch


class Journal:
    """A write-ahead log that saves each batch to a folder before it is applied.

    Plain files have no transactions. A later run replays an incomplete batch from the saved
    rows, so IDs stay the same across retries.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    @contextmanager
    def record(self, df: DataFrame) -> Iterator[DataFrame]:
        """Save `df` and yield the saved copy, which is retained for recovery if the block fails."""
        entry = Scratch(self.folder.spark, self.folder)
        saved_df = entry.save(df, "rows")
        (entry / "saved").write()
        yield saved_df
        (entry / "applied").write()
        entry.discard()

    def is_settled(self) -> bool:
        """Return True if there are no partially applied batches."""
        return not self._open_entries()

    def unfinished(self) -> Iterator[DataFrame]:
        """Yield batches from interrupted runs, marking each applied when the iterator advances."""
        for entry in self._open_entries():
            yield entry.spark.read.parquet(f"{entry}/rows")
            (entry / "applied").write()

    def _open_entries(self) -> list[Location]:
        entries = (self.folder / name for name in self.folder.names())
        return [
            e
            for e in entries
            if not (e / "applied").exists() and (e / "saved").exists()
        ]
