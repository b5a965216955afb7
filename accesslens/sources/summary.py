"""Versioned aggregate tables that are updated by date partition."""

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from accesslens.operators.layout import repartition_by_date
from accesslens.sources.filesystem import Location
from accesslens.sources.scratch import Scratch
from accesslens.sources.table import read_folders

MAX_REVISIONS = 48


class SummaryTable:
    """A date-partitioned Parquet table with a JSON manifest of each date's active revisions.

    Changes are written to a new *revision* folder and committed atomically by publishing the next
    manifest. Data is never overwritten, so an interrupted write leaves the last version readable.
    With `expire`, revisions written by this instance are deleted once they are superseded,
    which can cause concurrent readers of those revisions to fail.
    """

    def __init__(
        self, folder: Location, schema: str, date_column: str, expire: bool = False
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.date_column = date_column
        self.expire = expire
        self._expiring: dict[str, Scratch] = {}

    def _state(self) -> dict:
        # The version hint avoids listing all versions. It may be stale, so check for newer ones.
        hint_file = self.folder / "_versions/hint"
        version = int(hint_file.read_text() or 0) if hint_file.exists() else 0
        while (self.folder / f"_versions/{version + 1}").exists():
            version += 1
        state = {
            "version": 0,
            "batch_id": -1,
            "dates": {},
            "additions": {},
            "measure": None,
        }
        if version:
            state |= json.loads((self.folder / f"_versions/{version}").read_text())
        return state

    def current_folders(self) -> dict[str, tuple[str, ...]]:
        """Return each date's active partition folders. All others are superseded and may expire."""
        return self._folders(self._state())

    def _folders(self, state: dict) -> dict[str, tuple[str, ...]]:
        return {
            day: tuple(
                f"{self.folder}/{name}/{self.date_column}={day}" for name in revisions
            )
            for day, revisions in _revisions_by_date(state).items()
        }

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to `dates`."""
        folders_by_date = self._folders(state := self._state())
        selected_dates = (
            folders_by_date.keys()
            if dates is None
            else folders_by_date.keys() & set(map(str, dates))
        )
        folders = [
            folder for day in sorted(selected_dates) for folder in folders_by_date[day]
        ]
        df = read_folders(self.folder, folders, self.schema)
        return (
            df
            if len(folders) == len(selected_dates)
            else self._summed(df, state["measure"])
        )

    def replace(self, df: DataFrame, dates: Collection[date] | None = None) -> None:
        """Replace the given date partitions with `df`, or the whole table if `dates` is None."""
        state = self._state()
        self._commit(state, df, state["dates"] if dates is None else dates)

    def upsert(self, df: DataFrame, measure: str, dates: Collection[date]) -> None:
        """Upsert `measure` for the groups in `df`, which must be on `dates`. Keep other groups."""
        group_keys = [name for name in self.schema.names if name != measure]
        existing_df = self.read(dates).withColumn("is_new", lit(False))
        combined_df = existing_df.unionByName(
            df.select(*self.schema.names, lit(True).alias("is_new"))
        )
        self.replace(
            combined_df.groupBy(*group_keys).agg(
                max_by(measure, "is_new").alias(measure)
            ),
            dates,
        )

    def add(
        self,
        df: DataFrame,
        measure: str,
        batch_id: int,
        max_revisions: int = MAX_REVISIONS,
    ) -> None:
        """Add a micro-batch's `measure` to the group totals, unless it was already committed.

        `df` must have one row per group and is written as a delta, so cost scales with batch size.
        A date is compacted into a single revision only once it reaches `max_revisions`.
        """
        state = self._state()
        if batch_id < state["batch_id"]:
            raise RuntimeError(
                f"{self.folder} was filled by a stream with another checkpoint"
            )
        if batch_id == state["batch_id"]:
            return
        if dates_to_compact := [
            day
            for day, revisions in _revisions_by_date(state).items()
            if len(revisions) >= max_revisions
        ]:
            df = self._summed(self.read(dates_to_compact).unionByName(df), measure)
        self._commit(
            state | {"batch_id": batch_id, "measure": measure}, df, dates_to_compact
        )

    def _summed(self, df: DataFrame, measure: str) -> DataFrame:
        grouped = df.groupBy(*(name for name in self.schema.names if name != measure))
        return grouped.agg(F.sum(measure).alias(measure)).select(*self.schema.names)

    def _commit(
        self, state: dict, df: DataFrame, dates_to_replace: Collection[date | str]
    ) -> None:
        """Commit `df` as a revision that replaces `dates_to_replace` and adds to other dates."""
        version = state["version"] + 1
        revision_folder = Scratch(self.spark, self.folder, f"revision=r{version}")
        revision = revision_folder.uri.rpartition("/")[2]
        partitioned_df = repartition_by_date(
            df.select(*self.schema.names), self.date_column
        )
        partitioned_df.write.partitionBy(self.date_column).parquet(revision_folder.uri)

        active_revisions = _revisions_by_date(state)
        for day in dates_to_replace:
            active_revisions.pop(str(day), None)
        for name in (name for name in revision_folder.names() if "=" in name):
            active_revisions.setdefault(name.partition("=")[2], []).append(revision)
        state = state | {
            "version": version,
            "dates": {day: revisions[0] for day, revisions in active_revisions.items()},
            "additions": {
                day: revisions[1:]
                for day, revisions in active_revisions.items()
                if revisions[1:]
            },
        }
        (self.folder / f"_versions/{version}").publish(json.dumps(state))
        (self.folder / "_versions/hint").write(str(version))
        if self.expire:
            self._expiring[revision] = revision_folder
            for name in set(self._expiring).difference(*active_revisions.values()):
                self._expiring.pop(name).discard()


def _revisions_by_date(state: dict) -> dict[str, list[str]]:
    """Map each date to its base revision followed by its delta revisions."""
    return {
        day: [base, *state["additions"].get(day, [])]
        for day, base in state["dates"].items()
    }
