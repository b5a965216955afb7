"""A streaming data source that lists new files in a staging folder.

Spark's built-in file source skips empty files and names starting with `_` or `.`, never
reprocesses a modified file, and compares every listing with the full history. This source treats
each day folder as a separate log. New files are recorded in numbered manifests (`notes`), and an
offset holds the manifest count per day. Batches can therefore be replayed from the manifests,
regardless of later changes to the folder.

A poll lists only days with a modified resource folder, and compares each day only with its own
manifests. Overwriting a file in place does not update the folder's mtime, and object stores have no
folder mtimes, so each poll also scans a rotating subset of the other days. The first poll of a run
scans all days.
"""

import sys
import time
import uuid
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from accesslens.schemas import LISTED_FILES, STAGED_PATH_PATTERN
from accesslens.sources.file_tasks import listing_of, open_root

# Every day folder is listed at least once in this many polls.
SWEEP_POLLS = 60

_MANIFESTS_PER_TASK = 16
_LISTING_THREADS = 8
# Number of most recent days to list on every poll when folder mtimes are unavailable.
_RECENT_DAYS = 3
# A folder modified within this interval may change again without its mtime changing.
_SETTLING_NS = 2 * 10**9


class ArrivalSource(DataSource):
    """Streaming source for staged file listings.

    Options: `root` (staging folder), `notes` (manifest folder) and `max_files` (limit per batch).
    """

    @classmethod
    def name(cls) -> str:
        return "staged_arrivals"

    def schema(self) -> str:
        return LISTED_FILES

    def streamReader(self, schema: object) -> "ArrivalReader":
        max_files = int(self.options.get("max_files", 0))
        return ArrivalReader(self.options["root"], self.options["notes"], max_files)


class ArrivalReader(DataSourceStreamReader):
    """Emits each file once regardless of age, and again only if its size or mtime changes."""

    def __init__(self, root_uri: str, manifests_uri: str, max_files: int = 0):
        self.root_uri = root_uri
        self.notes_uri = manifests_uri
        self.max_files = max_files
        self.polls = 0
        self.notes: dict[str, int] = {}
        self.stamps: dict[str, dict | None] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        if not self.polls:
            self.notes = self._count_notes()
        self.polls += 1
        remaining_capacity = self.max_files or sys.maxsize
        for day, mtimes in self._days_to_list():
            new_files = self._new_files(day)
            if len(new_files):
                self._note(day, new_files[:remaining_capacity])
            if len(new_files) > remaining_capacity:
                self.stamps.pop(day, None)
                break
            self.stamps[day] = mtimes
            if not (remaining_capacity := remaining_capacity - len(new_files)):
                break
        return dict(sorted(self.notes.items()))

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        manifests = (
            f"{day}/{n}"
            for day, stop in end.items()
            for n in range(start.get(day, 0), stop)
        )
        return [
            InputPartition(chunk) for chunk in batched(manifests, _MANIFESTS_PER_TASK)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for name in partition.value:
            yield from self._read_note(name).to_batches()

    def _days_to_list(self) -> Iterator[tuple[str, dict | None]]:
        """Yield each day to scan with its resource folder mtimes (None if too recent to trust)."""
        filesystem, root = open_root(self.root_uri)
        days = _list_day_folders(filesystem, root)
        for day in days:
            mtimes = {
                info.base_name: info.mtime_ns
                for info in _folders(filesystem, f"{root}/{day}")
            }
            is_rescan_due = (zlib.crc32(day.encode()) + self.polls) % SWEEP_POLLS == 0
            is_recent_without_mtime = (
                None in mtimes.values() and day in days[-_RECENT_DAYS:]
            )
            if (
                is_rescan_due
                or is_recent_without_mtime
                or mtimes != self.stamps.get(day)
            ):
                latest_mtime = max(filter(None, mtimes.values()), default=0)
                yield day, (
                    mtimes if latest_mtime < time.time_ns() - _SETTLING_NS else None
                )

    def _new_files(self, day: str) -> pa.Table:
        filesystem, root = open_root(self.root_uri)
        folders = [
            f"{day}/{info.base_name}" for info in _folders(filesystem, f"{root}/{day}")
        ] or [day]
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            files = pa.Table.from_batches(
                pool.map(partial(listing_of, filesystem, root), folders)
            )
        files = files.filter(
            pc.match_substring_regex(files["file_path"], STAGED_PATH_PATTERN)
        )
        if manifests := [
            self._read_note(f"{day}/{n}") for n in range(self.notes.get(day, 0))
        ]:
            seen_files = pa.concat_tables(manifests)
            files = files.join(seen_files, files.column_names, join_type="left anti")
        return files.sort_by("file_path")

    def _note(self, day: str, files: pa.Table) -> None:
        filesystem, manifest_root = open_root(self.notes_uri)
        filesystem.create_dir(f"{manifest_root}/{day}")
        temp_path = f"{manifest_root}/{day}/draft-{uuid.uuid4().hex}"
        index = self.notes.get(day, 0)
        pq.write_table(files, temp_path, filesystem=filesystem)
        filesystem.move(temp_path, f"{manifest_root}/{day}/{index}")
        self.notes[day] = index + 1

    def _read_note(self, name: str) -> pa.Table:
        filesystem, manifest_root = open_root(self.notes_uri)
        with filesystem.open_input_file(f"{manifest_root}/{name}") as file:
            return pq.ParquetFile(file).read()

    def _count_notes(self) -> dict[str, int]:
        filesystem, manifest_root = open_root(self.notes_uri)
        days = _list_day_folders(filesystem, manifest_root)
        listings = (
            filesystem.get_file_info(fs.FileSelector(f"{manifest_root}/{day}"))
            for day in days
        )
        return {
            day: sum(f.base_name.isdigit() for f in files)
            for day, files in zip(days, listings)
        }


def _folders(filesystem: fs.FileSystem, parent: str) -> list[fs.FileInfo]:
    entries = filesystem.get_file_info(fs.FileSelector(parent, allow_not_found=True))
    return [info for info in entries if info.type == fs.FileType.Directory]


def _list_day_folders(filesystem: fs.FileSystem, root: str) -> list[str]:
    paths = [root]
    for _ in ("year", "month", "day"):
        paths = [
            f.path
            for path in paths
            for f in _folders(filesystem, path)
            if f.base_name.isdigit()
        ]
    return sorted(path[len(root) + 1 :] for path in paths)


# Pickle this module by value so data source workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
