"""Tests for the staged file streaming source and the streaming ingest that archives its files."""

import json
import os
import time
from unittest.mock import Mock

import pyarrow as pa
from pyarrow import fs

from accesslens.operators.entries import parse_files
from accesslens.plans.load import STEPS
from accesslens.sources import file_tasks
from accesslens.sources.arrival_source import SWEEP_POLLS, ArrivalReader
from accesslens.streaming.ingest import ingest_stream
from tests.support import column, write_text_file, tree


class SpyReader(ArrivalReader):
    """An ArrivalReader that records which day directories it lists."""

    def __init__(self, root, metadata_dir, max_files=0):
        super().__init__(f"file:{root}", f"file:{metadata_dir}", max_files)
        self.listed = []

    def _new_files(self, day):
        self.listed.append(day)
        return super()._new_files(day)

    def between(self, start: dict, end: dict) -> list[str]:
        batches = (
            batch for part in self.partitions(start, end) for batch in self.read(part)
        )
        return sorted(
            path for batch in batches for path in batch["file_path"].to_pylist()
        )


def test_poll_lists_only_modified_days_and_a_subset_of_unmodified_days(tmp_path):
    root = tmp_path / "staging"
    days = [f"2025/01/{day:02}" for day in range(1, 31)]
    for day in days:
        write_text_file(root, f"{day}/A/a.json", "[")
        os.utime(root / day / "A", (1e9, 1e9))
    reader = SpyReader(root, tmp_path / "notes")
    first_offset = reader.latestOffset()
    assert len(reader.between(reader.initialOffset(), first_offset)) == 30

    reader.listed.clear()
    write_text_file(root, "2025/01/02/A/a.json", "[]")
    for _ in range(SWEEP_POLLS):
        second_offset = reader.latestOffset()
    assert sorted(reader.listed) == days
    assert reader.between(first_offset, second_offset) == ["2025/01/02/A/a.json"]

    reader.listed.clear()
    write_text_file(root, "2025/01/05/A/_late.json", "")
    os.utime(root / "2025/01/05/A/_late.json", (1e9, 1e9))
    assert reader.between(second_offset, reader.latestOffset()) == [
        "2025/01/05/A/_late.json"
    ]
    assert len(reader.listed) < 5


def test_offsets_respect_max_files_and_are_stable_across_restarts(tmp_path):
    paths = [f"2025/01/0{day}/A/{n}.json" for day in (1, 2) for n in range(3)]
    for path in [*paths, "2025/01/01/A/ignored.txt"]:
        write_text_file(tmp_path / "staging", path, "[]")
    reader = SpyReader(tmp_path / "staging", tmp_path / "notes", max_files=2)
    offsets = [{}, reader.latestOffset(), reader.latestOffset()]
    reader = SpyReader(tmp_path / "staging", tmp_path / "notes", max_files=2)
    offsets += [reader.latestOffset(), reader.latestOffset()]
    assert list(map(reader.between, offsets, offsets[1:])) == [
        paths[:2],
        paths[2:4],
        paths[4:],
        [],
    ]


def test_write_files_creates_each_directory_once_per_task(tmp_path, monkeypatch):
    filesystem = Mock(wraps=fs.LocalFileSystem())
    monkeypatch.setattr(
        file_tasks, "open_root", lambda uri: (filesystem, str(tmp_path))
    )
    files = {f"2025/02/28/{'AB'[n % 2]}/{n}.json": str(n) for n in range(50)}
    batch = pa.record_batch(
        {"file_path": list(files), "file_text": list(files.values())}
    )
    list(file_tasks.write_files(f"file:{tmp_path}", [batch]))
    assert tree(tmp_path) == files and filesystem.create_dir.call_count <= 4


def test_listing_mtimes_match_mtimes_used_for_archiving(tmp_path):
    mtimes = [
        0,
        -1_500,
        10**18 - 1,
        *range(1_740_700_000 * 10**9, 1_740_700_001 * 10**9, 999_983),
    ]
    for n, mtime_ns in enumerate(mtimes):
        write_text_file(tmp_path, f"A/{n}", "")
        os.utime(tmp_path / f"A/{n}", ns=(mtime_ns, mtime_ns))
    filesystem = fs.LocalFileSystem()
    listing = file_tasks.listing_of(filesystem, str(tmp_path), "A").to_pydict()
    infos = filesystem.get_file_info(
        [f"{tmp_path}/{path}" for path in listing["file_path"]]
    )
    assert len(infos) == len(mtimes) and listing["modified_at"] == [
        info.mtime for info in infos
    ]
