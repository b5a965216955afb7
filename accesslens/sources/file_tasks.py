"""Executor-side file operations. Each task function maps Arrow batches to Arrow batches.

Spark's built-in file source skips empty files and names starting with `_` or `.`, and its sinks
generate their own file names, so the staging folder is accessed through Arrow's file systems.
"""

import posixpath
import sys
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

Batches = Iterator[pa.RecordBatch]

_DRAFT_FOLDERS = 256
_READ_BATCH_BYTES = 16 << 20
_LISTED = pa.schema(
    {
        "file_path": pa.string(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def open_root(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    if uri not in _filesystem_cache:
        _filesystem_cache[uri] = fs.FileSystem.from_uri(
            f"s3:{rest}" if scheme == "s3a" else uri
        )
    return _filesystem_cache[uri]


def _exists(system: fs.FileSystem, path: str) -> bool:
    return system.get_file_info(path).type != fs.FileType.NotFound


def open_staged(root_uri: str, archive_uri: str, path: str) -> pa.NativeFile:
    """Open a staged file, falling back to the archive if it has since been moved there."""
    filesystem, root = open_root(root_uri)
    try:
        return filesystem.open_input_file(f"{root}/{path}")
    except FileNotFoundError:
        return filesystem.open_input_file(f"{open_root(archive_uri)[1]}/{path}")


def listing_of(system: fs.FileSystem, root: str, folder: str) -> pa.RecordBatch:
    """Recursively list the `file_path`, `size` and `modified_at` of the files in `folder`.

    Returns an empty batch if the path is not a folder.
    """
    info = system.get_file_info(f"{root}/{folder}".rstrip("/"))
    is_folder = info.type == fs.FileType.Directory
    entries = (
        system.get_file_info(fs.FileSelector(info.path, recursive=True))
        if is_folder
        else []
    )
    return _to_listing_batch(root, entries)


def _to_listing_batch(root: str, entries: list[fs.FileInfo]) -> pa.RecordBatch:
    files = [f for f in entries if f.is_file]
    paths = [f.path[len(root) + 1 :] for f in files]
    sizes = [f.size for f in files]
    return pa.record_batch([paths, sizes, _modified_at(files)], schema=_LISTED)


def _modified_at(files: list[fs.FileInfo]) -> pa.Array:
    """Return mtimes rounded like `FileInfo.mtime`, without creating a datetime per file."""
    fractions, seconds = np.modf(np.array([f.mtime_ns for f in files], float) / 1e9)
    micros = pa.array(seconds * 1e6 + np.rint(fractions * 1e6), from_pandas=True)
    return micros.cast(pa.int64()).cast(_LISTED.field("modified_at").type)


def list_files(root_uri: str, batches: Batches) -> Batches:
    """Yield a recursive file listing for each `folder`."""
    filesystem, root = open_root(root_uri)
    for folder in (
        name for batch in batches for name in batch.column("folder").to_pylist()
    ):
        yield listing_of(filesystem, root, folder)


def split_folders(root_uri: str, max_depth: int, batches: Batches) -> Batches:
    """Expand each `folder` into one `branch` per entry at `max_depth` and per shallower file."""
    filesystem, root = open_root(root_uri)
    names = (name for batch in batches for name in batch.column("folder").to_pylist())
    pending = [(f"{root}/{name}".rstrip("/"), 1) for name in names]
    while pending:
        (folder, depth), branches = pending.pop(), []
        for info in filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        ):
            if info.type == fs.FileType.Directory and depth < max_depth:
                pending.append((info.path, depth + 1))
            else:
                branches.append(info.path[len(root) + 1 :])
        yield pa.record_batch({"branch": pa.array(branches, pa.string())})


def list_branches(root_uri: str, batches: Batches) -> Batches:
    """Yield a file listing for each `branch`, which may be a folder or a single file."""
    filesystem, root = open_root(root_uri)
    for branch in (
        name for batch in batches for name in batch.column("branch").to_pylist()
    ):
        info = filesystem.get_file_info(f"{root}/{branch}")
        yield (
            _to_listing_batch(root, [info])
            if info.is_file
            else listing_of(filesystem, root, branch)
        )


def read_files(root_uri: str, archive_uri: str, batches: Batches) -> Batches:
    """Read each `file_path` into a binary `content` column, flushing at `_READ_BATCH_BYTES`."""
    for batch in batches:
        contents, buffered_bytes = [], 0
        for files_read, path in enumerate(batch.column("file_path").to_pylist(), 1):
            with open_staged(root_uri, archive_uri, path) as file:
                contents.append(file.readall())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _READ_BATCH_BYTES or files_read == len(batch):
                chunk = batch.slice(files_read - len(contents), len(contents))
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def write_files(root_uri: str, batches: Batches) -> Batches:
    """Atomically write each `file_text` to its `file_path`, skipping existing files.

    Yields the input rows with `file_text` replaced by the file's `modified_at`.
    """
    filesystem, root = open_root(root_uri)
    ensure_folder = cache(filesystem.create_dir)
    # File creation is serialized per folder, so spread tasks over temp folders to avoid contention.
    temp_folder = f"{root}/_drafts/{uuid.uuid4().int % _DRAFT_FOLDERS}"
    filesystem.create_dir(f"{root}/_drafts")
    for batch in batches:
        paths = batch.column("file_path").to_pylist()
        for path, text in zip(paths, batch.column("file_text")):
            target = f"{root}/{path}"
            if ".." in path.split("/"):
                raise ValueError(f"{path} leads out of the staging folder")
            if _exists(filesystem, target):
                continue
            ensure_folder(temp_folder)
            temp_path = f"{temp_folder}/{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(text.as_buffer())
            ensure_folder(posixpath.dirname(target))
            filesystem.move(temp_path, target)
        mtimes = _modified_at(
            filesystem.get_file_info([f"{root}/{path}" for path in paths])
        )
        yield batch.drop_columns("file_text").append_column("modified_at", mtimes)


def archive_files(root_uri: str, archive_uri: str, batches: Batches) -> Batches:
    """Move each `file_path` to the same relative path in the archive, without overwriting.

    Missing files are assumed to have been moved by an earlier task attempt. If `size` and
    `modified_at` are given, files that no longer match are skipped: they changed after being read.
    """
    filesystem, root = open_root(root_uri)
    archive_root = open_root(archive_uri)[1]
    for batch in batches:
        for row in batch.to_pylist():
            source, target = (
                f"{base}/{row['file_path']}" for base in (root, archive_root)
            )
            info = filesystem.get_file_info(source)
            expected_version = row.get("size", info.size), row.get(
                "modified_at", info.mtime
            )
            if not info.is_file or expected_version != (info.size, info.mtime):
                continue
            if _exists(filesystem, target):
                stem, extension = posixpath.splitext(target)
                target = f"{stem}.{uuid.uuid4().hex[:8]}{extension}"
            filesystem.create_dir(posixpath.dirname(target))
            filesystem.move(source, target)
        yield batch.select(["file_path"])


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
