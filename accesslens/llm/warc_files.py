"""Read and write WARC archives (ISO 28500) as DataFrames with one row per record.

Python tasks only handle record framing and compression. Spark SQL builds and parses the headers.
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from accesslens.llm.arrays import Batches
from accesslens.sources.file_tasks import open_root
from accesslens.sources.filesystem import Location

# Maps record columns to their single-valued WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
CONCURRENT_TO = "WARC-Concurrent-To"

_FRAME_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "header": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 4 << 20
_MAX_LINE_BYTES = 1 << 20


def write_archives(records: DataFrame, folder: Location) -> int:
    """Write one `.warc.gz` file per partition to an empty folder and return the record count.

    `records` requires the HEADER_FIELDS columns, a `concurrent_to` array, `http_head` (including
    its trailing blank line) and `payload`. Null fields are omitted. Each record is a separate gzip
    member. Files are committed atomically, and a retried task overwrites only its own file.
    """
    if folder.names():
        raise FileExistsError(f"{folder} is not empty")
    http_head = coalesce(col("http_head"), lit("")).cast("binary")
    payload = coalesce(col("payload"), lit(b""))
    header = concat_ws(
        "\r\n",
        lit("WARC/1.1"),
        *(
            _format_header_line(field, col(name))
            for name, field in HEADER_FIELDS.items()
        ),
        transform(
            "concurrent_to",
            lambda record_id: _format_header_line(CONCURRENT_TO, record_id),
        ),
        format_string(
            "Content-Length: %d\r\n\r\n", length(http_head) + length(payload)
        ),
    )
    serialized = records.select(
        concat(header.cast("binary"), http_head, payload, lit(b"\r\n\r\n"))
    )
    folder.mkdir()
    record_counts = serialized.toDF("record").mapInArrow(
        partial(_write_file, folder.uri), "records bigint"
    )
    return record_counts.select(F.sum("records")).first()[0] or 0


def read_archives(folder: Location) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under `folder`, tagging each record with its `archive`.

    Files are streamed, so they can be of any size. A truncated or corrupt file yields the records
    before the failure, followed by a row with an `error` and no record data.
    """
    files = folder.spark.read.load(
        folder.uri,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    frames = files.select("path").mapInArrow(
        _read_files, ", ".join(f"{field.name} {field.type}" for field in _FRAME_SCHEMA)
    )
    unfolded = frames.withColumn(
        "header", regexp_replace("header", r"\r?\n[ \t]+", " ")
    )
    return unfolded.select(
        *(
            get(extract_header_values("header", field), 0).alias(name)
            for name, field in HEADER_FIELDS.items()
        ),
        extract_header_values("header", CONCURRENT_TO).alias("concurrent_to"),
        "http_head",
        "payload",
        "archive",
        "error",
    )


def extract_header_values(header: Column | str, field: str) -> Column:
    """Extract the values of all `field: value` lines, matching the name case-insensitively."""
    pattern = rf"(?i)\n{re.escape(field)}:[ \t]*((?:[^\r\n]*[^\r\n \t])?)"
    return regexp_extract_all(concat(lit("\n"), header), lit(pattern), 1)


def _format_header_line(field: str, value: Column) -> Column:
    return concat(lit(f"{field}: "), regexp_replace(value, r"[\r\n]", " "))


def _write_file(folder_uri: str, batches: Batches) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    fs, folder = open_root(folder_uri)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for batch in chain([first_batch], batches):
            for record in batch["record"]:
                stream.write(
                    gzip.compress(record.as_buffer(), compresslevel=4, mtime=0)
                )
            count += len(batch)
    fs.move(temp_path, f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz")
    yield pa.record_batch({"records": [count]})


def _read_files(batches: Batches) -> Batches:
    for uri in (path for batch in batches for path in batch["path"].to_pylist()):
        frames, size = [], 0
        for frame in _read_file(uri):
            frames.append({"archive": uri, **frame})
            size += sum(len(value) for value in frame.values())
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(frames, _FRAME_SCHEMA)
                frames, size = [], 0
        yield pa.RecordBatch.from_pylist(frames, _FRAME_SCHEMA)


def _read_file(uri: str) -> Iterator[dict]:
    fs, path = open_root(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), 1 << 20
    ) as raw:
        stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
        try:
            while line := stream.readline(_MAX_LINE_BYTES):
                if not line.isspace():
                    yield _read_record(line, stream)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            yield {"error": str(exc)}


def _read_record(first_line: bytes, stream: io.BufferedIOBase) -> dict:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("a record does not start with WARC/")
    lines = [first_line]
    while (line := stream.readline()).strip(b"\r\n"):
        lines.append(line)
    header = b"".join(lines).decode(errors="replace")
    if not (length_match := re.search(r"(?ia)\nContent-Length:[ \t]*(\d+)", header)):
        raise ValueError("a record has no Content-Length")
    chunks, remaining_bytes = [], int(length_match[1])
    while remaining_bytes and (
        chunk := stream.read(min(remaining_bytes, _BATCH_BYTES))
    ):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if remaining_bytes:
        raise EOFError("the file ends inside a record")
    block = b"".join(chunks)
    if not re.search(r"(?i)\nContent-Type:[ \t]*application/http", header):
        return {"header": header, "payload": block}
    payload_offset = (
        separator.end() if (separator := re.search(rb"\n\r?\n", block)) else len(block)
    )
    http_head = block[:payload_offset].decode(errors="replace")
    return {"header": header, "http_head": http_head, "payload": block[payload_offset:]}
