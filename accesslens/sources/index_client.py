"""Client for the search API of the log indices. This code runs inside Spark tasks."""

import base64
import http.client
import json
import ssl
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle

# Sends a request (method, path, body) to the "web" or "ftp" service and decodes the response.
Transport = Callable[[str, str, str, dict | None], dict]

# Default index name patterns and searchable fields of the log service.
WEB_INDEX = "live*"
FTP_INDEX = "ftplogs*"
TIME_FIELD = "@timestamp"
HOST_FIELD = "destination.address"
PATH_FIELD = "url.path.keyword"
FILE_FIELD = "file_name"
KEEP_ALIVE = "10m"


class IndexUnavailable(Exception):
    """A retryable error: the search failed or returned incomplete results."""


@dataclass(frozen=True)
class HttpTransport:
    """HTTP transport with basic auth. Verifies TLS certificates, using `ca_file` if given."""

    web_url: str
    ftp_url: str
    user: str
    password: str = field(repr=False)
    ca_file: str | None = None
    timeout: float = 120

    def __call__(
        self, log_kind: str, method: str, path: str, body: dict | None
    ) -> dict:
        base_url = self.ftp_url if log_kind == "ftp" else self.web_url
        request = urllib.request.Request(
            f"{base_url.rstrip('/')}/{path}",
            None if body is None else json.dumps(body).encode(),
            {"Content-Type": "application/json"},
            method=method,
        )
        credentials = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
        request.add_unredirected_header("Authorization", f"Basic {credentials}")
        ssl_context = ssl.create_default_context(cafile=self.ca_file)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout, context=ssl_context
            ) as response:
                return json.load(response)
        except urllib.error.HTTPError as error:
            is_transient = error.code in (408, 429) or error.code >= 500
            error_type = IndexUnavailable if is_transient else RuntimeError
            raise error_type(
                f"the {log_kind} index answered {error.code} {error.reason}"
            ) from None
        except (OSError, http.client.HTTPException, json.JSONDecodeError) as error:
            raise IndexUnavailable(
                f"the {log_kind} index did not answer: {error}"
            ) from error


@dataclass(frozen=True)
class IndexClient:
    """Counts and paginates time slices, each covering a rule's hits in [`start_ms`, `end_ms`)."""

    transport: Transport
    web_index: str = WEB_INDEX
    ftp_index: str = FTP_INDEX
    page_size: int = 5_000
    slice_hits: int = 500_000
    attempts: int = 5
    first_pause: float = 1.0

    def search(self, log_kind: str, body: dict) -> dict:
        """Search the current state of a log's indices, without a point in time."""
        return self._send(log_kind, "POST", f"{self._index(log_kind)}/_search", body)

    def _index(self, log_kind: str) -> str:
        return self.ftp_index if log_kind == "ftp" else self.web_index

    def _send(self, log_kind: str, *request: object) -> dict:
        """Return a complete response, retrying transient failures with exponential backoff."""
        for attempt in range(1, self.attempts):
            try:
                return self._send_once(log_kind, *request)
            except IndexUnavailable:
                time.sleep(self.first_pause * 2 ** (attempt - 1))
        return self._send_once(log_kind, *request)

    def _send_once(self, log_kind: str, *request: object) -> dict:
        response = self.transport(log_kind, *request)
        if response.get("timed_out") or response.get("_shards", {}).get("failed"):
            raise IndexUnavailable(f"the {log_kind} index gave a partial answer")
        return response

    def split(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bisect time slices to at most `slice_hits` hits where possible, dropping empty slices."""
        min_max_aggs = {name: {name: {"field": TIME_FIELD}} for name in ("min", "max")}
        stats_body = {"size": 0, "track_total_hits": True, "aggs": min_max_aggs}
        for batch in batches:
            pending, final_slices = batch.to_pylist(), []
            while pending:
                time_slice = pending.pop()
                response = self.search(
                    time_slice["log_kind"],
                    stats_body | {"query": _build_filter_query(time_slice)},
                )
                if not (hit_count := response["hits"]["total"]["value"]):
                    continue
                min_ms, max_ms = (
                    int(response["aggregations"][name]["value"])
                    for name in min_max_aggs
                )
                if hit_count > self.slice_hits and min_ms < max_ms:
                    mid_ms = (min_ms + max_ms + 1) // 2
                    pending += [
                        time_slice | {"end_ms": mid_ms},
                        time_slice | {"start_ms": mid_ms},
                    ]
                else:
                    final_slices.append(time_slice)
            yield pa.RecordBatch.from_pylist(final_slices, batch.schema)

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one batch per page, pairing the slice's row with each hit as a JSON `document`."""
        for batch in batches:
            for row_index, time_slice in enumerate(batch.to_pylist()):
                for page in self._pages(time_slice):
                    documents = pa.array(map(json.dumps, page), pa.string())
                    yield batch.take([row_index] * len(page)).append_column(
                        "document", documents
                    )

    def _pages(self, time_slice: dict) -> Iterator[list[dict]]:
        """Paginate over a point in time (PIT), using `_shard_doc` as a cross-shard tiebreaker."""
        log_kind = time_slice["log_kind"]
        open_pit_path = f"{self._index(log_kind)}/_pit?keep_alive={KEEP_ALIVE}"
        pit_id = self._send(log_kind, "POST", open_pit_path, None)["id"]
        body = {
            "size": self.page_size,
            "query": _build_filter_query(time_slice),
            "sort": [{TIME_FIELD: "desc"}, {"_shard_doc": "desc"}],
        }
        cursor = {"track_total_hits": True}
        total_hits = None
        fetched_hits = 0
        try:
            while True:
                pit = {"pit": {"id": pit_id, "keep_alive": KEEP_ALIVE}}
                response = self._send(log_kind, "POST", "_search", body | pit | cursor)
                pit_id = response.get("pit_id", pit_id)
                if total_hits is None:
                    total_hits = response["hits"]["total"]["value"]
                if not (page := response["hits"]["hits"]):
                    break
                fetched_hits += len(page)
                yield page
                cursor = {"track_total_hits": False, "search_after": page[-1]["sort"]}
        finally:
            # Best-effort cleanup: an unclosed PIT expires automatically.
            with suppress(IndexUnavailable, RuntimeError):
                self.transport(log_kind, "DELETE", "_pit", {"id": pit_id})
        if fetched_hits != total_hits:
            raise IndexUnavailable(
                f"the {log_kind} index returned {fetched_hits} of {total_hits} hits"
            )


def _build_filter_query(time_slice: dict) -> dict:
    time_range = {
        "gte": time_slice["start_ms"],
        "lt": time_slice["end_ms"],
        "format": "epoch_millis",
    }
    filters = {"range": {TIME_FIELD: time_range}}
    if time_slice["log_kind"] == "ftp":
        # Match whole folder names only, since a partial token expands to a limited number of terms.
        filters["match_phrase"] = {FILE_FIELD: time_slice["prefix"].rpartition("/")[0]}
    else:
        filters["match_phrase"] = {HOST_FIELD: time_slice["host"]}
        if time_slice["prefix"]:
            filters["prefix"] = {PATH_FIELD: time_slice["prefix"]}
    return {
        "bool": {
            "filter": [{query_type: clause} for query_type, clause in filters.items()]
        }
    }


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
