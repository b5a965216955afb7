"""The live source, against a stand-in for the search service. Addresses and logins are made up."""

import base64
import io
import json
import urllib.error
import urllib.request
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from accesslens.plans.load import load_routed
from accesslens.sources.index_client import HttpTransport, IndexClient, IndexUnavailable
from accesslens.sources.search_index import read_exported_hits
from tests.support import write_text_file

DAY = date(2025, 2, 28)
MIDNIGHT_MS = int(datetime(2025, 2, 28, tzinfo=UTC).timestamp() * 1000)
# A user and password made up for the tests.
CREDENTIALS = "ann", "sesame"


def document(number: int, millis: int, **fields: str) -> dict:
    time = datetime.fromtimestamp(millis / 1000, UTC).isoformat()
    source = {"@timestamp": time, "unused": [number], **fields}
    kind = "ftp" if "file_name" in fields else "web"
    return {"_index": kind, "_id": str(number), "_source": source}


def hit_timestamp_ms(hit: dict) -> int:
    return round(
        datetime.fromisoformat(hit["_source"]["@timestamp"]).timestamp() * 1000
    )


def web(number: int, millis: int, host: str = "example.org", path: str = "/a/") -> dict:
    return document(number, millis, **{"destination.address": host, "url.path": path})


INDEX = {
    "web": [
        *(web(n, MIDNIGHT_MS + 1000 * (n // 9)) for n in range(30)),
        web(30, MIDNIGHT_MS - 1),
        web(31, MIDNIGHT_MS + 86_400_000),
        web(32, MIDNIGHT_MS, host="dev.example.org"),
        web(33, MIDNIGHT_MS, path="/b/"),
    ],
    "ftp": [document(0, MIDNIGHT_MS, file_name="/pub/databases/a/f")],
}


def make_fake_transport(index: dict):
    """A transport over `index` in three shards. It matches loosely, and fails every other call."""
    calls = []

    def meets(hit: dict, kind: str, field: str, wanted) -> bool:
        if kind == "range":
            return wanted["gte"] <= hit["sort"][0] < wanted["lt"]
        text = hit["_source"][field.removesuffix(".keyword")]
        return wanted in text if kind == "match_phrase" else text.startswith(wanted)

    def transport(log_kind: str, method: str, path: str, body: dict | None) -> dict:
        calls.append(body)
        if len(calls) % 2:
            return {"_shards": {"failed": 1}, "hits": {"hits": []}}
        if "_pit" in path:
            return {"id": "view"}
        # Outside a point in time, a document's number is only unique within its shard.
        shards = 1 if "pit" in body and "_shard_doc" in body["sort"][1] else 3
        hits = [
            hit | {"sort": [at, n // shards]}
            for n, (at, hit) in enumerate(timed[log_kind])
        ]
        hits.sort(key=lambda hit: hit["sort"], reverse=True)
        for clause in body["query"].get("bool", {}).get("filter", []):
            for kind, term in clause.items():
                hits = [
                    hit for hit in hits if meets(hit, kind, *next(iter(term.items())))
                ]
        if "search_after" in body:
            hits = [hit for hit in hits if hit["sort"] < body["search_after"]]
        times = [hit["sort"][0] for hit in hits]
        return {
            "hits": {"total": {"value": len(hits)}, "hits": hits[: body["size"]]},
            "aggregations": {
                f.__name__: {"value": f(times, default=None)} for f in (min, max)
            },
        }

    timed = {
        kind: [(hit_timestamp_ms(hit), hit) for hit in hits]
        for kind, hits in index.items()
    }
    return transport


def make_initial_slice_batch() -> pa.RecordBatch:
    rule = {"log_kind": "web", "host": "example.org", "prefix": "/a/"}
    return pa.RecordBatch.from_pylist(
        [rule | {"start_ms": MIDNIGHT_MS, "end_ms": MIDNIGHT_MS + 9000}]
    )


def test_a_slice_that_comes_back_short_fails_and_closes_its_view():
    calls, complete = [], make_fake_transport(INDEX)

    def forgetful(log_kind: str, method: str, path: str, body: dict | None) -> dict:
        calls.append((method, path))
        if body and "search_after" in body:
            return {"hits": {"hits": []}}
        return complete(log_kind, method, path, body)

    client = IndexClient(forgetful, web_index="logs-*", page_size=4, first_pause=0)
    with pytest.raises(IndexUnavailable, match="returned 4 of 31 hits"):
        list(client.read([make_initial_slice_batch()]))
    assert (calls[0], calls[-1]) == (
        ("POST", "logs-*/_pit?keep_alive=10m"),
        ("DELETE", "_pit"),
    )


def test_a_busy_rule_is_split_into_slices():
    client = IndexClient(make_fake_transport(INDEX), slice_hits=10, first_pause=0)
    assert [len(slices) for slices in client.split([make_initial_slice_batch()])] == [4]


def test_retries_are_bounded():
    calls = []
    client = IndexClient(
        lambda *call: calls.append(call) or {"timed_out": True}, first_pause=0
    )
    with pytest.raises(IndexUnavailable):
        client.search("web", {})
    assert len(calls) == client.attempts


def test_http_requests_carry_the_login(monkeypatch):
    sent = []
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        lambda request, **_: sent.append(request) or io.BytesIO(b"{}"),
    )
    transport = HttpTransport(
        "https://web.example/", "https://ftp.example", *CREDENTIALS
    )
    assert transport("ftp", "POST", "ftplogs*/_search", {"size": 1}) == {}
    assert sent[0].full_url == "https://ftp.example/ftplogs*/_search"
    assert (
        base64.b64decode(sent[0].get_header("Authorization").split()[1])
        == b"ann:sesame"
    )
    assert "sesame" not in repr(transport)


@pytest.mark.parametrize(
    "status, failure", [(401, RuntimeError), (503, IndexUnavailable)]
)
def test_only_passing_http_errors_are_worth_a_retry(monkeypatch, status, failure):
    def refuse(request, **_):
        raise urllib.error.HTTPError(request.full_url, status, "no", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    with pytest.raises(failure, match=str(status)):
        HttpTransport("https://web.example", "", *CREDENTIALS)(
            "web", "POST", "_search", {}
        )


def test_reading_an_exported_index(spark, tmp_path):
    write_text_file(
        tmp_path, "dump.json", (line := json.dumps(web(7, MIDNIGHT_MS))) + "\n\n"
    )
    assert read_exported_hits(spark, str(tmp_path), "web").drop("digest").collect() == [
        ("web", 7, "2025-02-28T00:00:00+00:00", "example.org", "/a/", None, None, line)
    ]
