"""Tests for updating and repairing existing tables. All corrupt data here is synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest

from accesslens import schemas
from accesslens.operators.entries import LoadRules
from accesslens.plans.maintenance import copy_star
from accesslens.plans.progress import stopping_after
from accesslens.plans.restore import restore_from_wide
from accesslens.plans.salvage import salvage
from accesslens.queries.loading import added_requests
from accesslens.sources.store import Store
from tests.support import to_multiset, column

DAY = date(2025, 2, 28)
NOON = datetime(2025, 2, 28, 12)
EVE, OLD = date(2025, 2, 27), date(2025, 1, 1)
RULES = LoadRules(years=(2024, 2027))


def data_files(directory) -> set:
    return {(path.name, path.read_bytes()) for path in directory.rglob("*.parquet")}


def test_restore_resumes_after_interruption_and_is_idempotent(spark, snapshot, work):
    wide_rows = [
        (1, DAY, NOON, "A", "/stored?x=1", "Peru", '{"x":"1"}'),
        (2, DAY, NOON, "B", "/lost?a=1", "Peru", '{"a":"1"}'),
        (
            3,
            DAY,
            NOON,
            "B",
            "/lost",
            "Unknown",
            '{"b": "1", "\\u0061": null, "b": "2"}',
        ),
        (4, date(2031, 1, 1), NOON, "B", "/future", "", "{}"),
    ]
    data = snapshot(
        resources=[(1, "A")],
        endpoints=[(1, "/stored", 1)],
        requests=[(1, DAY, 1, 1, NOON + timedelta(microseconds=999), None)],
        wide_requests=wide_rows,
    )
    store = Store(spark, work, base=data, rules=RULES)
    with stopping_after(3) as stop:
        restore_from_wide(data.table("wide_requests"), store, stop)
    assert restore_from_wide(data.table("wide_requests"), store).requests.count == 0
    (restored_row,) = added_requests(store).collect()
    assert restored_row == ("B", "/lost", DAY, NOON, None, '{"a":null,"b":"2"}')
    assert store.quarantine.read()["pos", "reason"].collect() == [(4, "out_of_range")]


def test_salvage_enforces_all_constraints_and_cascades(spark, snapshot, work):
    corrupt_data = snapshot(
        resources=[(1, None), (1, "A"), (2, "A"), (3, "x" * 101), (None, "B")],
        countries=[(1, "A"), (2, "x" * 256)],
        endpoints=[(1, "/", 1), (2, "/", 1), (3, "/b", 2)],
        requests=[
            (1, DAY, 1, 3, NOON, 1),
            (2, DAY, 1, 1, NOON, 2),
            (3, DAY, 1, 1, NOON, 1),
        ],
        request_params=[
            (1, 2, DAY, "a", None),
            (2, 2, DAY, "a", "v"),
            (3, 3, DAY, "a", "v"),
        ],
    )
    first, second = (Store(spark, work / name, rules=RULES) for name in "ab")
    violations = salvage(corrupt_data, first).collect()
    assert to_multiset(row[:3] for row in violations) == to_multiset(
        [("resources", 1, "repeated_id"), ("resources", 2, "repeated_key")]
        + [("resources", 3, "too_long"), ("resources", None, "null_field")]
        + [("countries", 2, "too_long"), ("endpoints", 2, "repeated_key")]
        + [("endpoints", 3, "dangling"), ("requests", 1, "dangling")]
        + [("requests", 2, "country_cleared"), ("requests", 3, "repeated_key")]
        + [("request_params", 3, "dangling")]
    )
    assert {"resource_id": 1, "resource_name": None} in [
        json.loads(row.raw) for row in violations
    ]
    assert first.read().requests.collect() == [(2, DAY, 1, 1, NOON, None)]
    assert salvage(first.read(), second).isEmpty()
    assert all(
        to_multiset(first.read().table(n)) == to_multiset(second.read().table(n))
        for n in schemas.STORE_SCHEMAS
    )
