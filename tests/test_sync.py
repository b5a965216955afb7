"""Tests for wide table sync and store maintenance."""

from datetime import date, datetime, timedelta

import pytest

from accesslens import schemas
from accesslens.operators.entries import sound
from accesslens.operators.star import daily_request_stats
from accesslens.plans import maintenance
from accesslens.plans.load import load_files
from accesslens.plans.merge import merge_stores
from accesslens.plans.progress import stopping_after
from accesslens.plans.repair import repair_parameters
from accesslens.sources.store import Store
from accesslens.sources.table import Table
from tests.support import to_multiset, column, entry, staged

DAY = date(2025, 2, 28)
NOON = datetime(2025, 2, 28, 12)


@pytest.fixture
def star(snapshot):
    """Twenty paths requested at noon; the first repeats in the same millisecond and on prior days."""
    timestamps = [
        NOON + timedelta(microseconds=400),
        *(NOON - timedelta(days=n) for n in (1, 2, 3)),
    ]
    return snapshot(
        resources=[(1, "A")],
        countries=[(1, "France")],
        endpoints=[(n, f"/{n}", 1) for n in range(20)],
        requests=[(n, DAY, 1, n, NOON, None) for n in range(20)]
        + [(-n, ts.date(), 1, 0, ts, 1) for n, ts in enumerate(timestamps, 1)],
        request_params=[(2, 5, DAY, "a", None), (1, 5, DAY, "a", "old")],
        staged_files=[
            staged(
                "2025/02/28/A/a.json", entry("2025-02-28", "/1"), entry(str(NOON), "/2")
            ),
            staged("2025/02/28/B/a.json", entry("2024-05-05", "/1", "Peru")),
        ],
    )


def test_incremental_daily_stats_match_full_recompute(spark, star, work):
    table = maintenance.daily_stats_table(work / "daily")
    maintenance.write_daily_stats(star, table)
    before = table.current_folders()
    for _ in range(2):
        maintenance.merge_staged_requests(star, sound(star.entries()), table)
    rewritten = dict(table.current_folders().items() - before.items())
    assert rewritten.keys() == {"2024-05-05", "2025-02-28"}

    store = Store(spark, work / "store", base=star)
    load_result = load_files(star.files(), store)
    assert to_multiset(table.read()) == to_multiset(daily_request_stats(store.read()))
    maintenance.write_daily_stats(store.read(), table, load_result.added.requests.dates)
    assert to_multiset(table.read()) == to_multiset(daily_request_stats(store.read()))


@pytest.mark.parametrize(
    "resources, requests, params", [(["unknown"], 22, 2), (["A"], 0, 0)]
)
def test_purge_is_idempotent(spark, star, work, resources, requests, params):
    target = Store(spark, work)
    for _ in range(2):
        maintenance.purge(star, target, date(2025, 2, 27), resources)
    row_counts = [target.table(name).read().count() for name in schemas.STORE_SCHEMAS]
    assert row_counts == [1, 1, 20, requests, params]


@pytest.fixture
def other_star(snapshot):
    """A store whose surrogate keys conflict with those of `star`, with one request in common."""
    return snapshot(
        resources=[(1, "B"), (2, "A"), (3, "unused")],
        countries=[(1, "Peru")],
        endpoints=[(1, "/new", 1), (2, "/5", 2)],
        requests=[(5, DAY, 1, 1, NOON, 1), (1, DAY, 2, 2, NOON, 1)],
        request_params=[
            (2, 5, DAY, "b", "last"),
            (1, 5, DAY, "b", "old"),
            (3, 1, DAY, "c", "x"),
        ],
    )


def test_copy_with_conflicting_ids_fails_without_writing(spark, star, other_star, work):
    with pytest.raises(ValueError, match="merge the stores instead"):
        maintenance.copy_star(other_star, Store(spark, work, base=star))
    assert work.names() == []


def test_repair_only_rewrites_parameters_that_match_no_source_hit(
    spark, snapshot, work
):
    urls = ["/0?a=1", "/0?a=2&b=3", "/1?a=1", "/1?a=2", "/2?a=1", "/3", "/4?a=1"]
    stored_params = [(1, "1"), (2, None), (3, "stray"), (4, "1"), (4, "1")]
    data = snapshot(
        resource_config=[("A", "h", ["/*"])],
        web_hits=[(n, str(NOON), "h", url, None, NOON) for n, url in enumerate(urls)],
        resources=[(1, "A")],
        endpoints=[(n, f"/{n}", 1) for n in range(5)],
        requests=[(n, DAY, 1, n, NOON, None) for n in range(5)],
        request_params=[
            (n, request, DAY, "a", value)
            for n, (request, value) in enumerate(stored_params)
        ],
    )
    target = Store(spark, work / "repaired")
    with stopping_after(2) as stop:
        repair_parameters(data, data.routed(), target, stop)
    assert sorted(repair_parameters(data, data.routed(), target).collect()) == [
        (0, DAY, 0, 2, '{"a":"2","b":"3"}'),
        (2, DAY, 1, 1, '{"a":"1"}'),
        (4, DAY, 2, 1, '{"a":"1"}'),
    ]
    repaired = data.replace(request_params=target.read().request_params)
    assert (
        len(set(column(repaired.request_params, "param_id")))
        == repaired.request_params.count()
        == 6
    )
    assert repair_parameters(
        repaired, data.routed(), Store(spark, work / "again")
    ).isEmpty()
