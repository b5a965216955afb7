"""Tests for model accuracy on held-out and synthetic data."""

from datetime import date, datetime, timedelta
from random import Random

import pytest

from accesslens.models.audiences import country_usage_clusters
from accesslens.models.automation import label_requests, exclude_automated_traffic
from accesslens.models.forecast import daily_traffic_forecast
from accesslens.models.gaps import gap_day_estimates
from accesslens.queries import estimates
from accesslens.sources.snapshot import Snapshot
from tests.support import to_multiset, records, write_snapshot

START = datetime(2025, 1, 1)


def requests(counts: dict[tuple[int, int], int]) -> list[tuple]:
    """Build request rows from counts per (resource, day), using the day offset as country ID."""
    keys = [key for key, count in counts.items() for _ in range(count)]
    return [
        (n, START.date() + timedelta(days=day), resource_id, n, START, day)
        for n, (resource_id, day) in enumerate(keys)
    ]


def test_forecast_beats_mean_baseline_on_held_out_days(spark, folders):
    rows = estimates.daily_traffic_forecast(spark, folders["sf0.1"]).collect()
    forecast_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert forecast_error <= 0.5 * sum(abs(row.baseline - row.actual) for row in rows)


def test_forecast_does_not_leak_future_data(spark, folders):
    star = Snapshot(spark, folders["sf0.001"])
    train_range = (date(2024, 11, 1), date(2025, 2, 14))
    train_data = star.replace(
        requests=star.requests.filter("request_date <= '2025-02-14'")
    )
    forecasts = [
        to_multiset(daily_traffic_forecast(data, *train_range).drop("actual"))
        for data in (star, train_data)
    ]
    assert forecasts[0] == forecasts[1]


def test_resource_suggestions_are_accurate_on_held_out_paths(spark, folders):
    suggestions_df = estimates.suggest_resource_for_unrouted(spark, folders["sf0.1"])
    labeled = suggestions_df.filter("stored_resource IS NOT NULL").collect()
    assert len(labeled) >= 100
    assert sum(
        row.suggested_resource == row.stored_resource for row in labeled
    ) >= 0.9 * len(labeled)


def test_gaps_are_imputed_transitively_but_not_across_disconnected_resources(snapshot):
    # Resource 1 is linked to day 1 only via resources 2 and 3; resource 4 has no shared days.
    counts = {(1, 0): 1, (1, 2): 7, (2, 0): 10, (2, 4): 20, (3, 4): 2, (3, 1): 300}
    counts |= {(4, 3): 5, (4, 5): 5}
    star = snapshot(
        resources=[(n, f"r{n}") for n in range(5)], requests=requests(counts)
    )
    actual = {
        (name, day.day - 1): value
        for name, day, value in gap_day_estimates(star).collect()
    }
    assert actual == pytest.approx(
        {("r1", 1): 300, ("r2", 1): 3000, ("r2", 2): 70, ("r3", 2): 7}
    )


def test_identical_profiles_share_a_cluster_on_small_input(snapshot):
    counts = {(1, 0): 1, (2, 0): 2, (1, 1): 3, (2, 1): 6, (1, 2): 4}
    star = snapshot(countries=[(0, "a"), (1, "b"), (2, "c")], requests=requests(counts))
    a, b, c = sorted(country_usage_clusters(star).collect())
    assert a.cluster_no == b.cluster_no == 1 - c.cluster_no
    assert max(a.distance, b.distance, c.distance) < 1e-12


def test_clustering_raises_when_not_converged(spark, folders):
    with pytest.raises(RuntimeError, match="did not settle"):
        country_usage_clusters(Snapshot(spark, folders["sf0.001"]), max_iterations=1)


def test_resource_suggestion_uses_longest_prefix_match_at_any_depth(spark, tmp_path):
    prefix = "/a" * 700
    paths = [
        (f"{prefix}/x/y/old", 2),
        (f"{prefix}/y/x/one", 1),
        (f"{prefix}/y/x/two", 1),
    ]
    data_dir = write_snapshot(
        tmp_path,
        resources=[(1, "LARGE"), (2, "SMALL")],
        endpoints=[(n, *path) for n, path in enumerate(paths)],
        web_hits=[(1, "2025-01-01", "h", f"{prefix}/x/y/new", None, START)],
    )
    suggestion = estimates.suggest_resource_for_unrouted(spark, data_dir).first()
    assert suggestion.suggested_resource == "SMALL"


def test_clusters_do_not_depend_on_partitioning(spark, folders):
    star = Snapshot(spark, folders["sf0.001"])
    repartitioned = star.replace(requests=star.requests.repartition(7))
    assert to_multiset(country_usage_clusters(star)) == to_multiset(
        country_usage_clusters(repartitioned)
    )


def test_detects_synthetic_monitors_and_crawlers(snapshot):
    rng, events = Random(3), []
    for day in range(20):
        events += [("monitor", day, hour, 0, hour % 2) for hour in range(24)]
        for country, start_hour in ((0, 7), (1, 18)):
            hours = [(start_hour + rng.randrange(14)) % 24 for _ in range(150)]
            events += [
                ("human", day, hour, rng.randint(1, 30), country) for hour in hours
            ]
    events += [("crawler", 5, 3, endpoint, None) for endpoint in range(1, 80)]
    events += [("crawler", 9, 4, endpoint, 2) for endpoint in range(1, 40)]
    timestamps = [
        START + timedelta(days=day, hours=hour) for _, day, hour, *_ in events
    ]
    star = snapshot(
        requests=[
            (n, timestamps[n].date(), 1, endpoint, timestamps[n], country)
            for n, (*_, endpoint, country) in enumerate(events)
        ]
    )
    labels = {
        row["request_id"]: row["traffic"] for row in records(label_requests(star))
    }
    assert labels == {n: label for n, (label, *_) in enumerate(events)}
    assert exclude_automated_traffic(star).requests.count() == 20 * 2 * 150
