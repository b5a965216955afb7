"""Tests for search structures: running totals, q-gram keys, the token index and bucketed facts."""

import re
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import expr

from accesslens.functions.urls import KEEP_UNDERSCORE, PLAIN_SEPARATOR
from accesslens.operators import like_join as matching
from accesslens.operators.range_sums import running_totals, sum_between
from accesslens.operators.search import filter_parameters, ontology_requests, search
from accesslens.operators.star import path_tokens
from accesslens.plans import load
from accesslens.plans.maintenance import copy_star
from accesslens.plans.progress import stopping_after
from accesslens.sources.scratch import Scratch
from accesslens.sources.store import Store
from tests.support import to_multiset, column, entry, explain_plan, staged

DAY = date(2025, 2, 28)
NOON = datetime(2025, 2, 28, 12)


def like_join(spark, paths: list[str], patterns: list[str], by_rarity: bool = True):
    patterns_df = spark.createDataFrame(zip(patterns), "pattern string").coalesce(1)
    patterns_df = patterns_df.withColumn("keys", expr(matching.pattern_keys("pattern")))
    key_sizes = sorted(
        {key.size for row in patterns_df.collect() for key in row["keys"]}
    )
    paths_df = Scratch(spark).save(
        spark.createDataFrame(zip(paths), "path string").coalesce(2)
    )
    return matching.like_join(paths_df, "path", patterns_df, key_sizes, by_rarity)


def test_range_sums_match_brute_force(spark):
    rng = Random(2)
    days = [DAY + timedelta(days=n) for n in range(40)]
    rows = [(n % 2, rng.choice(days[3:-3]), rng.randint(1, 9)) for n in range(50)]
    bounds = [None, *days[::3]]
    queries = [
        (series, start, end)
        for series in range(3)
        for start in bounds
        for end in bounds
    ]
    totals = running_totals(
        spark.createDataFrame(rows, ["id", "day", "n"]), "id", "day", "n"
    )
    joined = spark.createDataFrame(queries, "id int, start date, end date").join(
        totals, "id", "left"
    )

    def brute_force_sum(series: int, start: date | None, end: date | None) -> int:
        series_rows = (row[1:] for row in rows if row[0] == series)
        return sum(n for day, n in series_rows if (start or day) <= day <= (end or day))

    result = joined.select("id", "start", "end", sum_between("start", "end"))
    assert to_multiset(result) == to_multiset(
        (*query, brute_force_sum(*query)) for query in queries
    )


@pytest.mark.parametrize("by_rarity", [True, False])
def test_like_join_matches_brute_force(spark, by_rarity):
    def like_to_regex(pattern: str) -> str:
        wildcards = {"%": ".*", "_": "."}
        parts = re.findall(r"(?s)\\.|.", pattern)
        return "(?s)" + "".join(
            wildcards.get(part) or re.escape(part[-1]) for part in parts
        )

    rng = Random(4)
    fragments = ["/terms", "/ontologies", "a", "🌱", "\n", "%", "_"]
    paths = {
        "".join(rng.choices([*fragments, "\\"], k=rng.randint(0, 6)))
        for _ in range(300)
    }
    fragments += ["%", "\\%", "\\_", "\\\\"]
    patterns = {
        "".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(300)
    }
    expected = [
        (a, b) for a in paths for b in patterns if re.fullmatch(like_to_regex(b), a)
    ]
    assert to_multiset(
        like_join(spark, [*paths], [*patterns] * 2, by_rarity)
    ) == to_multiset(expected)


def test_substring_patterns_produce_few_candidate_pairs(spark, monkeypatch):
    paths = [f"/ols4/{n % 7}/terms/{n * 7919 % 10**5:05}/parents" for n in range(3000)]
    patterns = [f"%{path[7:]}%" for path in paths[:1000]]
    monkeypatch.setattr(
        matching, "lookup", lambda left, right, key, **_: left.join(right, key)
    )
    candidates = set(to_multiset(like_join(spark, paths, patterns)))
    assert set(zip(paths, patterns)) <= candidates and len(candidates) < 2 * len(
        patterns
    )


def test_token_index_stays_in_sync_after_resumed_load_and_copy(spark, snapshot, work):
    files = [
        staged(
            "2025/02/28/OLS/a.json",
            entry(str(NOON), "/new/EFO_1"),
            entry(str(NOON), "/"),
        )
    ]
    data = snapshot(
        resources=[(1, "OLS")], endpoints=[(5, "/efo/efo", 1)], staged_files=files
    )
    store = Store(spark, work, base=data).keep_tokens()
    with stopping_after(load.STEPS.index("endpoints") + 1) as stop:
        load.load_files(data.files(), store, stop)
    load.load_files(data.files(), store)
    lower_ids = snapshot(
        endpoints=[(2, "/old/efo", 1)], requests=[(-1, DAY, 1, 2, NOON, None)]
    )
    copy_star(lower_ids, store, ["endpoints", "requests"])

    star = store.read()
    assert to_multiset(star.tokens(PLAIN_SEPARATOR)) == to_multiset(
        path_tokens(star.endpoints, PLAIN_SEPARATOR)
    )
    assert star.written_tokens(KEEP_UNDERSCORE) is None
    result = search(star, "OLS", ontology_id="efo")
    assert "EqualTo(token,efo)" in explain_plan(
        result
    ) and "endpoint_path" not in explain_plan(result)
    assert result.collect() == [("OLS", 2)]
    assert column(ontology_requests(star, "1 efo"), "endpoint_path") == ["/new/EFO_1"]
