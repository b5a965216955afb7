import random
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accesslens.llm import sorted_runs
from accesslens.llm.passages import (
    MIN_BYTES,
    SHARD_BYTES,
    _PassageDedupJob,
    remove_duplicate_passages,
)
from accesslens.llm.post import FAN_OUT
from accesslens.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.support import DOCS_SCHEMA, edge_case_texts, prose, table
from tests.support import to_multiset

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"ab" * 40, b"\xff" * 9])
).map(b"".join)


@settings(deadline=None, database=None)
@given(st.binary(max_size=200) | REPETITIVE_BYTES, st.integers(1, 300))
def test_suffix_and_lcp_arrays_match_naive_sort(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    suffixes = [text[i:] for i in suffix_array]
    expected_lcp = [
        min(len(commonprefix(pair)), limit) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == expected_lcp


def test_suffix_array_handles_shard_too_large_for_packed_sort_keys():
    half = np.random.default_rng(0).integers(256, size=1_100_000, dtype=np.uint8)
    data = np.concatenate([half.reshape(-1, 20), half.reshape(-1, 20)[::-1]]).ravel()
    suffix_array = build_suffix_array(data)
    text = data.tobytes()
    prefixes = [text[i : i + 60] for i in suffix_array[:50_000]]
    assert prefixes == sorted(prefixes) and len(np.unique(suffix_array)) == len(data)


@pytest.mark.parametrize("width, shard_bytes", [(50, 1 << 20), (50, 1500), (7, 3000)])
def test_dedup_matches_brute_force_within_and_across_shards(spark, width, shard_bytes):
    rng, source_text = random.Random(3), prose(0, 500)

    def sample_passage() -> str:
        start = rng.randrange(len(source_text))
        size = rng.choice([20, 43, 44, 45, 46, 50, 90, 400])
        return source_text[start : start + size] * rng.randint(1, 2)

    docs = [
        (n, "|".join(sample_passage() for _ in range(5)))
        for n in rng.sample(range(-50, 900), 70)
    ]
    actual = remove_duplicate_passages(table(spark, docs), width, shard_bytes)
    assert to_multiset(actual) == to_multiset(remove_repeated_spans(docs, width))


@pytest.mark.parametrize("width, fan_out", [(50, 3), (1, 4)])
def test_multi_hop_merge_matches_brute_force(spark, width, fan_out):
    docs = [
        (n // 2, f"{prose(n, n % 23)} {prose(-(n % 9), 20) * (n % 3)} {n}")
        for n in range(90)
    ]
    docs += [(None, prose(-1, 20)), (40, prose(-2, 20) * 30)]
    actual = remove_duplicate_passages(table(spark, docs), width, 1000, fan_out)
    assert to_multiset(actual) == to_multiset(remove_repeated_spans(docs, width))


def test_deduplicates_passage_repeated_in_thousands_of_contexts(spark):
    randrange = random.Random(4).randrange
    passage = "all rights reserved by the people who invented this"
    docs = [
        (n, f"{randrange(3000)}{passage[: 44 + n % 8]}{randrange(30)}")
        for n in range(9000)
    ]
    actual = remove_duplicate_passages(table(spark, docs), shard_bytes=40_000)
    assert to_multiset(actual) == to_multiset(remove_repeated_spans(docs))


def test_result_is_independent_of_row_order_in_each_stage(spark):
    # Row order after a shuffle is nondeterministic on a cluster. Simulate this by permuting the
    # rows on every read.
    session = spark.newSession()
    session.conf.set("spark.sql.exchange.reuse", "false")
    docs = [
        (n // 2, f"{prose(n, n % 23)} {prose(-(n % 9), 20)} {n}") for n in range(120)
    ]
    df = table(session, docs).mapInArrow(
        lambda batches: (
            b.take(np.random.default_rng().permutation(len(b))) for b in batches
        ),
        DOCS_SCHEMA,
    )
    assert to_multiset(remove_duplicate_passages(df, shard_bytes=4000)) == to_multiset(
        remove_repeated_spans(docs)
    )


@pytest.mark.parametrize("shard_bytes", [200, 3000])
def test_deduplicates_across_segments_of_documents_longer_than_a_shard(
    spark, shard_bytes
):
    base, other = prose(7, 1500), prose(8, 900)
    edited = "#".join(base[i : i + 40 + i % 37] for i in range(0, len(base), 61))
    docs = [
        (1, base[700:830]),
        (2, base),
        (3, edited),
        (4, base + other),
        (5, other[-60:]),
    ]
    docs += [
        (3, edited),
        (3, other[::-1]),
        (None, other),
        (None, other),
        (None, prose(9, 700)),
    ]
    actual = remove_duplicate_passages(table(spark, docs), shard_bytes=shard_bytes)
    assert to_multiset(actual) == to_multiset(remove_repeated_spans(docs))


def test_handles_input_with_only_long_documents(spark):
    docs = [(2, prose(1, 400)), (1, prose(1, 300))]
    actual = remove_duplicate_passages(table(spark, docs), shard_bytes=1000)
    assert to_multiset(actual) == to_multiset(remove_repeated_spans(docs))


def remove_repeats_locally(shards: list[list[tuple]]) -> list[bytes]:
    """Return each document's remaining bytes, running the steps in-process to allow patching."""
    job = _PassageDedupJob(MIN_BYTES, SHARD_BYTES, len(shards), FAN_OUT)

    def shuffle(outputs: list[pa.Table]) -> dict[int, pa.Table]:
        rows = pa.concat_tables(outputs)
        keys = rows["stop"].to_numpy()
        return defaultdict(
            lambda: rows[:0], {int(n): rows.filter(keys == n) for n in set(keys)}
        )

    tables = [
        pa.Table.from_pylist(
            [{"doc_id": i, "content": t.encode(), "shard": n} for i, t in docs]
        )
        for n, docs in enumerate(shards)
    ]
    anchors = shuffle([job.list_anchors(rows) for rows in tables])
    shared = shuffle([job.share_anchors(bundles) for bundles in anchors.values()])
    buckets = shuffle(
        [job.sort_shard(n, rows, shared[n]) for n, rows in enumerate(tables)]
    )
    reports = shuffle(
        [job.merge_bucket(n, runs.to_batches()) for n, runs in buckets.items()]
    )
    deduped = pa.concat_tables(
        job.cut_documents(rows, reports[n]) for n, rows in enumerate(tables)
    )
    return deduped["kept"].to_pylist()


def test_cross_shard_duplicates_are_found_only_by_binary_search(monkeypatch):
    shards = [
        [(n, prose(n % 3, 90)), (n + 50, prose(n % 3, 40) + prose(9))] for n in range(9)
    ]
    docs = [doc for shard in shards for doc in shard]
    assert sorted(remove_repeats_locally(shards)) == sorted(
        row[-1] for row in remove_repeated_spans(docs)
    )

    def no_match_stub(run, queries):
        return np.zeros(len(queries), int), np.zeros(len(queries), bool)

    monkeypatch.setattr(sorted_runs, "binary_search", no_match_stub)
    deduped_per_shard = sorted(
        row[-1] for shard in shards for row in remove_repeated_spans(shard)
    )
    assert sorted(remove_repeats_locally(shards)) == deduped_per_shard
    assert deduped_per_shard != sorted(row[-1] for row in remove_repeated_spans(docs))


def test_handles_edge_case_rows(spark):
    docs = [
        *enumerate(edge_case_texts()),
        (20, "x" * 49),
        (21, "x" * 50),
        (22, "y" * 30),
        (23, "y" * 30),
    ]
    docs += [
        (30, prose(5)),
        (30, prose(5)),
        (None, prose(5)),
        (None, prose(6)),
        (31, "é" * 99),
    ]
    df = table(spark, docs).selectExpr("*", "1 AS shard", "2 AS content", "3 AS kept")
    assert to_multiset(
        remove_duplicate_passages(df, shard_bytes=20_000)
    ) == to_multiset(remove_repeated_spans(docs))


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_input_without_text(spark, docs):
    assert to_multiset(remove_duplicate_passages(table(spark, docs))) == to_multiset(
        remove_repeated_spans(docs)
    )
