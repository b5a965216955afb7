import random
import re
from itertools import combinations

import numpy as np
import pytest

from accesslens.llm import bloom, golay
from accesslens.llm.simhash import (
    drop_near_duplicates,
    keep_first_per_group,
    link_fingerprints,
    simhash_groups,
)
from tests.llm.brute_force import hamming_groups, simhash
from tests.llm.support import edge_case_texts, prose, table
from tests.support import to_multiset, explain_plan


def test_every_word_has_one_or_six_codewords_within_four_bits():
    shifted = np.arange(4096) << golay.CHECK_BITS
    codewords = shifted | golay.compute_syndromes(shifted)
    words = np.random.default_rng(0).integers(1 << golay.CODEWORD_BITS, size=500)
    expected = np.argwhere(np.bitwise_count(words[:, None] ^ codewords) <= 4)
    rows, indices = golay.GolayDecoder().nearby(words)
    assert sorted(zip(rows, indices)) == list(map(tuple, expected))
    assert set(np.bincount(rows)) == {1, 6}


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_fingerprints_within_hamming_distance_share_bucket_key(distance):
    bit_positions = range(64) if distance < 4 else range(0, 64, 2)
    error_masks = [
        sum(1 << bit for bit in bits) for bits in combinations(bit_positions, distance)
    ]
    left = np.random.default_rng(1).integers(
        2**64, size=len(error_masks), dtype=np.uint64
    )
    right = left ^ np.array(error_masks, np.uint64)
    matched = set()
    decoder = golay.GolayDecoder()
    for layout in golay.build_key_layouts(distance):
        (left_rows, left_keys), (right_rows, right_keys) = (
            layout.keys(s, decoder) for s in (left, right)
        )
        left_row_keys = left_keys + (left_rows << 20).view("u8")
        right_row_keys = right_keys + (right_rows << 20).view("u8")
        matched.update(left_rows[np.isin(left_row_keys, right_row_keys)].tolist())
    assert len(matched) == len(error_masks)


def test_fingerprints_and_groups_match_brute_force(spark):
    long_text = prose(7, 900)
    texts = [
        *edge_case_texts(),
        long_text,
        long_text.upper(),
        long_text + " more",
        "äb TWO",
        *map(prose, range(40)),
    ]
    fingerprints = {n: simhash(text) for n, text in enumerate(texts)}
    rows = simhash_groups(table(spark, enumerate(texts))).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert {row.doc_id: row.component_id for row in rows} == hamming_groups(
        fingerprints
    )
    assert (
        hamming_groups(fingerprints)[12] == 10 and hamming_groups(fingerprints)[2] == 0
    )


@pytest.mark.parametrize("bucket_rows", [16, 1024])
def test_finds_all_links_in_skewed_buckets(spark, bucket_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rng = random.Random(2)
    base = rng.getrandbits(64) - 2**63
    fingerprints = dict(
        enumerate([base ^ rng.getrandbits(20) for _ in range(500)] + [base] * 200)
    )
    fingerprints_df = table(
        session, fingerprints.items(), "doc_id bigint, fingerprint bigint"
    )
    rows = link_fingerprints(fingerprints_df, bucket_rows=bucket_rows).collect()
    expected = hamming_groups(fingerprints)
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert 100 < len(set(expected.values())) < 450


def test_links_rows_with_same_id_when_neither_is_first_in_group(spark):
    rows = [(1, 0), (5, 0), (5, -1), (2, -1), (7, 0xFFFF)]
    linked_df = link_fingerprints(
        table(spark, rows, "doc_id bigint, fingerprint bigint")
    )
    assert to_multiset(linked_df) == to_multiset(
        (n, bits, 7 if n == 7 else 1) for n, bits in rows
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [
        (5, prose(1), "a", 0),
        *[(3, prose(1), "b", 1)] * 2,
        (None, prose(1), None, 2),
    ]
    rows += [(8, None, "c", 3), (9, "", "d", 4), (4, prose(2), "e", None)]
    docs = table(
        spark, rows, "doc_id bigint, text string, component_id string, place int"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and to_multiset(
        deduped_df
    ) == to_multiset([rows[1], rows[3], rows[4], rows[6]])


@pytest.mark.parametrize(
    "max_blocks, moved", [(1 << 20, range(500, 600)), (1, range(4900, 5001))]
)
def test_shuffles_only_candidates_and_saturated_bloom_filter_loses_no_rows(
    no_broadcast, monkeypatch, max_blocks, moved
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    ids = no_broadcast.range(5000)
    groups = ids.selectExpr("id AS doc_id", "if(id % 10 = 9, 0, id) AS component_id")
    deduped_df = keep_first_per_group(
        ids.selectExpr("int(id) AS doc_id", "string(id) AS text"), groups
    )
    assert to_multiset(deduped_df) == to_multiset(
        (n, str(n)) for n in range(5000) if n % 10 != 9
    )
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", explain_plan(deduped_df)
    )
    assert int(max(map(float, shuffle_row_counts))) in moved


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
