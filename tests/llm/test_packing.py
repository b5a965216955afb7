import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from accesslens.llm import tokens
from accesslens.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_pieces,
)
from accesslens.llm.tokens import tokenize_pieces
from tests.llm.support import edge_case_texts, prose, table
from tests.support import to_multiset


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def min_bin_count(lengths: list[int], capacity: int, bins: tuple[int, ...] = ()) -> int:
    if not lengths:
        return len(bins)
    first, *rest = lengths
    options = [(*bins[:i], b + first, *bins[i + 1 :]) for i, b in enumerate(bins)] + [
        (*bins, first)
    ]
    return min(
        min_bin_count(rest, capacity, option)
        for option in options
        if max(option) <= capacity
    )


def count_sequences(rows, capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and within `capacity`."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 23), min_size=1, max_size=7), st.sampled_from([23, 24]))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bin_ids, _ = best_fit_decreasing(np.array(lengths), capacity)
    bound = bin_count_lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= bound
        <= min_bin_count(lengths, capacity)
        <= len(set(bin_ids))
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([34] * 10), 100) == 5
    assert bin_count_lower_bound(np.array([80] * 5 + [25] * 4), 100) == 6


def test_best_fit_assigns_item_to_fullest_bin_that_fits():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 7, 5, 4]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [9, 0, 0, 5])


def test_exchanges_between_partitions_reduce_sequence_count(spark):
    rng = random.Random(6)
    pieces = table(
        spark, [(n, rng.randint(1, 100)) for n in range(1500)], "n int, length int"
    )
    before, after = (
        pack_pieces(pieces, 100, 40, exchanges).collect() for exchanges in (0, 3)
    )
    assert to_multiset(row[:2] for row in after) == to_multiset(pieces)
    assert count_sequences(after, 100) < count_sequences(before, 100)
    assert (
        0 < sum(row.certified for row in before) < sum(row.certified for row in after)
    )


def test_handles_duplicate_null_and_full_pieces_and_column_name_collisions(spark):
    rows = [(4, "mine", "x")] * 5 + [(None, None, None), (0, "", ""), (8, "full", "y")]
    pieces = table(spark, rows, "length int, piece_no string, offset string")
    packed = pack_pieces(pieces, 8).collect()
    assert to_multiset(row[:2] for row in packed) == to_multiset(
        row[:2] for row in rows
    )
    assert count_sequences(packed, 8) == 4 and all(row.certified for row in packed)
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(table(spark, [(9,)], "length int"), 8)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    texts = [
        *edge_case_texts(),
        " a" * 63,
        " a" * 64,
        " a" * 127,
        "a  b \n c\n\n'd 'll é\nf",
        None,
    ]
    docs = [*enumerate(texts), (3, "one"), (None, "no id")]
    expected = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(sorted(range(len(ids), 0, -64))):
            start = max(end - 64, 0)
            expected.append(
                (doc_id, piece, start, end - start, ids[start:end].tobytes())
            )
    df = table(spark, docs).selectExpr("*", "0 AS length")
    assert to_multiset(tokenize_pieces(df, tokenizer_file(name), 64, 2)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("memory", [1000, 1 << 20])
def test_word_caching_and_eviction_do_not_change_token_ids(spark, monkeypatch, memory):
    monkeypatch.setattr(tokens, "_PORTION_BYTES", 500)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", memory)
    rng = random.Random(7)
    fragments = [*"  \n\n\tab1.'é\u00a0\x1c", "'s", "the", "\U0001f600"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = tokenize_pieces(
        table(spark, enumerate(texts)), tokenizer_file(), 999, 2
    ).collect()
    actual = [np.frombuffer(row.ids, "<u4").tolist() for row in sorted(pieces)]
    assert actual == [[*tokenizer.encode(text).ids, 2] for text in texts]


def test_sequences_contain_every_piece_at_its_offset(spark):
    docs = table(spark, [(n, prose(n, n)) for n in range(50)])
    packed = pack_pieces(tokenize_pieces(docs, tokenizer_file(), 64, 2), 64)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for row in packed.collect():
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences.values())


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_pieces(table(spark, []), tokenizer_file(), 64, 2)
        ).collect()
        == []
    )
