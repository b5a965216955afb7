import numpy as np
import pytest

from accesslens.llm.quality import (
    COUNT_COLUMNS,
    filter_quality,
    fit_log_ratios,
    score_quality,
)
from tests.llm.brute_force import likelihood_ratios, text_counts
from tests.llm.support import edge_case_texts, prose, table, words
from tests.support import to_multiset, column, explain_plan

CLEAN_DOCS = [(n, prose(n, 200)) for n in range(600)]
# Synthetic, intentionally corrupted text.
JUNK_DOCS = [
    (600 + n, sep.join(words(prose(n + 600))))
    for n, sep in enumerate([" | ", "$$$ "] * 30)
]


def ids(spark, values):
    return table(spark, [(n,) for n in values], "doc_id bigint")


def test_counts_match_brute_force_on_edge_case_texts(spark):
    texts = [
        *edge_case_texts(),
        "a b c d e " * 3,
        "a a a a a a",
        "x\n\nx\n \n \nx\r\nx",
        "<#*$%&|>!",
    ]
    texts += ["a b c", "d e", "a b c", "d e", "a b c d e", "a b c d e"]
    rows = (
        score_quality(table(spark, enumerate(texts)), np.zeros(8))
        .sort("doc_id")
        .collect()
    )
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == list(
        map(text_counts, texts)
    )
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert not any(row.kept for row in rows[:5])


@pytest.mark.parametrize("others, failed", [(39, True), (40, False)])
def test_repetition_threshold_allows_exactly_20_percent(spark, others, failed):
    text = " ".join(["a b c d e", *(f"w{n}" for n in range(others)), "a b c d e"])
    row = score_quality(table(spark, [(1, text)]), np.zeros(8)).first()
    assert (row.n_repeat_words, row.base_failed, row.kept) == (10, failed, not failed)


def test_drops_junk_and_keeps_clean_documents_with_partial_labels(spark):
    docs = table(spark, CLEAN_DOCS + JUNK_DOCS)
    assert all(text_counts(text)[4] == 0 for _, text in JUNK_DOCS[1::2])
    filtered_df = filter_quality(docs, ids(spark, [*range(300), *range(9), None]))
    assert column(filtered_df, "doc_id") == list(range(600))


def test_rare_words_do_not_penalize_unlabelled_documents_in_small_corpus(spark):
    texts = [
        " ".join(f"the word{n}x{i} of rare{n}y{i}" for i in range(40))
        for n in range(900)
    ]
    filtered_df = filter_quality(table(spark, enumerate(texts)), ids(spark, range(300)))
    assert filtered_df.count() == 900


def test_model_is_independent_of_partition_count(spark):
    trusted_ids = ids(spark, range(99))
    log_ratios = [
        fit_log_ratios(table(spark, CLEAN_DOCS, partitions=n), trusted_ids)
        for n in (1, 5)
    ]
    assert np.array_equal(*log_ratios) and log_ratios[0].any()


def test_falls_back_to_base_rules_without_trusted_documents(spark):
    rows = [
        (None, prose(1), "mine", 1),
        (2, None, None, None),
        *[(3, prose(3), "x", 2)] * 2,
    ]
    docs = table(
        spark, rows, "doc_id bigint, text string, kept string, `row.Score` int"
    )
    filtered_df = filter_quality(docs, ids(spark, []))
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df
    ) == to_multiset([rows[0], *rows[2:]])
    scored_df = score_quality(docs, np.zeros(8))
    assert scored_df.columns.count("kept") == 1 and "Exchange" not in explain_plan(
        scored_df
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_quality(table(spark, []), ids(spark, [])).collect() == []


def test_scores_match_brute_force_without_ngram_hash_collisions(spark):
    rows = [
        (n, " ".join(words(text)[:25] * 4))
        for n, text in CLEAN_DOCS[:4] + JUNK_DOCS[:2]
    ]
    docs = table(spark, rows)
    texts = [text for _, text in rows]
    scored_df = score_quality(
        docs, fit_log_ratios(docs, ids(spark, range(3)), buckets=1 << 21)
    )
    scores = [row.score for row in scored_df.sort("doc_id").collect()]
    assert scores == pytest.approx(likelihood_ratios(texts, texts[:3]))
