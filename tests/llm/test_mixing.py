import random
from collections import Counter

import pytest
from pyspark.sql.functions import size, split, sqrt

from accesslens.llm.mixing import cyclic_weights, mix_documents, named_weights, plan_mix
from tests.llm.brute_force import redistribute_targets
from tests.llm.support import edge_case_texts, prose, table, words
from tests.support import to_multiset, explain_plan

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, size bigint"
rng = random.Random(5)
SOURCES = (
    ["hot"] * 900 + ["b"] * 90 + ["Z"] * 3 + ["é"] * 200 + [None] * 60 + ["c"] * 25
)
ROWS = [(n, source, rng.randrange(300)) for n, source in enumerate(SOURCES)]
ROWS += [(None, "hot", 70)] * 300 + [(-1, "b", None), (-2, "void", 0)]


def sum_by_key(pairs) -> Counter:
    sums = Counter()
    for key, value in pairs:
        sums[key] += value or 0
    return sums


def test_plan_redistributes_targets_and_meets_every_budget_exactly(spark):
    sizes = sum_by_key(row[1:] for row in ROWS)
    weights = dict(
        zip(["Z", "b", "c", "hot", "void", "é", None], [5, 2, 1, 5, 2, 1, 5])
    )
    targets = redistribute_targets(sizes, weights, sizes.total())
    planned = plan_mix(
        table(spark, ROWS, SIZED_DOCS_SCHEMA), cyclic_weights([5, 2, 1])
    ).collect()
    assert to_multiset(row[:3] for row in planned) == to_multiset(ROWS)
    assert {row.source: row.target for row in planned} == pytest.approx(targets)
    assert {row.source: row.source_size for row in planned} == dict(sizes)
    sampled_sizes = sum_by_key((row.source, row.taken) for row in planned)
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )
    for row in (row for row in planned if row.size):
        epochs = sampled_sizes[row.source] // row.source_size
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    assert (
        max(Counter(r.source for r in planned if r.size and r.taken % r.size).values())
        == 1
    )


def test_sampling_depends_on_seed_but_not_on_partitioning_or_row_order(spark):
    other_spark = spark.newSession()
    other_spark.conf.set("spark.sql.shuffle.partitions", "3")
    baseline, repartitioned, reseeded = (
        to_multiset(
            plan_mix(
                table(session, rows, SIZED_DOCS_SCHEMA), sqrt("source_size"), seed=seed
            )
        )
        for session, rows, seed in (
            (spark, ROWS, 0),
            (other_spark, ROWS[::-1], 0),
            (spark, ROWS, 1),
        )
    )
    assert baseline == repartitioned != reseeded


@pytest.mark.parametrize(
    "weights, taken", [({"a": 1, None: 2}, [30, 60, 0]), ({}, [0, 0, 0])]
)
def test_oversized_total_samples_every_weighted_source_up_to_its_cap(
    spark, weights, taken
):
    docs = table(
        spark, [(1, "a", 10), (2, None, 20), (3, "unnamed", 5)], SIZED_DOCS_SCHEMA
    )
    planned = plan_mix(
        docs.selectExpr("*", "'x' AS Taken"), named_weights(weights), total=10**6
    )
    assert [row.taken for row in planned.sort("doc_id").collect()] == taken


def test_mix_meets_word_targets_without_python_udfs(spark):
    texts = [*edge_case_texts(), *map(prose, range(300))]
    rows = [(n, text, "ab"[n % 2], "mine", n) for n, text in enumerate(texts)]
    docs = table(
        spark, rows, "doc_id bigint, text string, source string, size string, taken int"
    )
    mixed = mix_documents(docs, named_weights({"a": 1, "b": 1}), total=40_002)
    actual = mixed.collect()
    assert mixed.columns == docs.columns and "EvalPython" not in explain_plan(mixed)
    assert sum_by_key((row.source, len(words(row.text))) for row in actual) == {
        "a": 20_001,
        "b": 20_001,
    }
    assert all(
        texts[row.doc_id].startswith(row.text) and row.size == "mine" for row in actual
    )
    assert max(Counter(row.doc_id for row in actual).values()) == 3


def test_mix_matches_plan_when_duplicate_rows_tie_at_cutoff(spark):
    rows = [
        (n % 3 or None, prose(n % 6, 5 + n % 2), [None, "a"][n < 20]) for n in range(60)
    ]
    docs = table(spark, rows, "doc_id bigint, text string, source string")
    weights = named_weights({"a": 2, None: 1})
    planned = plan_mix(
        docs.withColumn("size", size(split("text", " "))), weights
    ).collect()
    mixed = mix_documents(docs, weights).collect()
    expected = sum_by_key(
        ((row.source, row.doc_id), row.taken) for row in planned if row.taken
    )
    assert (
        sum_by_key(((row.source, row.doc_id), len(words(row.text))) for row in mixed)
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(table(spark, [], SIZED_DOCS_SCHEMA), cyclic_weights([1])).collect()
        == []
    )
