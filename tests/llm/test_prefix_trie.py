"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from accesslens.llm.prefix_trie import build_trie
from accesslens.llm.queries import SCHEMAS, trie_report
from tests.llm import brute_force
from tests.llm.support import edge_case_texts, table
from tests.support import to_multiset, explain_plan

TURNS_SCHEMA = SCHEMAS["conversations"]
REPORT_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def generate_branching_conversations(count: int) -> list[tuple]:
    """Generate conversations by extending earlier prefixes, so they branch and end at every depth."""
    rng, conversations = random.Random(3), [[]]
    for _ in range(count):
        base = rng.choice(conversations[-8:])
        new_turns = [
            (rng.choice("ua"), rng.choice(["", "é", "\U0001f331🌱", "yes"]))
            for _ in range(5)
        ]
        conversations.append(
            base[: rng.randint(len(base) // 2, 30)] + new_turns[: rng.randint(0, 5)]
        )
    ids = rng.sample(range(-300_000, 300_000), len(conversations))
    return [
        (n, 2 * i, *turn)
        for n, turns in zip(ids, conversations)
        for i, turn in enumerate(turns)
    ]


@pytest.mark.parametrize("block_turns, segment_turns", [(8, 1000), (3, 7)])
def test_nodes_match_brute_force_across_blocks(
    no_broadcast, block_turns, segment_turns
):
    rows = generate_branching_conversations(120)
    expected = brute_force.trie_nodes(brute_force.ordered_conversations(rows))
    trie = build_trie(
        table(no_broadcast, rows[::-1], TURNS_SCHEMA), None, block_turns, segment_turns
    )
    assert (
        max(depth for _, depth, _, n_convs, *_ in expected if n_convs > 1)
        > 2 * block_turns
    )
    assert to_multiset(trie.nodes.select(*REPORT_COLUMNS)) == to_multiset(
        row[:-1] for row in expected
    )
    assert "spark_grouping_id" in explain_plan(
        trie.nodes
    ) and "Python" not in explain_plan(trie.nodes)


def test_conversations_round_trip_through_trie(spark):
    turns = table(spark, rows := generate_branching_conversations(40), TURNS_SCHEMA)
    trie = build_trie(turns)
    nodes = {row.node: row for row in trie.with_texts(turns).collect()}

    def get_path_turns(node_id) -> list[tuple]:
        node = nodes[node_id]
        return (
            [*get_path_turns(node.parent), (node.role, node.text)] if node.depth else []
        )

    reconstructed = {
        conv_id: get_path_turns(node_id) for conv_id, node_id in trie.ends.collect()
    }
    assert reconstructed == brute_force.ordered_conversations(rows)


def test_handles_edge_case_rows_and_empty_conversations(spark):
    rows = [(n % 5, None, None, text) for n, text in enumerate(edge_case_texts())]
    rows += [(6, 1, "b", "x"), (6, 1, "a", "y"), (6, 1, "a", "x")]
    rows += [(6, None, "", None), (7, 0, "", "")]
    rows += [
        (8, 5, "ab", "c"),
        (9, 5, "a", "bc"),
        (9, 5, "a", "bc"),
        (None, 0, "u", "nobody's"),
    ]
    extra_columns = {
        name: lit("mine") for name in ("node", "position", "turn_0", "slot", "count")
    }
    turns = table(spark, rows, TURNS_SCHEMA).withColumns(extra_columns)
    report_df = trie_report(turns, spark.range(-2, 3).toDF("conv_id"))
    conversations = brute_force.ordered_conversations(rows) | {-2: [], -1: []}
    assert to_multiset(report_df) == to_multiset(brute_force.trie_nodes(conversations))


def test_heavily_duplicated_conversation_is_hashed_in_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    ids = range(-500_000, 500_000, 50)
    turns = session.range(ids.start, ids.stop, ids.step).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'hello' AS text"
    )
    digest = brute_force.sha256_hex(",".join(map(str, ids)))
    assert sorted(
        trie_report(turns).select("depth", "saved_tokens", "ends_sha256").collect()
    ) == [
        (0, 5 * (len(ids) - 1), brute_force.sha256_hex()),
        (1, 5 * (len(ids) - 1), digest),
    ]


def test_empty_input_returns_no_nodes(spark):
    assert trie_report(table(spark, [], TURNS_SCHEMA)).collect() == []
