"""Prefix trie over conversations, for finding shared prefixes and the savings from reusing them.

Each conversation is split into *blocks* of positional turn-id columns. A single ROLLUP over those
columns aggregates every prefix of every block, and `grouping_id` gives each group's prefix length.
Each block after the first is keyed by its *anchor*, the node where the previous block ended.

A turn id is a 128-bit hash plus the text length. A node id combines the position-hashed turn ids on
its path using XOR and addition, so one prefix sum yields all anchors regardless of conversation
length. Texts are hashed map-side, and common prefixes are aggregated before the shuffle.
"""

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    collect_list,
    count,
    grouping_id,
    row_number,
    shiftright,
    sort_array,
    struct,
)

from accesslens.llm.arrays import Batches
from accesslens.llm.columns import text_or_empty
from accesslens.operators.joins import lookup
from accesslens.operators.ordering import with_position
from accesslens.sources.scratch import Scratch, releasing_scratch

BLOCK_TURNS = 8
SEGMENT_TURNS = 1 << 17

# Maps each id field to the aggregate function that accumulates it along a path.
_ID_PART_AGGREGATES = {"high": "bit_xor", "low": "bit_xor", "chars": "sum"}
_IDS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class Trie:
    """A trie's `nodes`, plus `ends`, which maps each `conv_id` to its terminal `node`.

    Each node has its id (`node`), its `parent`, its `depth`, the id of its `last_turn`, and:

    - `conv_id` and `parent_conv_id`: the minimum member conv_id of the node and of its parent.
    - `n_convs` and `n_children`: the number of member conversations and of child nodes.
    - `n_leaves`: the number of leaves in its subtree, which includes the node itself.
    - `saved_tokens`: the subtree sum of each last turn's length in code points times `n_convs - 1`.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Join each node to the `role` and `text` of its last turn, so shared turns appear once."""
        texts = _with_turn_id(turns).selectExpr(
            "conv_id", "turn_id AS last_turn", "role", "text"
        )
        return lookup(
            self.nodes, texts.distinct(), ["conv_id", "last_turn"], "left", costly=True
        )

    def end_digests(self) -> DataFrame:
        """Return the SHA-256 of the sorted, comma-joined conv_ids ending at each terminal `node`.

        Large groups are serialized in parallel, in chunks by id range. Hashing is sequential, so
        one task then streams a node's chunks in order, holding at most one batch in memory.
        """
        ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
        chunk = shiftright("conv_id", _IDS_PER_CHUNK.bit_length() - 1).alias("chunk")
        return (
            self.ends.groupBy("node", chunk)
            .agg(ids.cast("binary").alias("ids"))
            .repartition("node")
            .sortWithinPartitions("node", "chunk")
            .select("node.*", "ids")
            .mapInArrow(
                _hash_ids_by_node, "high long, low long, chars long, ends_sha256 string"
            )
            .select(struct(*_ID_PART_AGGREGATES).alias("node"), "ends_sha256")
        )


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    block_turns: int = BLOCK_TURNS,
    segment_turns: int = SEGMENT_TURNS,
) -> Trie:
    """Build the prefix trie of `turns` (conv_id, turn, role, text).

    Each distinct prefix of (role, text) turns is a node, with the root at depth 0. A node's
    members are the conversations that start with its prefix. Turns are ordered by `turn`, nulls
    first, with ties broken by role and then text. Null roles and texts are treated as empty, and
    texts are never truncated. Duplicate rows count as separate turns. Rows with a null conv_id are
    dropped, and without any conversations the trie has no root. Other columns are ignored.

    `conv_ids` may list additional conversations that have no turns. Conversations longer than
    `segment_turns` are split across multiple tasks.
    """
    if not 1 <= block_turns <= min(32, segment_turns):
        raise ValueError("block_turns must be from 1 to 32, and at most segment_turns")
    scratch = Scratch(turns.sparkSession)
    with releasing_scratch():
        compacted, order_by, max_turns = _compact_turns(turns)
        layout = _BlockLayout(block_turns, segment_turns, max_turns)
        positioned = with_turn_position(compacted, order_by, max_turns, segment_turns)
        blocks = scratch.save(layout.anchored(layout.blocks(positioned, conv_ids)))
    agg_exprs = (
        "min(conv_id) AS conv_id",
        "count(*) AS n_convs",
        "max(n_turns) AS deepest",
    )
    nodes = scratch.save(layout.roll_up(blocks, *agg_exprs))
    last_blocks = blocks.filter(f"n_turns <= (block + 1) * {block_turns}")
    ends = last_blocks.selectExpr("conv_id", f"{layout.end()} AS node")

    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    # Only shared parents need a lookup: a single-member parent has the same conv_id as its child.
    shared_parents = nodes.filter("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    enriched_nodes = (
        lookup(nodes, shared_parents, "parent", "left")
        .withColumn(
            "parent_conv_id",
            F.expr("if(depth > 0, nvl(parent_conv_id, conv_id), NULL)"),
        )
        .join(_aggregate_subtrees(layout, blocks, nodes, ends), "node")
        .join(child_counts, "node", "left")
    )
    return Trie(enriched_nodes.fillna({"n_children": 0}).drop("deepest"), ends)


def with_turn_position(
    df: DataFrame,
    order_by: list[Column],
    max_turns: int,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Add each row's 0-based `position` within its `conv_id` and the conversation's `group_size`.

    Uses one window partition per conversation if the longest (`max_turns`) fits in a task, and
    numbers rows by range otherwise.
    """
    if max_turns > segment_turns:
        return with_position(df, ["conv_id"], order_by)
    conv_window = Window.partitionBy("conv_id")
    position = row_number().over(conv_window.orderBy(*order_by)).cast("bigint") - 1
    return df.withColumns(
        {"position": position, "group_size": count("*").over(conv_window)}
    )


@dataclass(frozen=True)
class _BlockLayout:
    """Conversation layout with rows of conv_id, n_turns, block, anchor and `width` turn ids."""

    width: int
    segment_turns: int
    longest: int

    @property
    def columns(self) -> list[str]:
        return [f"turn_{i}" for i in range(self.width)]

    @property
    def is_segmented(self) -> bool:
        return self.longest > self.segment_turns

    def blocks(self, positioned: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
        """Pivot turns into blocks, without anchors. Columns past a conversation's end are null."""
        if conv_ids is not None:
            valid_ids = conv_ids.selectExpr("bigint(conv_id) AS conv_id").dropna()
            positioned = positioned.unionByName(valid_ids, allowMissingColumns=True)
        columns = (f"turns[{i}] AS {name}" for i, name in enumerate(self.columns))
        map_entry = (
            f"if(position IS NULL, NULL, struct(position % {self.width}, turn_id))"
        )
        return (
            positioned.groupBy(
                "conv_id", F.expr(f"nvl(position div {self.width}, 0) AS block")
            )
            .agg(
                F.expr("nvl(max(group_size), 0) AS n_turns"),
                F.expr(f"map_from_entries(collect_list({map_entry})) AS turns"),
            )
            .selectExpr("* EXCEPT (turns)", *columns)
        )

    def anchored(self, blocks: DataFrame) -> DataFrame:
        """Add `anchor`: the id prefix sum over prior segments and this segment's prior blocks."""

        def build_sum_sql(window: str = "") -> str:
            return _id(
                *(
                    f"nvl({agg}(own.{part}) {window}, 0)"
                    for part, agg in _ID_PART_AGGREGATES.items()
                )
            )

        def build_prefix_sum_sql(partition_by: str, order_by: str) -> str:
            frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            return build_sum_sql(
                f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"
            )

        segment = f"block * {self.width} div {self.segment_turns} AS segment"
        block_sums = blocks.selectExpr(
            "*", f"{_sum_ids_sql(*self._steps())} AS own", segment
        )
        anchored = block_sums.selectExpr(
            "*", f"{build_prefix_sum_sql('conv_id, segment', 'block')} AS anchor"
        )
        if self.is_segmented:
            segment_prefixes = (
                block_sums.filter(f"n_turns > {self.segment_turns}")
                .groupBy("conv_id", "segment")
                .agg(F.expr(f"{build_sum_sql()} AS own"))
                .selectExpr(
                    "conv_id",
                    "segment",
                    f"{build_prefix_sum_sql('conv_id', 'segment')} AS carried",
                )
            )
            anchored = anchored.join(segment_prefixes, ["conv_id", "segment"], "left")
            anchored = anchored.withColumn(
                "anchor", F.expr(_sum_ids_sql("carried", "anchor"))
            )
        return anchored.drop("own", "segment")

    def end(self) -> str:
        """Return SQL for the node reached from the anchor via the non-null turn-id columns."""
        return _sum_ids_sql("anchor", *self._steps())

    def roll_up(self, blocks: DataFrame, *agg_exprs: str) -> DataFrame:
        """Return each node with its parent, depth, last turn and `agg_exprs` over its members."""
        rollup_df = (
            blocks.selectExpr("*", "struct(block, anchor) AS start")
            .rollup("start", *self.columns)
            .agg(*map(F.expr, agg_exprs), grouping_id().alias("rolled_up"))
        )
        agg_columns = rollup_df.columns[self.width + 1 : -1]
        inverse_delta = _node_id_delta_sql("last_turn", "depth - 1", "-")
        return (
            rollup_df.selectExpr(
                "*", "start.*", f"{self.width} - bit_count(rolled_up) AS turns"
            )
            .selectExpr(
                f"{self.end()} AS node",
                f"block * {self.width} + turns AS depth",
                f"get(array({', '.join(self.columns)}), turns - 1) AS last_turn",
                *agg_columns,
            )
            # Drop the grand total, non-root anchor rows, and prefixes longer than a conversation.
            .filter("last_turn IS NOT NULL OR depth = 0")
            .selectExpr(
                "*",
                f"if(depth > 0, {_sum_ids_sql('node', inverse_delta)}, NULL) AS parent",
            )
        )

    def _steps(self) -> list[str]:
        return [
            _node_id_delta_sql(name, f"block * {self.width} + {i}")
            for i, name in enumerate(self.columns)
        ]


def _aggregate_subtrees(
    layout: _BlockLayout, blocks: DataFrame, nodes: DataFrame, ends: DataFrame
) -> DataFrame:
    """Compute each node's `n_leaves` and `saved_tokens` with a second ROLLUP over its members.

    Each leaf is attributed to its member with the minimum conv_id. A conversation's savings are
    the longest prefix it shares with any smaller conv_id. Within a subtree, the minimum member
    saves nothing, and every other member saves its shared prefix minus the part above the node.
    """
    parent_chars = "nvl(parent.chars, 0)"
    conv_stats = (
        nodes.selectExpr(
            "conv_id", f"{parent_chars} AS shared", "deepest = depth AS leaf"
        )
        .union(ends.selectExpr("conv_id", "node.chars", "false"))
        .groupBy("conv_id")
        .agg(F.expr("min(shared) AS shared"), F.expr("bool_or(leaf) AS leaf"))
    )
    return layout.roll_up(
        (
            lookup(blocks, conv_stats, "conv_id")
            if layout.is_segmented
            else blocks.join(conv_stats, "conv_id")
        ),
        "count_if(leaf) AS n_leaves",
        "sum(shared) - min_by(shared, conv_id) AS by_others",
        "count(*) - 1 AS others",
    ).selectExpr(
        "node", "n_leaves", f"by_others - others * {parent_chars} AS saved_tokens"
    )


def _with_turn_id(turns: DataFrame) -> DataFrame:
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    normalized = turns.select(col("conv_id").cast("bigint"), "turn", role, text)
    turn_id = _id(
        "xxhash64(0, role, text)", "xxhash64(1, role, text)", "bigint(length(text))"
    )
    return normalized.filter("conv_id IS NOT NULL").selectExpr(
        "*", f"{turn_id} AS turn_id"
    )


def _compact_turns(turns: DataFrame) -> tuple[DataFrame, list[Column], int]:
    """Return the turn ids, their sort columns, and the maximum number of turns per conversation.

    Text is retained only as a tie-breaker between different turns with the same turn number.
    """
    scratch = Scratch(turns.sparkSession)
    # A struct join key is null-safe, so rows with a null turn still match.
    keyed_turns = _with_turn_id(turns).selectExpr("*", "struct(conv_id, turn) AS slot")
    compacted = scratch.save(keyed_turns.select("conv_id", "turn", "turn_id"))
    turn_stats = compacted.groupBy(F.expr("struct(conv_id, turn) AS slot")).agg(
        F.expr("count(*) AS size"),
        F.expr("min(turn_id.high) < max(turn_id.high) AS tied"),
    )
    conv_stats = turn_stats.groupBy("slot.conv_id").agg(
        F.expr("sum(size) size"), F.expr("any(tied) tied")
    )
    max_turns, has_ties = conv_stats.selectExpr(
        "nvl(max(size), 0)", "any(tied)"
    ).first()
    if not has_ties:
        return compacted, [asc("turn")], max_turns
    flagged_turns = lookup(
        keyed_turns, scratch.save(turn_stats.filter("tied")), "slot", "left"
    )
    tie_breaker = "if(tied, struct(role, text), NULL) AS content"
    compacted = scratch.save(
        flagged_turns.selectExpr("conv_id", "turn", "turn_id", tie_breaker)
    )
    return compacted, [asc("turn"), asc("content")], max_turns


def _id(high: str, low: str, chars: str) -> str:
    return f"named_struct('high', {high}, 'low', {low}, 'chars', {chars})"


def _node_id_delta_sql(turn_id: str, position: str, sign: str = "") -> str:
    """Return SQL for the node-id delta of a turn at `position`, or its inverse if `sign` is `-`."""
    hashes = (f"xxhash64({position}, {turn_id}.{part})" for part in ("high", "low"))
    return _id(
        *(f"if({turn_id} IS NULL, 0, {expr})" for expr in hashes),
        f"{sign}{turn_id}.chars",
    )


def _sum_ids_sql(*ids: str) -> str:
    """Return SQL that combines ids by XORing hashes and summing lengths, treating nulls as zero."""
    high, low, chars = (
        [f"coalesce({expr}.{part}, 0)" for expr in ids] for part in _ID_PART_AGGREGATES
    )
    return _id(" ^ ".join(high), " ^ ".join(low), " + ".join(chars))


def _hash_ids_by_node(batches: Batches) -> Batches:
    """Hash the comma-joined `ids` of consecutive rows with the same node, which may span batches."""

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(list, zip(*rows))), [*_ID_PART_AGGREGATES, "ends_sha256"]
        )

    current_node, digest = None, hashlib.sha256()
    for batch in batches:
        output_rows = []
        for *node, ids in zip(*batch.to_pydict().values()):
            if node == current_node:
                digest.update(b"," + ids)
                continue
            if current_node:
                output_rows.append((*current_node, digest.hexdigest()))
            current_node, digest = node, hashlib.sha256(ids)
        if output_rows:
            yield to_record_batch(output_rows)
    if current_node:
        yield to_record_batch([(*current_node, digest.hexdigest())])
