"""Detect near-duplicate embeddings with NN-descent (Dong et al. 2011).

Each vector has a nearest-neighbour list, initialised from random-projection trees and refined each
round by comparing neighbours of neighbours. The result is the set of *links*: edges that meet the
cosine threshold. A list that fills up with links doubles in capacity, so links are never evicted.
Recall is measured against brute force after each round, and trees are added while it is too low.

Dense clusters would make the lists grow quadratically, so they are handled separately. Identical
vectors are deduplicated into one node. A dense cluster too large for one tile is a *clique*: its
internal pairs are counted using the triangle inequality, and its links to border vectors are
counted per tile. Neither set of pairs is materialised. The less dense remainder of the cluster is
labelled in the `crowd` column, and its tiles emit only counts and spanning edges.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    array_prepend,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from accesslens.llm import vectors
from accesslens.llm.columns import bounded_sample, task_count
from accesslens.llm.components import connected_components
from accesslens.operators.joins import lookup
from accesslens.sources.scratch import Scratch

log = logging.getLogger(__name__)

_BLOCK_VALUES = 1 << 20
_TASK_VALUES = 1 << 24
_MIN_SAMPLED = 3


@dataclass(frozen=True)
class NNDescentSettings:
    """Configuration for the NN-descent search.

    `neighbours` is the initial neighbour list size, and `tile_rows` is the number of vectors
    compared at once. `sample_rows` limits the hash-based sample collected to detect large clusters
    and estimate recall. The search converges when recall reaches `min_recall` and a round grows the
    link count by a fraction of at most `min_gain`. It fails if recall is still too low after
    `max_rounds`.
    """

    min_cosine: float = 0.9
    min_recall: float = 0.97
    min_gain: float = 0.005
    neighbours: int = 8
    trees: int = 8
    tile_rows: int = 512
    sample_rows: int = 2048
    max_rounds: int = 8


@dataclass(frozen=True)
class NearDuplicates:
    """Search result: `groups` (vec_id, n_links, component_id, kept) and per-round `recalls`.

    A recall is None if links are so rare that the evaluation sample contained none.
    """

    groups: DataFrame
    recalls: list[float | None]


def find_near_duplicate_embeddings(
    embeddings: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> NearDuplicates:
    """Link rows of `embeddings` (vec_id, embedding) whose cosine similarity meets the threshold.

    The result has one row per vec_id, with its direct link count, the smallest id in its connected
    component, and whether that id is its own. Pairs below the threshold or with different
    dimensions are never linked. Vectors that are null, empty or zero, contain a null or non-finite
    value, or have no id get no links. Duplicate vec_ids are resolved by keeping the greatest
    vector. Other columns are ignored, and empty input produces no rows.
    """
    if not 0 < settings.min_cosine <= 1:
        raise ValueError(
            f"min_cosine must be above 0 and at most 1, got {settings.min_cosine}"
        )
    spark = embeddings.sparkSession
    with Scratch(spark) as scratch:
        hashed_df = scratch.save(
            embeddings.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
            .agg(F.max("embedding").alias("vector"))
            .withColumn("digest", _hash_vector(col("vector")))
        )
        valid_df = hashed_df.filter("digest IS NOT NULL AND vec_id IS NOT NULL")
        distinct_df = valid_df.groupBy("digest", "vector").agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
        search = _NeighbourSearch(scratch.save(distinct_df), settings, scratch)
        links, recalls = search.run()
        components = lookup(
            valid_df.select("vec_id", "digest"), search.describe(links), "digest"
        )
        invalid_df = hashed_df.filter("digest IS NULL OR vec_id IS NULL").selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        groups = invalid_df.unionByName(components.drop("digest"))
        is_canonical = col("vec_id").eqNullSafe(col("component_id"))
        return NearDuplicates(
            Scratch(spark).save(groups.withColumn("kept", is_canonical)), recalls
        )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other input."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    hashes = struct(
        *(xxhash64(lit(half), vector).alias(half) for half in ("high", "low"))
    )
    return when(is_finite & exists(vector, lambda value: value != 0), hashes)


class _NeighbourSearch:
    """Nearest-neighbour graph search over distinct vectors (digest, vector, node, copies)."""

    def __init__(
        self, distinct_df: DataFrame, settings: NNDescentSettings, scratch: Scratch
    ):
        self.settings = settings
        self.work = scratch
        self.spark = distinct_df.sparkSession
        self.is_link = col("cosine") >= settings.min_cosine
        num_vectors, self.values = distinct_df.selectExpr(
            "count(*)", "nvl(sum(size(vector)), 0)"
        ).first()
        sample = bounded_sample(distinct_df, settings.sample_rows, "node").toArrow()
        min_members = max(
            _MIN_SAMPLED, settings.tile_rows * len(sample) / max(num_vectors, 1)
        )
        centres = vectors.find_centres(sample, settings.min_cosine, min_members)
        assign_labels = partial(vectors.label_groups, centres, settings.min_cosine)
        label_exprs = (
            "node clique",
            "array(node) borders",
            "node crowd",
            "array(node) fringes",
        )
        schema = distinct_df.selectExpr("*", *label_exprs).schema
        self.labelled = scratch.save(distinct_df.mapInArrow(assign_labels, schema))
        self.in_clique = col("clique") != vectors.NO_GROUP
        self.in_crowd = col("crowd") != vectors.NO_GROUP
        self.has_groups = bool(centres)
        self.is_sampled = num_vectors > settings.sample_rows
        self.nodes = self.labelled.filter(~self.in_crowd).select(
            "node", "copies", "vector"
        )
        self.truth = scratch.save(self._true_links())

    def run(self) -> tuple[DataFrame, list[float | None]]:
        """Return the links as edges in both directions, and the recall after each round."""
        trees = range(self.settings.trees)
        graph = self._keep_best(self._from_trees(trees))
        num_links = graph.filter(self.is_link).count()
        recalls = []
        while True:
            graph = self._keep_best(
                graph.union(self._from_neighbours(graph, len(recalls)))
            )
            prev_num_links = num_links
            num_links = graph.filter(self.is_link).count()
            recalls.append(self._audit(graph))
            log.info(
                "round %d: %d links, recall %s",
                len(recalls),
                num_links // 2,
                recalls[-1],
            )
            is_last_round = len(recalls) >= self.settings.max_rounds
            if recalls[-1] is None or recalls[-1] >= self.settings.min_recall:
                if (
                    is_last_round
                    or num_links - prev_num_links <= self.settings.min_gain * num_links
                ):
                    return graph.filter(self.is_link), recalls
            elif is_last_round:
                raise RuntimeError(
                    f"recall stayed below {self.settings.min_recall}: {recalls}"
                )
            else:
                trees = range(trees.stop, 2 * trees.stop)
                graph = self._keep_best(graph.union(self._from_trees(trees)))

    def describe(self, links: DataFrame) -> DataFrame:
        """Return `n_links` and `component_id` per `digest`, including duplicates and cliques."""
        members = self.labelled.filter(self.in_clique)
        clique_aggs = F.min("node").alias("leader"), F.sum("copies").alias("members")
        # Safe to broadcast: there are fewer cliques than sampled rows.
        cliques = broadcast(self.work.save(members.groupBy("clique").agg(*clique_aggs)))
        border_links = self.work.save(self._across_borders())
        clique_nodes = members.select("clique", "node").union(
            border_links.drop("copies")
        )
        edges = links.filter("node > other").select("node", "other")
        edges = edges.union(
            clique_nodes.join(cliques, "clique").select("node", "leader")
        )
        external_counts = links.select("node", "copies").union(
            border_links.drop("clique")
        )
        if self.has_groups:
            cluster_links = self.work.save(self._in_crowds())
            edges = edges.union(cluster_links.drop("copies"))
            external_counts = external_counts.union(cluster_links.drop("parent"))
        return (
            self.labelled.join(cliques, "clique", "left")
            .join(
                external_counts.groupBy("node").agg(F.sum("copies").alias("outside")),
                "node",
                "left",
            )
            .join(
                connected_components(self.work.save(edges), self.work), "node", "left"
            )
            .selectExpr(
                "digest",
                "coalesce(members, copies) - 1 + coalesce(outside, 0) AS n_links",
                "coalesce(component_id, node) AS component_id",
            )
        )

    def _across_borders(self) -> DataFrame:
        """Count linked `copies` between members and border vectors, per `clique` and `node`.

        Both sides are hashed into chunks, and each member/border chunk pair is compared in a tile.
        """
        memberships = posexplode(array_prepend("borders", col("clique"))).alias(
            "side", "clique"
        )
        candidates = self.labelled.select("node", "copies", "vector", memberships)
        candidates = candidates.filter(self.in_clique).withColumn(
            "is_member", col("side") == 0
        )
        tile_rows = self.settings.tile_rows
        threshold = self.settings.min_cosine
        chunk_counts = candidates.groupBy("clique").agg(
            expr(f"ceil(count_if(is_member) / {tile_rows:d}) AS inside"),
            expr(f"ceil(count_if(NOT is_member) / {tile_rows:d}) AS around"),
        )
        return (
            candidates.join(
                broadcast(chunk_counts.filter("inside > 0 AND around > 0")), "clique"
            )
            .withColumn(
                "own", expr("pmod(xxhash64(node), if(is_member, inside, around))")
            )
            .withColumn(
                "other", expr("explode(sequence(0, if(is_member, around, inside) - 1))")
            )
            .withColumn(
                "tile",
                expr("if(is_member, own * around + other, other * around + own)"),
            )
            .groupBy("clique", "tile")
            .applyInArrow(
                lambda tile: vectors.count_border_links(tile, threshold),
                "clique bigint, node bigint, copies bigint",
            )
            .groupBy("clique", "node")
            .agg(F.sum("copies").alias("copies"))
        )

    def _in_crowds(self) -> DataFrame:
        """Return spanning edges (node, parent) and linked `copies` for the `crowd` clusters.

        Members are hashed into the first chunks and border vectors into the rest. Each member chunk
        forms a tile with every chunk, so all pairs are compared without being materialised.
        """
        memberships = posexplode(array_prepend("fringes", col("crowd"))).alias(
            "side", "crowd"
        )
        candidates = self.labelled.filter(~self.in_clique).select(
            "node", "copies", "vector", memberships
        )
        candidates = candidates.filter(self.in_crowd)
        tile_rows = self.settings.tile_rows
        threshold = self.settings.min_cosine
        chunk_counts = candidates.groupBy("crowd").agg(
            expr(f"ceil(count_if(side = 0) / {tile_rows:d}) AS inside"),
            expr(f"ceil(count_if(side > 0) / {tile_rows:d}) AS around"),
        )
        chunk_expr = "if(side = 0, pmod(xxhash64(node), inside), inside + pmod(xxhash64(node), around))"
        return (
            candidates.join(broadcast(chunk_counts.filter("inside > 0")), "crowd")
            .withColumn("own", expr(chunk_expr))
            .selectExpr(
                "*",
                "explode(sequence(0, inside + if(side = 0, around, 0) - 1)) AS other",
            )
            .withColumn(
                "tile", expr("greatest(own, other) * inside + least(own, other)")
            )
            .groupBy("crowd", "tile")
            .applyInArrow(
                lambda tile: vectors.count_cluster_links(tile, threshold),
                "node bigint, parent bigint, copies bigint",
            )
            .groupBy("node", "parent")
            .agg(F.sum("copies").alias("copies"))
        )

    def _true_links(self) -> DataFrame:
        queries = bounded_sample(self.nodes, self.settings.sample_rows, "node")
        broadcast_queries = self.spark.sparkContext.broadcast(queries.toArrow())
        threshold = self.settings.min_cosine
        counts = self.nodes.mapInArrow(
            lambda batches: vectors.count_true_links(
                broadcast_queries.value, threshold, batches
            ),
            "node bigint, links bigint",
        )
        return counts.groupBy("node").agg(F.sum("links").alias("links"))

    def _audit(self, graph: DataFrame) -> float | None:
        """Return the lower of micro (per-link) and macro (per-node) recall on the sample."""
        sample_links = graph.filter(self.is_link).join(
            broadcast(self.truth), "node", "left_semi"
        )
        true_positives = least(coalesce("count", lit(0)), "links")
        recall_df = self.truth.join(
            sample_links.groupBy("node").count(), "node", "left"
        ).select(
            least(
                try_divide(F.sum(true_positives), F.sum("links")),
                avg(true_positives / col("links")),
            )
        )
        (recall,) = recall_df.first()
        return 1.0 if recall is None and not self.is_sampled else recall

    def _keep_best(self, edges: DataFrame) -> DataFrame:
        """Keep the top-k edges per node, doubling k until it exceeds the node's link count."""
        node_window = Window.partitionBy("node")
        k = self.settings.neighbours
        doublings = ceil(log2((count_if(self.is_link).over(node_window) + 1) / k))
        capacity = k * F.pow(2, greatest(doublings, lit(0)))
        rank = row_number().over(node_window.orderBy(desc("cosine"), "other"))
        return self.work.save(
            edges.repartition("node")
            .groupBy("node", "other", "copies")
            .agg(F.max("cosine").alias("cosine"))
            .withColumn("fits", rank <= capacity)
            .filter("fits")
            .drop("fits")
        )

    def _from_trees(self, trees: range) -> DataFrame:
        """Generate candidate edges within each leaf. Leaves are balanced regardless of skew."""
        settings = self.settings
        nodes = self.nodes.withColumn("floor", lit(-1.0))
        schema = nodes.withColumn("code", col("node")).schema
        num_tasks = task_count(self.spark, self.values * len(trees), _TASK_VALUES)
        join_leaves = partial(
            vectors.join_leaves,
            settings.tile_rows,
            settings.neighbours,
            settings.min_cosine,
        )
        return (
            nodes.mapInArrow(partial(vectors.tree_codes, trees), schema)
            .repartitionByRange(num_tasks, "code", "node")
            .sortWithinPartitions("code", "node")
            .mapInArrow(join_leaves, vectors.EDGE_SCHEMA)
        )

    def _from_neighbours(self, graph: DataFrame, round_index: int) -> DataFrame:
        """Generate candidate edges among neighbours of neighbours.

        Each node and its neighbours go into a candidate pool keyed by their minimum hash. Nodes
        that all list each other share a pool, so they are compared once rather than once per node.
        Large pools are split into chunks, with one tile per pair of chunks.
        """
        k = self.settings.neighbours
        threshold = self.settings.min_cosine
        neighbour_lists = graph.groupBy("node").agg(
            array_append(collect_list("other"), col("node")).alias("members"),
            when(count("*") >= k, F.min("cosine")).otherwise(-1.0).alias("floor"),
        )
        pool_key = array_min(
            transform("members", lambda node: xxhash64(node, lit(round_index)))
        )
        num_chunks = ceil(
            2 * count("*").over(Window.partitionBy("pool")) / self.settings.tile_rows
        )
        tile_assignments = (
            neighbour_lists.select(pool_key.alias("pool"), "members")
            .select("pool", explode("members").alias("node"))
            .distinct()
            .withColumn("chunks", greatest(num_chunks, lit(2)))
            .withColumn("own", pmod(xxhash64("node"), "chunks"))
            .withColumn("other", expr("explode(sequence(0, chunks - 1))"))
            .filter("own != other")
            .selectExpr(
                "node",
                "xxhash64(pool, least(own, other), greatest(own, other)) AS tile",
            )
        )
        num_blocks = task_count(self.spark, self.values * (k + 1), _BLOCK_VALUES)

        def propose_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return vectors.propose_tile_edges(
                pa.Table.from_batches(batches), k, threshold
            )

        return (
            tile_assignments.join(
                self.nodes.join(neighbour_lists.drop("members"), "node"), "node"
            )
            .withColumn("block", pmod("tile", lit(num_blocks)))
            .groupBy("block")
            .applyInArrow(propose_edges, vectors.EDGE_SCHEMA)
        )
