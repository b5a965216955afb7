"""Distributed connected components using partition-aware star operations.

Nodes are hash-partitioned. Each iteration runs union-find within every partition and relinks the
nodes to the smallest node found (Kiveris et al. 2014). Only one node per partition links directly
to that root, and the others link to that node (Park et al. 2016), so a giant component is never
shuffled to a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, explode

from accesslens.llm.arrays import Rows, columns_to_numpy, find_runs, splitmix64
from accesslens.sources.scratch import Scratch

EDGES_PER_TASK = 500_000

_FOREST_SCHEMA = (
    "child bigint, parent bigint, root bigint, child_part int, parent_part int"
)


def connected_components(edges: DataFrame, work: Scratch) -> DataFrame:
    """Return each non-root `node` with the smallest node in its component as `component_id`.

    `edges` has two bigint columns and is read twice. Edge direction, duplicates, self-loops and
    edges with a null endpoint are ignored. The result is backed by the scratch storage in `work`.
    """
    edges = edges.toDF("child", "parent").filter("child != parent")
    if not (num_edges := edges.count()):
        return edges.toDF("node", "component_id").limit(0)
    # Keep the partition count low: a root gets an edge from each, and fewer converge faster.
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        num_edges // EDGES_PER_TASK + 1,
    )
    forest = edges.mapInArrow(
        lambda batches: (
            out
            for batch in batches
            for out in _small_star(batch, num_partitions).to_batches()
        ),
        _FOREST_SCHEMA,
    )
    while True:
        forest = work.save(
            forest.select("child_part", "child", "parent")
            .groupBy("child_part")
            .applyInArrow(
                lambda table: _small_star(table, num_partitions), _FOREST_SCHEMA
            )
            .withColumn(
                "part", explode(array_distinct(array("child_part", "parent_part")))
            )
            .select("part", "child", "parent")
            .groupBy("part")
            .applyInArrow(
                lambda table: _large_star(table, num_partitions),
                f"{_FOREST_SCHEMA}, own boolean, settled boolean",
            )
        )
        if not forest.filter("NOT settled").count():
            return forest.filter("own").selectExpr(
                "child AS node", "root AS component_id"
            )


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def _part(nodes: np.ndarray, num_partitions: int) -> np.ndarray:
    return (splitmix64(nodes) % num_partitions).astype(np.int32)


def _relink(
    nodes: np.ndarray, roots: np.ndarray, num_partitions: int
) -> dict[str, np.ndarray]:
    """Link a component's smallest node per partition to its root, and the others to that node."""
    nodes, roots = nodes[nodes != roots], roots[nodes != roots]
    partition_ids = _part(nodes, num_partitions)
    order = np.lexsort((nodes, partition_ids, roots))
    nodes = nodes[order]
    roots = roots[order]
    partition_ids = partition_ids[order]
    starts, sizes = find_runs(roots, partition_ids)
    parents = np.repeat(nodes[starts], sizes)
    parents[starts] = roots[starts]
    return {
        "child": nodes,
        "parent": parents,
        "root": roots,
        "child_part": partition_ids,
        "parent_part": _part(parents, num_partitions),
    }


def _small_star(edges: Rows, num_partitions: int) -> pa.Table:
    """Replace the edges with a forest that has the same connected components."""
    return pa.table(
        _relink(
            *find_local_roots(*columns_to_numpy(edges, "child", "parent")),
            num_partitions,
        )
    )


def _large_star(edges: pa.Table, num_partitions: int) -> pa.Table:
    """Relink a partition's nodes and their children, given all edges incident to the partition.

    The partition has converged (`settled`) if none of its nodes has two parents, or has a parent
    as well as a child in another partition. Once all partitions have converged, each has the
    global root of its local (`own`) nodes.
    """
    partition_id = edges["part"][0].as_py()
    child, parent = columns_to_numpy(
        edges.group_by(["child", "parent"]).aggregate([]), "child", "parent"
    )
    is_local = _part(child, num_partitions) == partition_id
    local_children = np.unique(child[is_local])
    converged = (
        len(local_children) == is_local.sum()
        and not np.isin(parent[~is_local], local_children).any()
    )
    nodes, roots = find_local_roots(child, parent)
    relink_mask = (_part(nodes, num_partitions) == partition_id) | np.isin(nodes, child)
    forest = _relink(nodes[relink_mask], roots[relink_mask], num_partitions)
    in_partition = forest["child_part"] == partition_id
    return pa.table(
        {
            **forest,
            "own": in_partition,
            "settled": np.full(len(in_partition), converged),
        }
    )
