"""Task-side kernels for vector blocks: double-precision cosine similarity via matrix products."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from accesslens.llm.arrays import (
    Batches,
    Rows,
    flatten_lists,
    list_sizes,
    build_list_array,
    columns_to_numpy,
    sizes_to_offsets,
    find_runs,
)
from accesslens.llm.components import find_local_roots

EDGE_SCHEMA = "node bigint, other bigint, copies bigint, cosine double"
NO_GROUP = -1

_CODE_BITS = 40
_BLOCK_ROWS = 1024

Centres = dict[int, tuple[np.ndarray, np.ndarray]]


def iter_normalized_blocks(rows: Rows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct `vector` dimension."""
    dims = list_sizes(rows["vector"])
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            flatten_lists(rows["vector"].take(indices))
            .astype(np.float64)
            .reshape(-1, dim)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_centres(sample: pa.Table, min_cosine: float, min_members: float) -> Centres:
    """Return the labels and centroid matrix of a sample's large clusters, keyed by dimension."""
    centres = {}
    for indices, vectors in iter_normalized_blocks(sample):
        adjacency = vectors @ vectors.T >= min_cosine
        seeds = []
        centroids = []
        unassigned = np.ones(len(indices), bool)
        for seed in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            if (members := adjacency[seed] & unassigned).sum() >= min_members:
                vector_sum = vectors[members].sum(axis=0)
                seeds.append(indices[seed])
                centroids.append(vector_sum / np.linalg.norm(vector_sum))
                unassigned &= ~members
        if seeds:
            centres[vectors.shape[1]] = np.array(seeds), np.array(centroids)
    return centres


def label_groups(centres: Centres, min_cosine: float, batches: Batches) -> Batches:
    """Add each vector's groups (`clique`, `crowd`) and adjacent groups (`borders`, `fringes`).

    The threshold angle is `arccos(min_cosine)`. `clique` is the nearest centroid within half that
    angle, and `crowd` the nearest within the full angle. By the triangle inequality, any two
    members of a clique are linked, and only vectors at most one threshold angle beyond a group's
    radius can link to it. These form a clique's border or a crowd's fringe. Between two groups,
    only members of the lower-labelled one are marked as adjacent, so no pair is compared twice.
    """
    angle = np.arccos(min_cosine)
    for batch in batches:
        for indices, vectors in iter_normalized_blocks(batch):
            labels, centroids = centres.get(
                vectors.shape[1], (indices[:0], vectors[:0])
            )
            rows = batch.take(indices)
            cosines = vectors @ centroids.T
            for group_col, border_col, radius in ("clique", "borders", angle / 2), (
                "crowd",
                "fringes",
                angle,
            ):
                scores = np.column_stack(
                    [np.full(len(indices), np.cos(radius) + 1e-9), cosines]
                )
                groups = np.append(NO_GROUP, labels)[scores.argmax(axis=1)]
                is_adjacent = (cosines >= np.cos(radius + angle) - 1e-9) & (
                    labels > groups[:, None]
                )
                adjacent_groups = build_list_array(
                    sizes_to_offsets(is_adjacent.sum(axis=1)),
                    labels[np.nonzero(is_adjacent)[1]],
                )
                rows = rows.append_column(group_col, pa.array(groups)).append_column(
                    border_col, adjacent_groups
                )
            yield rows


def count_cluster_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return link counts and a spanning forest for two chunks of a cluster, or one with itself.

    A node's `parent` is the lowest connected node in the same chunk, whose parent is in turn the
    lowest in either chunk. Most nodes therefore get the same parent in all their tiles.
    """
    tile = tile.sort_by("node")
    nodes, copies, chunk, other_chunk = columns_to_numpy(
        tile, "node", "copies", "own", "other"
    )
    ((_, vectors),) = iter_normalized_blocks(tile)
    adjacency = np.triu(
        (vectors @ vectors.T >= min_cosine) & (other_chunk[:, None] == chunk), 1
    )
    link_counts, (vertices, roots) = (
        adjacency @ copies + copies @ adjacency,
        find_local_roots(*np.nonzero(adjacency)),
    )
    root_chunk_keys = 2 * roots + (chunk[vertices] < other_chunk[vertices])
    _, first_indices, inverse = np.unique(
        root_chunk_keys, return_index=True, return_inverse=True
    )
    parents = np.where(
        vertices == vertices[first_indices[inverse]],
        roots,
        vertices[first_indices[inverse]],
    )
    return pa.table(
        {
            "node": nodes[vertices],
            "parent": nodes[parents],
            "copies": link_counts[vertices],
        }
    )


def count_border_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Sum each node's linked `copies` between a tile's `clique` members and border nodes."""
    nodes, copies, is_member = columns_to_numpy(tile, "node", "copies", "is_member")
    ((_, vectors),) = iter_normalized_blocks(tile)
    adjacency = vectors[is_member] @ vectors[~is_member].T >= min_cosine
    link_counts = np.empty_like(copies)
    link_counts[is_member], link_counts[~is_member] = (
        adjacency @ copies[~is_member],
        copies[is_member] @ adjacency,
    )
    return pa.table(
        {"clique": tile["clique"], "node": nodes, "copies": link_counts}
    ).filter(link_counts > 0)


def tree_codes(trees: range, batches: Batches) -> Batches:
    """Emit each row once per tree, with a `code` packing the tree id and a sign bit per hyperplane.

    Sorting by code traverses the leaves of the random-projection trees from left to right.
    """
    for batch in batches:
        for indices, vectors in iter_normalized_blocks(batch):
            rows = batch.take(indices)
            for tree in trees:
                planes = np.random.default_rng(tree).normal(
                    size=(vectors.shape[1], _CODE_BITS)
                )
                sign_bits = (vectors @ planes > 0) @ (1 << np.arange(_CODE_BITS))
                yield rows.append_column(
                    "code", pa.array(tree << _CODE_BITS | sign_bits)
                )


def join_leaves(
    leaf_rows: int, nearest: int, min_cosine: float, batches: Batches
) -> Batches:
    """Run `propose_tile_edges` on leaves of at most `leaf_rows` consecutive rows."""
    for batch in batches:
        leaf_ids = np.arange(len(batch)) * -(-len(batch) // leaf_rows) // len(batch)
        tiled = batch.append_column("tile", pa.array(leaf_ids))
        yield from propose_tile_edges(tiled, nearest, min_cosine)


def propose_tile_edges(rows: Rows, nearest: int, min_cosine: float) -> Batches:
    """Compare nodes pairwise within each `tile` and yield candidate neighbour-list edges.

    Candidates are all pairs with similarity of at least `min_cosine`, plus each node's top
    `nearest` neighbours whose similarity exceeds its `floor`.
    """
    rows = rows.sort_by([("tile", "ascending"), ("node", "ascending")])
    columns = columns_to_numpy(rows, "tile", "node", "copies", "floor")
    for indices, vectors in iter_normalized_blocks(rows):
        tiles, nodes, copies, floors = (column[indices] for column in columns)
        edges = []
        for start, size in zip(*find_runs(tiles)):
            tile = slice(start, start + size)
            cosines = vectors[tile] @ vectors[tile].T
            cosines[nodes[tile, None] == nodes[tile]] = -np.inf
            is_candidate = cosines >= min_cosine
            top_k = np.argpartition(cosines, max(size - nearest, 0), axis=1)[
                :, -nearest:
            ]
            row_indices = np.arange(size)[:, None]
            is_candidate[row_indices, top_k] |= (
                cosines[row_indices, top_k] > floors[tile, None]
            )
            left, right = np.nonzero(is_candidate)
            edges.append((start + left, start + right, cosines[left, right]))
        left, right, cosines = map(np.concatenate, zip(*edges))
        yield pa.record_batch(
            {
                "node": nodes[left],
                "other": nodes[right],
                "copies": copies[right],
                "cosine": cosines,
            }
        )


def count_true_links(queries: pa.Table, min_cosine: float, batches: Batches) -> Batches:
    """Count the rows in `batches` linked to each query `node`, using brute-force comparison."""
    query_nodes = queries["node"].to_numpy()
    queries_by_dim = {
        vectors.shape[1]: (indices, vectors)
        for indices, vectors in iter_normalized_blocks(queries)
    }
    link_counts = np.zeros(len(query_nodes), np.int64)
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            rows = batch.slice(start, _BLOCK_ROWS)
            candidate_nodes = rows["node"].to_numpy()
            for candidate_indices, vectors in iter_normalized_blocks(rows):
                if vectors.shape[1] in queries_by_dim:
                    query_indices, query_vectors = queries_by_dim[vectors.shape[1]]
                    left, right = np.nonzero(query_vectors @ vectors.T >= min_cosine)
                    left = query_indices[left]
                    right = candidate_indices[right]
                    np.add.at(
                        link_counts,
                        left[query_nodes[left] != candidate_nodes[right]],
                        1,
                    )
    yield pa.record_batch(
        {"node": query_nodes[link_counts > 0], "links": link_counts[link_counts > 0]}
    )
