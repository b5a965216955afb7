import numpy as np
import pytest

from accesslens.llm import nn_descent
from accesslens.llm.nn_descent import NNDescentSettings, find_near_duplicate_embeddings
from tests.llm.brute_force import cosine_groups
from tests.llm.support import table
from tests.support import to_multiset

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def generate_clusters(*specs: tuple[int, float]) -> dict[int, list]:
    """Generate one cluster per (size, noise) pair, with random centres and shuffled ids."""
    rng = np.random.default_rng(0)
    rows = np.vstack(
        [rng.normal(size=32) + rng.normal(0, noise, (n, 32)) for n, noise in specs]
    )
    return dict(enumerate(rng.permutation(rows).tolist()))


def search(spark, vectors, **settings):
    embeddings = table(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    result = find_near_duplicate_embeddings(embeddings, NNDescentSettings(**settings))
    rows = result.groups.collect()
    assert len(rows) == len(vectors) and all(
        r.kept == (r.vec_id == r.component_id) for r in rows
    )
    return {row.vec_id: (row.n_links, row.component_id) for row in rows}, result.recalls


def test_duplicates_tight_clusters_and_full_neighbour_lists_match_brute_force(spark):
    vectors = generate_clusters(
        (400, 0.08), (150, 0), (60, 0.3), *[(20, 0.1)] * 5, *[(2, 0.1), (1, 0)] * 90
    )
    actual, recalls = search(spark, vectors, neighbours=4, sample_rows=64, min_gain=0)
    assert actual == cosine_groups(vectors) and recalls[-1] == 1


def test_link_counts_are_exact_for_large_clusters_and_nearby_vectors(spark):
    # Two tight clusters that partly link to each other, and a sparse arc of vectors across both.
    rng = np.random.default_rng(1)
    angles = np.concatenate([[0.0] * 300, [0.5] * 200, np.linspace(-1.5, 2, 30)])
    rows = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((len(angles), 6))])
    vectors = dict(
        enumerate(rng.permutation(rows + rng.normal(0, 0.02, rows.shape)).tolist() * 2)
    )
    assert search(spark, vectors, tile_rows=64, min_gain=0)[0] == cosine_groups(vectors)


def test_large_noisy_cluster_has_exact_link_counts_with_few_edges(spark, monkeypatch):
    edge_counts = []
    original_components = nn_descent.connected_components

    def components_spy(edges, scratch):
        edge_counts.append(edges.count())
        return original_components(edges, scratch)

    monkeypatch.setattr(nn_descent, "connected_components", components_spy)
    vectors = generate_clusters((1500, 0.27), *[(2, 0.1)] * 50)
    actual, _ = search(spark, vectors, tile_rows=256, min_gain=0)
    assert actual == cosine_groups(vectors)
    assert sum(links for links, _ in actual.values()) > 1_000_000 and edge_counts[
        0
    ] < 2 * len(vectors)


def test_recall_is_none_when_sample_has_no_links(spark):
    assert search(spark, generate_clusters(*[(1, 0)] * 30), sample_rows=10)[1] == [None]


def test_descent_and_extra_trees_recover_from_low_initial_recall(spark):
    vectors = generate_clusters(*[(40, 0.3)] * 6, *[(2, 0.25)] * 150)
    actual, recalls = search(
        spark, vectors, trees=1, tile_rows=32, neighbours=4, sample_rows=200
    )
    expected = cosine_groups(vectors)
    assert all(actual[n][0] <= expected[n][0] for n in vectors)
    assert sum(links for links, _ in actual.values()) >= 0.95 * sum(
        n for n, _ in expected.values()
    )
    assert np.mean([actual[n] == expected[n] for n in vectors]) >= 0.9
    assert recalls[0] < 0.97 <= recalls[-1]


def test_raises_when_required_recall_is_not_reached(spark):
    with pytest.raises(RuntimeError, match="recall"):
        search(
            spark,
            generate_clusters(*[(2, 0.28)] * 200),
            trees=1,
            tile_rows=4,
            neighbours=1,
            max_rounds=1,
        )


def test_invalid_vectors_have_no_links(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [*enumerate(invalid * 2), (None, [1.0, 0.0]), *[(20, [1.0, 0.0])] * 2]
    rows += [
        (21, [3e38, 1e38]),
        (22, [1e-40, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [0.89, -0.46]),
    ]
    embeddings = table(spark, rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS kept"
    )
    expected = [(n, 0, n, True) for n in [*range(12), None, 23, 24]]
    expected += [(n, 2, 20, n == 20) for n in (20, 21, 22)]
    assert to_multiset(
        find_near_duplicate_embeddings(embeddings).groups
    ) == to_multiset(expected)


@pytest.mark.parametrize("vectors", [{}, {7: [1.0]}])
def test_handles_empty_and_single_row_input(spark, vectors):
    assert search(spark, vectors) == ({n: (0, n) for n in vectors}, [1.0])
