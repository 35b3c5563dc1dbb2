"""Tests for cover trees and embedding clustering against brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from instep.llm import cover_tree
from instep.llm.cover_tree import CoverTree, find_linked_node_pairs
from instep.llm.embedding_dedup import cluster_embeddings
from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    VECTOR_SCHEMA,
    brute_force_components,
    table,
    with_conflicting_columns,
)


def generate_clustered_vectors(seed, count, dimensions):
    """Generate unit vectors around a few centres, from exact duplicates to weakly similar."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(8, dimensions))[
        rng.integers(8, size=count)
    ]
    noise_scale = rng.choice([0, 1e-7, 0.02, 0.3, 0.5, 3], size=(count, 1))
    points = centres + noise_scale * rng.normal(size=centres.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_tree_satisfies_covering_nesting_and_separation_invariants():
    tree, _ = CoverTree.build(generate_clustered_vectors(1, 700, 6))
    for node in np.flatnonzero(tree.radius > 1e-4):
        members = tree.points[tree.start[node] : tree.stop[node]]
        assert np.linalg.norm(members - members[0], axis=1).max() <= tree.radius[node]
        children, _ = tree.children(np.array([node]))
        assert tree.start[node] in tree.start[children]
        assert (tree.stop - tree.start)[children].sum() == len(members)
        level_radius = 2.0 ** math.floor(math.log2(0.99 * tree.radius[node]))
        centres = tree.points[tree.start[children]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2) + 9 * np.eye(
            len(centres)
        )
        assert tree.radius[children].max() <= level_radius < distances.min()


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"), [(2, 0.999), (5, 0.9), (64, 0.9), (9, -0.2)]
)
def test_traversal_reports_each_similar_pair_exactly_once(dimensions, min_cosine):
    left, right = (
        CoverTree.build(generate_clustered_vectors(seed, 500, dimensions))[0]
        for seed in (1, 2)
    )
    pair_counts = np.zeros((500, 500), int)
    for left_nodes, right_nodes in find_linked_node_pairs(left, right, min_cosine):
        for i, j in zip(left_nodes, right_nodes):
            pair_counts[
                left.start[i] : left.stop[i], right.start[j] : right.stop[j]
            ] += 1
    assert pair_counts.any()
    assert np.array_equal(pair_counts, left.points @ right.points.T >= min_cosine)


def test_bounds_prune_most_comparisons_in_low_dimensions(monkeypatch):
    tree, _ = CoverTree.build(generate_clustered_vectors(3, 2_000, 3))
    comparison_counts = []
    original_cosines = cover_tree.cosines

    def cosines_spy(left, right):
        comparison_counts.append(len(left) * len(right))
        return original_cosines(left, right)

    monkeypatch.setattr(cover_tree, "cosines", cosines_spy)
    assert list(find_linked_node_pairs(tree, tree, 0.999))
    assert sum(comparison_counts) < 2_000**2 / 5


def test_clusters_match_brute_force_across_cells_and_blocks(spark, either_size):
    points = np.vstack(
        [
            generate_clustered_vectors(4, 240, 12),
            np.repeat(generate_clustered_vectors(5, 1, 12), 120, axis=0),
        ]
    )
    ids = np.random.default_rng(0).permutation(len(points)).tolist()
    adjacency = points @ points.T >= 0.9
    cluster_ids = brute_force_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    vectors_df = table(spark, VECTOR_SCHEMA, zip(ids, (3 * points).tolist()))
    assert collect_row_counts(cluster_embeddings(vectors_df, block_rows=40)) == Counter(
        (vec_id, matches - 1, cluster_ids[vec_id], cluster_ids[vec_id] == vec_id)
        for vec_id, matches in zip(ids, adjacency.sum(1))
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, start=100),
        (None, [3.0, 1.0, 0.0]),
        (1, [3.0, 1.0]),
        (2, [3e200, 0.0, 1e200]),
        *[(3, [0.0, 0.0, 0.0, 1e-200])] * 2,
    ]
    assert collect_row_counts(
        cluster_embeddings(with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows)))
    ) == {
        **{(n, 0, n, True): 1 for n in range(100, 112)},
        (None, 0, None, True): 1,
        (1, 1, 1, True): 1,
        (2, 1, 1, False): 1,
        (3, 1, 3, True): 2,
    }


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(table(spark, VECTOR_SCHEMA, [])).isEmpty()
