"""Tests for cover trees and embedding deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import reference_components, create_df, with_conflicting_columns
from tillroll.llm.cover_tree import CoverTree, distance, find_linked_nodes
from tillroll.llm.embedding_dedup import find_near_vectors

SCHEMA = "vec_id long, label int, embedding array<double>"


def generate_clustered_vectors(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Generate unit vectors around four cluster centres, ranging from exact duplicates to distant outliers."""
    rng = np.random.default_rng(seed)
    noise_scale = rng.choice([0, 1e-9, 0.02, 0.25, 0.35, 2], (count, 1))
    vectors = rng.normal(size=(4, dimensions))[rng.integers(0, 4, count)]
    vectors += noise_scale * rng.normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_cover_tree_nesting_covering_separation_and_radius_invariants():
    vectors = generate_clustered_vectors(300, 5, 1)
    tree, order = CoverTree.build(vectors)
    distances = distance(vectors[order] @ vectors[order].T)
    for node in np.flatnonzero(tree.radius > 1e-6):
        children = tree.children(node)
        level_radius = 2 ** (math.ceil(math.log2(tree.radius[node])) - 1)
        centres = tree.start[children]
        assert [tree.start[node], *tree.end[children]] == [*centres, tree.end[node]]
        assert (
            distances[tree.start[node], tree.start[node] : tree.end[node]].max()
            <= tree.radius[node] + 1e-7
        )
        assert tree.radius[children].max() <= level_radius
        assert (
            distances[np.ix_(centres, centres)][np.triu_indices(len(centres), 1)].min()
            > level_radius - 1e-7
        )


@pytest.mark.parametrize("dimensions", [2, 8, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.93, 0.9999])
def test_traversal_finds_each_similar_pair_exactly_once(dimensions, threshold):
    parts = np.split(generate_clustered_vectors(500, dimensions, dimensions), [200])
    (left, left_vecs), (right, right_vecs) = (
        (tree, part[order]) for part in parts for tree, order in [CoverTree.build(part)]
    )
    pair_counts = np.zeros((200, 300), int)
    for a, b in zip(*find_linked_nodes(left, left_vecs, right, right_vecs, threshold)):
        pair_counts[left.start[a] : left.end[a], right.start[b] : right.end[b]] += 1
    assert (pair_counts == (left_vecs @ right_vecs.T >= threshold)).all()


@pytest.mark.parametrize(("dimensions", "cell_size"), [(3, 16), (64, 16), (16, 2048)])
def test_degrees_and_components_match_brute_force(spark, dimensions, cell_size):
    vectors = generate_clustered_vectors(600, dimensions, 7)
    labels = (np.arange(600) % 7 == 0).astype(int)
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    roots = reference_components(range(600), np.argwhere(adjacency).tolist())
    rows = zip(
        range(600),
        labels.tolist(),
        (vectors * (1 + np.arange(600) % 3)[:, None]).tolist(),
    )
    result = find_near_vectors(create_df(spark, rows, SCHEMA), cell_size=cell_size)
    assert sorted(map(tuple, result.collect())) == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(600)
    ]


@pytest.mark.parametrize("number", ["float", "decimal(9, 2)"])
def test_chain_across_tiles_forms_one_component_for_each_numeric_type(spark, number):
    angles = np.arange(19) * 0.3
    points = np.round(1000 * np.column_stack([np.cos(angles), np.sin(angles)]))
    chain = create_df(
        spark, [(n, 0, point) for n, point in enumerate(points.tolist())], SCHEMA
    )
    result = find_near_vectors(
        chain.withColumn("embedding", chain.embedding.cast(f"array<{number}>")),
        cell_size=1,
    )
    assert sorted(map(tuple, result.collect())) == [
        (n, 1 if n in (0, 18) else 2, 0, n == 0) for n in range(19)
    ]


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    singletons = [
        *((1, vector) for vector in invalid * 2),
        (None, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        (2, [1.0, 1.0]),
    ]
    singletons += [(1, [1.0, 1.0, 0.0]), (1, [-1.0, -1.0])]
    cluster = [
        (50, [1.0, 1.0]),
        (50, [1.0, 1.0]),
        (51, [1e300, 1e300]),
        (52, [1e-300, 1.1e-300]),
    ]
    rows = [
        *((n, *row) for n, row in enumerate(singletons)),
        *((n, 1, vector) for n, vector in cluster),
        (None, 1, [1, 1]),
    ]
    result = find_near_vectors(with_conflicting_columns(create_df(spark, rows, SCHEMA)))
    expected = [
        *((n, 0, n, True) for n in range(len(singletons))),
        *((n, 3, 50, n == 50) for n, _ in cluster),
    ]
    assert Counter(map(tuple, result.collect())) == Counter(
        [*expected, (None, 0, None, True)]
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_vectors(create_df(spark, [], SCHEMA)).collect() == []
