"""Cover trees and dual-tree traversal for bounded-size sets of unit vectors.

Based on Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor", 2006. The metric is Euclidean distance,
which for unit vectors decreases monotonically as cosine similarity increases.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import starmap

import numpy as np

# Safety margin for distance bounds. Exceeds the combined rounding error of a few distances derived from cosines.
TOLERANCE = 1e-6


def distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored as parallel arrays indexed by node; node 0 is the root.

    A node covers the points `start:end`, all within `radius` of its centre, the point at `start`. Its children are
    the nodes `first_child:last_child`. The first child shares its parent's centre, sibling centres are separated by
    more than the level's radius, and that radius halves at each level. A leaf contains a single point.
    """

    start: np.ndarray
    end: np.ndarray
    first_child: np.ndarray
    last_child: np.ndarray
    radius: np.ndarray

    @staticmethod
    def build(unit_vectors: np.ndarray) -> tuple[CoverTree, np.ndarray]:
        """Build a tree and return it with the permutation that puts the input points in tree order."""
        distances = distance(unit_vectors @ unit_vectors.T)
        np.fill_diagonal(distances, 0)
        order = np.arange(len(unit_vectors))
        spans = [(0, len(unit_vectors))]
        nodes = []
        for start, end in spans:
            radius = distances[order[start], order[start:end]].max()
            first_child = len(spans)
            if end - start > 1:
                groups = _build_net(order[start:end].copy(), distances, radius)
                order[start:end] = np.concatenate(groups)
                ends = start + np.cumsum([len(group) for group in groups])
                spans.extend(zip([start, *ends[:-1]], ends))
            nodes.append((start, end, first_child, len(spans), radius))
        return CoverTree(*map(np.array, zip(*nodes))), order

    def children(self, node: int) -> np.ndarray:
        return np.arange(self.first_child[node], self.last_child[node])

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        return self.end[nodes] - self.start[nodes] == 1

    def totals(self, weights: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the sum of point weights under each of the given nodes."""
        prefix_sums = np.concatenate([[0], np.cumsum(weights)])
        return prefix_sums[self.end[nodes]] - prefix_sums[self.start[nodes]]

    def spread(
        self, values: np.ndarray | int, nodes: np.ndarray, skip: int = 0
    ) -> np.ndarray:
        """Add each node's value to the points it covers, except the first `skip`, and return the per-point sums."""
        deltas = np.zeros(self.end[0] + 1, np.int64)
        np.add.at(deltas, self.start[nodes] + skip, values)
        np.subtract.at(deltas, self.end[nodes], values)
        return np.cumsum(deltas)[:-1]


def _build_net(
    points: np.ndarray, distances: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Cover the points with balls whose radius is the next lower power of two. Each ball lists its centre first."""
    if radius <= TOLERANCE:
        return list(points[:, None])
    level_radius = 2 ** (np.ceil(np.log2(radius)) - 1)
    groups = []
    while len(points):
        is_covered = distances[points[0], points] <= level_radius
        groups.append(points[is_covered])
        points = points[~is_covered]
    return groups


def find_linked_nodes(
    left: CoverTree,
    left_vectors: np.ndarray,
    right: CoverTree,
    right_vectors: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (left, right) node pairs that cover each pair of unit vectors with cosine >= `threshold` exactly once.

    A node pair is pruned if its covering radii prove that no point pair matches, and accepted if they prove that all
    do. Otherwise the node with the larger radius is expanded, so dense clusters take linear rather than quadratic
    time. Traversal is breadth-first, so one matrix product covers all nodes paired with an expanded node.
    """
    max_distance = distance(threshold)
    # Below this cosine a node cannot match any node of equal or smaller radius, so most pairs skip the square root.
    left_cutoff, right_cutoff = (
        1 - (max_distance + TOLERANCE + 2 * tree.radius) ** 2 / 2
        for tree in (left, right)
    )

    def score_candidates(
        left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cosines = (
            left_vectors[left.start[left_nodes]]
            @ right_vectors[right.start[right_nodes]].T
        )
        is_candidate = (cosines >= left_cutoff[left_nodes, None]) | (
            cosines >= right_cutoff[right_nodes]
        )
        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(right_nodes))
        return left_nodes[rows], right_nodes[columns], cosines[rows, columns]

    linked_pairs = []
    frontier = [(np.zeros(1, int), np.zeros(1, int))]
    while frontier:
        a, b, cosine = map(np.concatenate, zip(*starmap(score_candidates, frontier)))
        both_leaves = left.is_leaf(a) & right.is_leaf(b)
        centre_distance = distance(cosine)
        radius_sum = left.radius[a] + right.radius[b]
        is_linked = np.where(
            both_leaves,
            cosine >= threshold,
            centre_distance + radius_sum <= max_distance - TOLERANCE,
        )
        linked_pairs.append((a[is_linked], b[is_linked]))

        is_unresolved = (
            ~is_linked
            & ~both_leaves
            & (centre_distance - radius_sum <= max_distance + TOLERANCE)
        )
        left_is_larger = ~left.is_leaf(a) & (
            right.is_leaf(b) | (left.radius[a] >= right.radius[b])
        )
        expand_left, expand_right = (
            is_unresolved & left_is_larger,
            is_unresolved & ~left_is_larger,
        )
        frontier = [
            (left.children(node), paired)
            for node, paired in _group_pairs_by_node(a[expand_left], b[expand_left])
        ]
        frontier += [
            (paired, right.children(node))
            for node, paired in _group_pairs_by_node(b[expand_right], a[expand_right])
        ]
    return tuple(map(np.concatenate, zip(*linked_pairs)))


def _group_pairs_by_node(
    nodes: np.ndarray, paired_nodes: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Group `paired_nodes` by node, so each group can be scored with a single matrix product."""
    order = np.argsort(nodes, kind="stable")
    starts = np.flatnonzero(np.diff(nodes[order], prepend=-1))
    return list(zip(nodes[order[starts]], np.split(paired_nodes[order], starts[1:])))
