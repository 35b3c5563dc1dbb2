"""Cover tree over a block of unit vectors, with dual-tree traversal for similarity search.

All points of a node lie within its radius of its centre. Its children cover those points with a
radius of the next lower power of two. The child centres are separated by more than that radius and
include the parent's centre. See Beygelzimer, Kakade and Langford, "Cover trees for nearest
neighbor", ICML 2006, and Curtin et al., "Tree-independent dual-tree algorithms", ICML 2013.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np

from instep.llm.arrays import ragged_indices, sizes_to_offsets
from instep.llm.vectors import chord_distance, cosines

# Margin added to distance bounds, well above any floating-point rounding error.
SLACK = 1e-6

_MIN_RADIUS = 1e-5
_TILE_ROWS, _TILE_COLUMNS = 128, 256


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Pick centres more than ``radius`` apart and assign each point to the first that covers it."""
    assignments = np.empty(len(points), np.int64)
    remaining = np.arange(len(points))
    while len(remaining):
        coverage = (
            cosines(points[remaining[:_TILE_COLUMNS]], points[remaining])
            >= 1 - radius**2 / 2
        )
        unassigned = np.ones(len(remaining), bool)
        for i, covered in enumerate(coverage):
            if unassigned[i]:
                members = np.flatnonzero(covered & unassigned)
                assignments[remaining[members]], unassigned[members] = (
                    remaining[i],
                    False,
                )
        remaining = remaining[unassigned]
    return assignments


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored in flat arrays.

    Node ``n`` covers ``points[start[n]:stop[n]]``, the first of which is its centre. Its children
    are the nodes in ``range(first_child[n], first_child[n + 1])``. Node 0 is the root. Leaves hold
    a single point and are the only nodes with a ``radius`` of 0.
    """

    points: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
        """Build a tree and return it with the permutation that puts ``points`` in tree order."""
        order = np.arange(len(points))
        ranges = [(0, len(points))]
        radii = []
        child_counts = []
        while len(radii) < len(ranges):
            (start, stop), radius, child_ranges = ranges[len(radii)], 0.0, []
            if stop - start > 1:
                members = points[order[start:stop]]
                radius = max(
                    np.linalg.norm(members - members[0], axis=1).max(), _MIN_RADIUS
                )
                assignments = np.arange(stop - start)
                if radius > _MIN_RADIUS:
                    assignments = _assign_centres(
                        members, 2.0 ** math.floor(math.log2(0.99 * radius))
                    )
                order[start:stop] = order[start:stop][
                    np.argsort(assignments, kind="stable")
                ]
                sizes = np.unique(assignments, return_counts=True)[1]
                child_ranges = list(
                    pairwise((start + sizes_to_offsets(sizes)).tolist())
                )
            ranges += child_ranges
            radii.append(radius)
            child_counts.append(len(child_ranges))
        start, stop = np.array(ranges).T
        return (
            cls(
                points[order],
                start,
                stop,
                np.array(radii),
                sizes_to_offsets(child_counts) + 1,
            ),
            order,
        )

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the child nodes by ascending radius, and their parents' indices in ``nodes``."""
        parent_idx, child_idx = ragged_indices(
            self.first_child[nodes + 1] - self.first_child[nodes]
        )
        child_nodes = self.first_child[nodes][parent_idx] + child_idx
        order = np.argsort(self.radius[child_nodes], kind="stable")
        return child_nodes[order], parent_idx[order]


def find_linked_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs in which every point pair is linked (cosine of at least ``min_cosine``).

    Each link belongs to exactly one yielded pair. A node pair is pruned if its covering radii show
    that all its points are too far apart, and accepted if they show that all are close enough.
    Otherwise the node with the larger radius is expanded into its children.
    """
    max_distance = chord_distance(min_cosine)

    def traverse(
        left_nodes: np.ndarray, right_nodes: np.ndarray, candidates: np.ndarray
    ) -> Iterator:
        tile_starts = product(
            range(0, len(left_nodes), _TILE_ROWS),
            range(0, len(right_nodes), _TILE_COLUMNS),
        )
        centres = (
            left.points[left.start[left_nodes]],
            right.points[right.start[right_nodes]],
        )
        for row, column in tile_starts:
            rows = slice(row, row + _TILE_ROWS)
            columns = slice(column, column + _TILE_COLUMNS)
            cosine = cosines(centres[0][rows], centres[1][columns])
            yield from process_tile(
                left_nodes[rows],
                right_nodes[columns],
                candidates[rows, columns],
                cosine,
            )

    def process_tile(
        left_nodes: np.ndarray,
        right_nodes: np.ndarray,
        candidates: np.ndarray,
        cosine: np.ndarray,
    ) -> Iterator:
        left_radius = left.radius[left_nodes][:, None]
        right_radius = right.radius[right_nodes]
        if (
            chord_distance(cosine.max())
            > max_distance + left_radius.max() + right_radius.max() + SLACK
        ):
            return
        radius_sum = left_radius + right_radius
        margin = chord_distance(cosine) - max_distance
        undecided = (
            candidates & (radius_sum > 0) & (np.abs(margin) <= radius_sum + SLACK)
        )
        rows, columns = np.nonzero(candidates & ~undecided & (cosine >= min_cosine))
        if len(rows):
            yield left_nodes[rows], right_nodes[columns]

        left_is_larger = left_radius >= right_radius
        if (split := undecided & left_is_larger).any():
            rows = split.any(axis=1)
            columns = split.any(axis=0)
            children, parent_idx = left.children(left_nodes[rows])
            yield from traverse(
                children, right_nodes[columns], split[rows][:, columns][parent_idx]
            )
        if (split := undecided & ~left_is_larger).any():
            rows = split.any(axis=1)
            columns = split.any(axis=0)
            children, parent_idx = right.children(right_nodes[columns])
            yield from traverse(
                left_nodes[rows], children, split[rows][:, columns][:, parent_idx]
            )

    root = np.zeros(1, np.int64)
    return traverse(root, root, np.ones((1, 1), bool))
