"""Cover trees (Beygelzimer et al., 2006) over blocks of vectors, with dual-tree search by cosine threshold."""

import math
from collections.abc import Iterator

import numpy as np

from pulseframe.llm.arrays import concat_ranges
from pulseframe.llm.vectors import (
    ROUNDING_TOLERANCE,
    chord_distance,
    l2_normalize,
    paired_products,
)

# Number of matrix product rows compared at a time.
_CHUNK_ROWS = 256


class CoverTree:
    """A cover tree over L2-normalized ``vectors``, with nodes stored in parallel arrays, root first.

    Each node is centred on the vector ``center`` and covers ``order[first:first + size]``, all within ``radius``. Its
    children form an epsilon-net at the next lower power of two: their centres are more than epsilon apart and cover
    the other points within epsilon. The first child shares its parent's centre. A leaf holds a single vector.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.points = l2_normalize(vectors)
        self.order = np.arange(len(vectors))
        radius = chord_distance(self.points @ self.points[0]).max()
        nodes = [(0, len(vectors), radius)]
        child_offsets = []
        for start, size, radius in nodes:
            child_offsets.append(len(nodes))
            if size > 1:
                nodes.extend(self._split(start, size, radius))
        self.first, self.size, self.radius = map(np.array, zip(*nodes))
        self.center = self.order[self.first]
        self._first_child = np.array([*child_offsets, len(nodes)])

    def _split(
        self, start: int, size: int, radius: float
    ) -> Iterator[tuple[int, int, float]]:
        members = self.order[start : start + size]
        points = self.points[members]
        center_idx = np.arange(size)
        if radius > 4 * ROUNDING_TOLERANCE:
            epsilon = 2.0 ** math.floor(math.log2(radius - ROUNDING_TOLERANCE))
            is_near = _within_radii(
                points, np.full(size, epsilon), points, np.zeros(size)
            )
            unassigned = np.ones(size, bool)
            for point in np.flatnonzero(np.count_nonzero(is_near, axis=1) > 1):
                if unassigned[point]:
                    center_idx[is_near[point] & unassigned] = point
                    unassigned &= ~is_near[point]
        sort_order = np.lexsort((center_idx != np.arange(size), center_idx))
        members[:] = members[sort_order]
        _, offsets, sizes = np.unique(
            center_idx[sort_order], return_index=True, return_counts=True
        )
        radii = np.maximum.reduceat(
            np.linalg.norm(points - points[center_idx], axis=1)[sort_order], offsets
        )
        return zip((start + offsets).tolist(), sizes.tolist(), radii.tolist())

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of ``nodes`` and each child's parent index in ``nodes``. A leaf is its own child."""
        counts = self._first_child[nodes + 1] - self._first_child[nodes]
        starts = np.where(counts, self._first_child[nodes], nodes)
        counts = np.maximum(counts, 1)
        return concat_ranges(starts, counts), np.repeat(np.arange(len(nodes)), counts)


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (left, right) node pairs whose vector pairs all meet ``min_cosine``, covering each match exactly once.

    Both trees are traversed together. A pair is pruned if its centres are further apart than the threshold plus
    both radii, and accepted in full if they are closer than the threshold minus both radii. Leaf pairs within rounding
    tolerance of the threshold are checked using the cosine similarity of their original vectors.
    """
    threshold = chord_distance(min_cosine)
    root = np.zeros(1, int)
    stack = [(root, root, np.ones((1, 1), bool))]
    while stack:
        rows, columns, candidates = stack.pop()
        candidates = candidates & _centers_within(
            left, rows, right, columns, threshold + 3 * ROUNDING_TOLERANCE, 1
        )
        rows, columns, candidates = _compact_pair_mask(rows, columns, candidates)
        accepted = candidates & _centers_within(
            left, rows, right, columns, threshold - 3 * ROUNDING_TOLERANCE, -1
        )
        yield from _iter_pairs(rows, columns, accepted)
        rows, columns, candidates = _compact_pair_mask(
            rows, columns, candidates & ~accepted
        )
        if (left.size[rows] > 1).any() or (right.size[columns] > 1).any():
            stack.extend(_expand_child_pairs(left, rows, right, columns, candidates))
            continue
        for left_nodes, right_nodes in _iter_pairs(rows, columns, candidates):
            a = (left.vectors, left.center[left_nodes])
            b = (right.vectors, right.center[right_nodes])
            is_match = (
                paired_products(*a, *b)
                / np.sqrt(paired_products(*a, *a) * paired_products(*b, *b))
                >= min_cosine
            )
            yield left_nodes[is_match], right_nodes[is_match]


def _expand_child_pairs(
    left: CoverTree,
    rows: np.ndarray,
    right: CoverTree,
    columns: np.ndarray,
    candidates: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield candidate child pairs, separating leaves from internal nodes so resolved leaves aren't revisited."""
    (rows, row_parents), (columns, column_parents) = left.children(
        rows
    ), right.children(columns)
    for row_mask in (left.size[rows] > 1, left.size[rows] == 1):
        for column_mask in (right.size[columns] > 1, right.size[columns] == 1):
            if row_mask.any() and column_mask.any():
                child_candidates = candidates[:, column_parents[column_mask]][
                    row_parents[row_mask]
                ]
                yield rows[row_mask], columns[column_mask], child_candidates


def _compact_pair_mask(
    rows: np.ndarray, columns: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    return (
        rows[row_mask],
        columns[column_mask],
        pair_mask[row_mask].compress(column_mask, axis=1),
    )


def _iter_pairs(
    rows: np.ndarray, columns: np.ndarray, pair_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(rows), _CHUNK_ROWS):
        row, column = np.divmod(
            np.flatnonzero(pair_mask[start : start + _CHUNK_ROWS]), len(columns)
        )
        if len(row):
            yield rows[start + row], columns[column]


def _centers_within(
    left: CoverTree,
    rows: np.ndarray,
    right: CoverTree,
    columns: np.ndarray,
    distance: float,
    radius_sign: int,
) -> np.ndarray:
    """Return a mask of node pairs with centres within ``distance`` plus ``radius_sign`` times their summed radii."""
    left_radii = distance + radius_sign * left.radius[rows]
    right_radii = radius_sign * right.radius[columns]
    is_near = _within_radii(
        left.points[left.center[rows]],
        left_radii,
        right.points[right.center[columns]],
        right_radii,
    )
    return (
        is_near if radius_sign > 0 else is_near & (left_radii[:, None] > -right_radii)
    )


def _within_radii(
    left: np.ndarray, left_radii: np.ndarray, right: np.ndarray, right_radii: np.ndarray
) -> np.ndarray:
    """Return a mask of unit vector pairs whose distance is at most the sum of their radii.

    ``2 - 2 cos <= (a + b)^2`` is ``cos + ab + (a^2 - 2) / 2 + b^2 / 2 >= 0``: one matrix product with three extra columns.
    """
    left = np.column_stack(
        [left, left_radii, left_radii**2 / 2 - 1, np.ones(len(left))]
    )
    right = np.column_stack(
        [right, right_radii, np.ones(len(right)), right_radii**2 / 2]
    ).T
    is_near = np.empty((len(left), right.shape[1]), bool)
    for start in range(0, len(left), _CHUNK_ROWS):
        np.greater_equal(
            left[start : start + _CHUNK_ROWS] @ right,
            0,
            out=is_near[start : start + _CHUNK_ROWS],
        )
    return is_near
