"""A vantage-point tree (Yianilos, 1993) for maximum inner product search over one shard of vectors.

An extra coordinate maps all vectors onto a sphere (Bachrach et al., 2014). Queries have 0 in that coordinate, so a
larger inner product means a smaller distance and the triangle inequality applies. The mapping clusters low-norm
vectors near the pole, so each band of similar norms gets its own sphere and subtree (Yan et al., 2018).
"""

from typing import NamedTuple

import numpy as np

from pulseframe.llm.arrays import concat_ranges
from pulseframe.llm.vectors import ROUNDING_TOLERANCE, chord_distance, paired_products

LEAF_ROWS = 256
# A band covers norms down to this fraction of its largest norm, and is extended if needed to fill a leaf.
BAND_SHARE = 0.9


class _Fork(NamedTuple):
    """Internal node that splits vectors at distance ``border`` from ``vantage``. Leaves are arrays of row indices."""

    vantage: np.ndarray
    border: float
    inner: "_Fork | np.ndarray"
    outer: "_Fork | np.ndarray"


class VantageTree:
    """Index over all rows of ``vectors``. ``ids`` must be unique and in ascending order."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> None:
        self.ids, self.vectors = ids, vectors
        norms = np.linalg.norm(vectors, axis=1)
        points = np.zeros((len(ids), vectors.shape[1] + 1))

        def build_subtree(rows: np.ndarray) -> _Fork | np.ndarray:
            if len(rows) <= leaf_rows:
                return rows
            # Use the last row as the vantage point: it is furthest from the parent's, and outliers split best.
            distances = chord_distance(points[rows] @ points[rows[-1]])
            inner, outer = np.array_split(np.argsort(distances, kind="stable"), 2)
            return _Fork(
                points[rows[-1], :-1],
                distances[outer[0]],
                build_subtree(rows[inner]),
                build_subtree(rows[outer]),
            )

        self._bands = []
        remaining = np.argsort(-norms, kind="stable")
        while len(remaining):
            radius = norms[remaining[0]]
            band, remaining = np.split(
                remaining,
                [max((norms[remaining] >= BAND_SHARE * radius).sum(), leaf_rows)],
            )
            points[band] = np.column_stack(
                [vectors[band] / radius, np.sqrt(1 - (norms[band] / radius) ** 2)]
            )
            self._bands.append((radius, build_subtree(band)))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float = 1.0,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, neighbour ids and inner products for up to ``k`` neighbours per query, excluding itself.

        Ties are broken by smaller id. The far subtree is pruned if ``relaxation`` times the distance to the split
        boundary exceeds the current k-th best distance. At 1 the search is exact; above 1, each result's distance is
        within that factor of the true neighbour's.
        """
        norms = np.linalg.norm(queries, axis=1)
        best_scores = np.full((len(queries), k), -np.inf)
        best_ids = np.zeros((len(queries), k), np.int64)

        def update_top_k(
            rows: np.ndarray, active: np.ndarray, scale: np.ndarray
        ) -> None:
            approx_scores = queries[active] @ self.vectors[rows].T
            approx_scores[query_ids[active, None] == self.ids[rows]] = -np.inf
            threshold = best_scores[active, -1]
            if len(rows) > k and (is_unfilled := np.isinf(threshold)).any():
                threshold[is_unfilled] = np.partition(
                    approx_scores[is_unfilled], -k, axis=1
                )[:, -k]
            query_idx, row_idx = np.nonzero(
                approx_scores
                > (threshold - ROUNDING_TOLERANCE**2 * scale[active])[:, None]
            )
            query_idx = active[query_idx]
            row_idx = rows[row_idx]

            updated, counts = np.unique_counts(query_idx)
            scores = np.append(
                best_scores[updated],
                paired_products(queries, query_idx, self.vectors, row_idx),
            )
            ids = np.append(best_ids[updated], self.ids[row_idx])
            ranking = np.lexsort(
                (ids, -scores, np.append(np.repeat(updated, k), query_idx))
            )
            top_k = ranking[
                concat_ranges(
                    np.cumsum(counts + k) - counts - k, np.full(len(updated), k)
                )
            ].reshape(-1, k)
            best_scores[updated], best_ids[updated] = scores[top_k], ids[top_k]

        def visit(
            node: _Fork | np.ndarray, active: np.ndarray, scale: np.ndarray
        ) -> None:
            if not len(active):
                return
            if not isinstance(node, _Fork):
                return update_top_k(node, active, scale)
            margin = (
                chord_distance(queries[active] @ node.vantage / norms[active])
                - node.border
            )

            def may_cross_boundary() -> np.ndarray:
                return (
                    np.abs(margin) - 3 * ROUNDING_TOLERANCE
                ) * relaxation <= chord_distance(
                    best_scores[active, -1] / scale[active]
                )

            visit(node.inner, active[margin < 0], scale)
            visit(node.outer, active[(margin >= 0) | may_cross_boundary()], scale)
            visit(node.inner, active[(margin >= 0) & may_cross_boundary()], scale)

        for radius, root in self._bands:
            upper_bounds = norms * radius
            visit(
                root,
                np.flatnonzero(
                    upper_bounds * (1 + ROUNDING_TOLERANCE) >= best_scores[:, -1]
                ),
                upper_bounds,
            )
        query_idx, rank = np.nonzero(np.isfinite(best_scores))
        return (
            query_ids[query_idx],
            best_ids[query_idx, rank],
            best_scores[query_idx, rank],
        )
