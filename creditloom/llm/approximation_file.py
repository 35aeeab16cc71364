"""A vector-approximation file (Weber, Schek and Blott, 1998) for one block of integer vectors.

Each component is quantized to a cell index. The cells bound a vector's distance to a query (here
the negated inner product), so only a few vectors need exact scoring.
"""

from dataclasses import dataclass

import numpy as np

_NO_SCORE = np.iinfo(np.int64).min
_COMPONENTS_PER_READ = 2**21


@dataclass(frozen=True)
class ApproximationFile:
    """Vectors sorted by ``ids``, their ``cells``, and each cell's value range per dimension."""

    ids: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, bits: int
    ) -> "ApproximationFile":
        """Quantize each dimension into ``2**bits`` cells of roughly equal frequency."""
        n_cells, n_dimensions = 2**bits, vectors.shape[1]
        sorted_values = np.sort(vectors, axis=0)
        lows = sorted_values[np.arange(n_cells) * len(ids) // n_cells]
        cells = np.empty(vectors.shape, np.min_scalar_type(n_cells - 1))
        highs = lows.copy()
        for d in range(n_dimensions):
            cells[:, d] = np.searchsorted(lows[:, d], vectors[:, d], "right") - 1
            np.maximum.at(highs[:, d], cells[:, d], vectors[:, d])
        return cls(ids, vectors, cells, lows, highs)

    def corners(self) -> np.ndarray:
        """Return the upper corner of each vector's cell concatenated with its lower corner."""
        dimensions = np.arange(self.cells.shape[1])
        corners = self.highs[self.cells, dimensions], self.lows[self.cells, dimensions]
        return np.hstack(corners).astype(np.float64)

    def search(
        self, corners: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Find the top k vectors for each query, excluding self-matches.

        Candidates are read in growing batches, by descending score upper bound, until the next
        one cannot reach the current kth score. Ties go to the smaller id.

        Returns the query ids, vector ids, scores and number of vectors read.
        """
        candidates, upper_bounds = self._promising(corners, query_ids, queries, k)
        scores = np.full((len(queries), k), _NO_SCORE)
        best_rows = np.zeros((len(queries), k), np.int64)
        active = np.arange(len(queries))
        offset = 0
        batch_size = k
        n_read = 0
        while offset < candidates.shape[1]:
            active = active[upper_bounds[active, offset] >= scores[active, -1]]
            if not len(active):
                break
            batch_size = max(
                1, min(batch_size, _COMPONENTS_PER_READ // max(1, queries[active].size))
            )
            batch = candidates[active, offset : offset + batch_size]
            exact_scores = np.einsum("qcd,qd->qc", self.vectors[batch], queries[active])
            exact_scores[
                np.isneginf(upper_bounds[active, offset : offset + batch_size])
            ] = _NO_SCORE
            merged_scores = np.hstack([scores[active], exact_scores])
            merged_rows = np.hstack([best_rows[active], batch])
            top_k = np.lexsort((merged_rows, ~merged_scores))[:, :k]
            scores[active] = np.take_along_axis(merged_scores, top_k, axis=1)
            best_rows[active] = np.take_along_axis(merged_rows, top_k, axis=1)
            offset = offset + batch_size
            batch_size = 2 * batch_size
            n_read = n_read + batch.size
        found = scores > _NO_SCORE
        return (
            query_ids[np.nonzero(found)[0]],
            self.ids[best_rows[found]],
            scores[found],
            n_read,
        )

    def _promising(
        self, corners: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k candidates and their score upper bounds, highest first."""
        positive = queries.clip(min=0).astype(float)
        negative = queries.clip(max=0).astype(float)
        upper_bounds = np.hstack([positive, negative]) @ corners.T
        lower_bounds = np.hstack([negative, positive]) @ corners.T
        # Widen the bounds by the worst-case floating-point rounding error.
        max_abs_score = np.abs(queries).sum(axis=1, keepdims=True) * np.abs(
            corners
        ).max(initial=0)
        tolerance = max_abs_score * (corners.shape[1] + 1) * np.finfo(float).eps
        upper_bounds += tolerance
        lower_bounds -= tolerance
        is_self_match = query_ids[:, None] == self.ids
        upper_bounds[is_self_match] = lower_bounds[is_self_match] = -np.inf

        kth_lower_bound = np.partition(lower_bounds, -min(k, len(self.ids)))[
            :, [-min(k, len(self.ids))]
        ]
        n_candidates = (upper_bounds >= kth_lower_bound).sum(axis=1).max()
        candidates = np.argpartition(upper_bounds, -n_candidates)[:, -n_candidates:]
        upper_bounds = np.take_along_axis(upper_bounds, candidates, axis=1)
        order = np.argsort(-upper_bounds)
        return np.take_along_axis(candidates, order, 1), np.take_along_axis(
            upper_bounds, order, 1
        )
