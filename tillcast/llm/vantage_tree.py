"""A vantage-point tree (Yianilos, 1993) over 64-bit fingerprints under Hamming distance."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

VANTAGE_TRIALS = 8
TRIAL_POINTS = 512
QUERIES_PER_COMPARISON = 2048


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of bits that differ between unsigned fingerprints."""
    return np.bitwise_count(left ^ right)


class Split(NamedTuple):
    """Internal node. Points within ``radius`` of ``vantage`` go ``inside``; each child is a split or a leaf index."""

    vantage: np.uint64
    radius: int
    inside: "Split | int"
    outside: "Split | int"


def _sample_evenly(points: np.ndarray, count: int) -> np.ndarray:
    return points[:: -(-len(points) // count)]


class VantageTree:
    """Splits distinct points at the median distance from a vantage point into leaves of at most ``leaf_size``."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.points = points
        self.leaves: list[np.ndarray] = []
        self._leaf_size = leaf_size
        self._root = self._grow(np.arange(len(points)))

    def _grow(self, indices: np.ndarray) -> Split | int:
        if len(indices) <= self._leaf_size:
            self.leaves.append(indices)
            return len(self.leaves) - 1
        points = self.points[indices]
        # Pick the candidate with the highest distance variance, so that fewer points lie near the split boundary.
        candidates = _sample_evenly(points, VANTAGE_TRIALS)
        vantage = candidates[
            hamming_distance(candidates[:, None], _sample_evenly(points, TRIAL_POINTS))
            .var(axis=1)
            .argmax()
        ]
        distances = hamming_distance(points, vantage)
        cumulative_counts = np.bincount(distances).cumsum()[:-1]
        radius = int(np.abs(cumulative_counts - len(points) / 2).argmin())
        is_inside = distances <= radius
        return Split(
            vantage,
            radius,
            self._grow(indices[is_inside]),
            self._grow(indices[~is_inside]),
        )

    def reach(
        self, queries: np.ndarray, max_bits: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf index with the indices of the queries that are within ``max_bits`` of the leaf's region.

        By the triangle inequality, a query's and its neighbour's distances from a vantage point differ by at most
        ``max_bits``, so other branches can be pruned. With ``max_bits=0``, every query maps to exactly one leaf.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if isinstance(node, int):
                yield node, query_indices
            else:
                distances = hamming_distance(queries[query_indices], node.vantage)
                stack.append(
                    (node.outside, query_indices[distances > node.radius - max_bits])
                )
                stack.append(
                    (node.inside, query_indices[distances <= node.radius + max_bits])
                )

    def neighbours(self, queries: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
        """Yield batches of ``(query index, point index)`` rows, one row for every pair within ``max_bits``."""
        for leaf, query_indices in self.reach(queries, max_bits):
            point_indices = self.leaves[leaf]
            for start in range(0, len(query_indices), QUERIES_PER_COMPARISON):
                batch = query_indices[start : start + QUERIES_PER_COMPARISON]
                matches = np.flatnonzero(
                    hamming_distance(queries[batch, None], self.points[point_indices])
                    <= max_bits
                )
                yield np.column_stack(
                    [
                        batch[matches // len(point_indices)],
                        point_indices[matches % len(point_indices)],
                    ]
                )
