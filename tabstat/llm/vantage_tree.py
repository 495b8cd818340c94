"""Vantage-point trees over 64-bit fingerprints under the Hamming distance (Yianilos 1993)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tabstat.llm.simhash import BITS

VANTAGE_CANDIDATES = 8


@dataclass(frozen=True)
class VantageTree:
    """A vantage-point tree rooted at node 0.

    ``splits`` maps each internal node to its vantage point, threshold and first child; all other nodes are leaves.
    Points within the threshold of the vantage point go to the first child, and the rest to the next node id.
    """

    splits: dict[int, tuple[int, int, int]]

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int, radius: int) -> "VantageTree":
        """Build a tree of distinct unsigned ``points``, at most ``leaf_size`` per leaf, for searches within ``radius``."""
        splits, stack = {}, [(0, np.sort(points))]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) > leaf_size:
                vantage, threshold = _find_best_split(node_points, radius)
                child = 2 * len(splits) + 1
                splits[node] = (vantage, threshold, child)
                is_inside = np.bitwise_count(node_points ^ vantage) <= threshold
                stack += [
                    (child, node_points[is_inside]),
                    (child + 1, node_points[~is_inside]),
                ]
        return cls(splits)

    def descend(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the queries that may have a neighbour within ``radius`` in it.

        By the triangle inequality, a neighbour's distance to a vantage point is within ``radius`` of the query's.
        With a radius of 0, each query reaches only the leaf it belongs to.
        """
        stack = [(0, np.arange(len(queries)))] if len(queries) else []
        while stack:
            node, query_indices = stack.pop()
            if node not in self.splits:
                yield node, query_indices
                continue
            vantage, threshold, child = self.splits[node]
            distances = np.bitwise_count(queries[query_indices] ^ vantage)
            indices_by_side = (
                query_indices[distances <= threshold + radius],
                query_indices[distances > threshold - radius],
            )
            stack += [
                (child + side, indices)
                for side, indices in enumerate(indices_by_side)
                if len(indices)
            ]


def _find_best_split(points: np.ndarray, radius: int) -> tuple[int, int]:
    """Find the split that minimizes comparisons: a balanced one with few points near its threshold."""
    candidates = points[:: max(len(points) // VANTAGE_CANDIDATES, 1)]
    n_inside = np.cumsum(
        [
            np.bincount(np.bitwise_count(points ^ vantage), minlength=BITS + 1)
            for vantage in candidates
        ],
        axis=1,
    )
    padded = np.pad(
        n_inside, [(0, 0), (radius, radius)], constant_values=(0, len(points))
    )
    n_outside = len(points) - n_inside
    comparisons = n_inside * padded[:, 2 * radius :] + n_outside * (
        len(points) - padded[:, : BITS + 1]
    )
    cost = np.where(n_outside > 0, comparisons + abs(n_inside - n_outside), np.inf)
    best_index, threshold = np.unravel_index(cost.argmin(), cost.shape)
    return int(candidates[best_index]), int(threshold)
