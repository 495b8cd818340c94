"""Sparse feature vectors for a batch of texts."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from tabstat.llm.arrays import find_run_offsets


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Row ``i`` is the ``offsets[i]:offsets[i + 1]`` slice of its columns and values."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def count(cls, coords: np.ndarray, num_rows: int, column_bits: int) -> "SparseRows":
        """Build a count matrix from coordinates packed as ``row << column_bits | column``. Ignore out-of-range rows."""
        coords = np.sort(coords)
        bounds = find_run_offsets(coords)
        unique_coords = coords[bounds[:-1]]
        offsets = np.searchsorted(
            unique_coords, np.arange(num_rows + 1, dtype=coords.dtype) << column_bits
        )
        columns = (unique_coords[: offsets[-1]] & (2**column_bits - 1)).astype(np.int32)
        return cls(offsets, columns, np.diff(bounds)[: offsets[-1]].astype(np.float32))

    def __add__(self, other: "SparseRows") -> "SparseRows":
        row_keys = np.arange(len(self) + 1) << 32
        coords = np.concatenate(
            [
                np.repeat(row_keys[:-1], matrix.sizes) | matrix.columns
                for matrix in (self, other)
            ]
        )
        unique_coords, inverse = np.unique(coords, return_inverse=True)
        values = np.bincount(
            inverse, np.concatenate([self.values, other.values])
        ).astype(np.float32)
        return SparseRows(
            np.searchsorted(unique_coords, row_keys),
            unique_coords.astype(np.int32),
            values,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (self.columns[start:end], self.values[start:end])
            for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.offsets)

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Return the row sums of ``entries``, which holds one value per stored entry."""
        totals = np.zeros(len(self))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            entries.astype(np.float64), self.offsets[:-1][non_empty]
        )
        return totals

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return self.sums(self.values * weights[self.columns])

    def normalized(self, values: np.ndarray) -> "SparseRows":
        """Return a matrix with the same sparsity pattern and the given positive ``values``, L2-normalized by row."""
        norms = np.sqrt(self.sums(values * values)).astype(np.float32)
        return replace(self, values=values / np.repeat(norms, self.sizes))
