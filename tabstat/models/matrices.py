"""Matrix utilities for Arrow batches, and the eigenvector sign convention shared by all decompositions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabstat.frames import aggregate


def to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Stack numeric columns into a float matrix."""
    return np.column_stack(
        [np.asarray(column, dtype=float) for column in batch.columns]
    )


def accumulate_array(
    df: DataFrame,
    shape: tuple[int, ...],
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Sum a model-sized array over all rows: ``add_batch`` updates a per-partition array, and Spark sums the results."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            add_batch(total, batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"entry": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    sums = aggregate(
        df.mapInArrow(compute_partial_sums, "entry bigint, value double"),
        ["entry"],
        value="sum(value)",
    ).toArrow()
    total = np.zeros(shape)
    total.ravel()[sums["entry"].to_numpy()] = sums["value"].to_numpy()
    return total


def leading_signs(vectors: np.ndarray) -> np.ndarray:
    """Return the sign of each column's largest-magnitude entry. Ties within rounding error go to the first entry."""
    magnitudes = np.abs(vectors)
    leading_indices = [
        np.argmax(column >= column.max() * (1 - 1e-12)) for column in magnitudes.T
    ]
    return np.where(
        vectors[leading_indices, np.arange(vectors.shape[1])] < 0, -1.0, 1.0
    )


def principal_axes(
    symmetric_matrix: np.ndarray, n_components: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues, and unit eigenvectors as columns whose largest-magnitude entry is positive."""
    values, vectors = np.linalg.eigh(symmetric_matrix)
    values = values[::-1][:n_components]
    vectors = vectors[:, ::-1][:, :n_components]
    return np.maximum(values, 0), vectors * leading_signs(vectors)
