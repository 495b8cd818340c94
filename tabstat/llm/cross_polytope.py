"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al. 2015).

Each hash applies a pseudo-random rotation (three rounds of sign flips and a fast Hadamard transform) to a unit vector
and returns the nearest signed axis. A table's code concatenates several hashes; the last may use fewer axes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ROTATION_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    dim, n_columns = columns.shape
    columns, buffer = np.array(columns, order="C"), np.empty(
        columns.shape, columns.dtype
    )
    for level in range(dim.bit_length() - 1):
        halves, result = (
            array.reshape(dim >> level + 1, 2, n_columns << level)
            for array in (columns, buffer)
        )
        np.add(halves[:, 0], halves[:, 1], out=result[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=result[:, 1])
        columns, buffer = buffer, columns
    return columns / math.sqrt(dim)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hashes vectors into ``2**bits`` buckets per table. Bucket ``b`` belongs to table ``b >> bits``.

    Vectors are mapped to the unit sphere by inverse stereographic projection around ``centre``, with the equator at
    ``radius``. Unlike L2 normalization, this distinguishes vectors that differ only in magnitude.
    """

    centre: np.ndarray
    radius: float
    bits: int
    signs: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, tables: int, bits: int, seed: int
    ) -> "CrossPolytopeHash":
        """Estimate the centre and radius from a sample of vectors, and generate the random rotations."""
        centre = np.median(sample, axis=0)
        radius = float(np.median(np.linalg.norm(sample - centre, axis=1))) or 1.0
        padded_dim = 1 << sample.shape[1].bit_length()
        shape = (
            tables,
            math.ceil(bits / padded_dim.bit_length()),
            ROTATION_ROUNDS,
            padded_dim,
            1,
        )
        return cls(
            centre,
            radius,
            bits,
            np.random.default_rng(seed).choice(np.float32([-1, 1]), shape),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        unit_vectors = self._on_sphere(vectors)
        buckets = []
        for table in range(len(self.signs)):
            codes = np.full(len(vectors), table)
            for similarities in self._vertices(unit_vectors, table):
                codes = codes * similarities.shape[1] + similarities.argmax(axis=1)
            buckets.append(codes)
        return np.stack(buckets, axis=1)

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` buckets per vector and table most likely to contain its neighbours, best first."""
        unit_vectors = self._on_sphere(vectors)
        buckets = []
        for table in range(len(self.signs)):
            codes = np.full((len(vectors), 1), table)
            scores = np.zeros((len(vectors), 1), np.float32)
            for similarities in self._vertices(unit_vectors, table):
                vertex_order = np.argsort(-similarities, axis=1, kind="stable")
                # The i-th best code paired with the j-th best vertex can make the top n_probes only if i * j <= n_probes.
                rank_products = np.arange(1, codes.shape[1] + 1)[:, None] * np.arange(
                    1, vertex_order.shape[1] + 1
                )
                code_ranks, vertex_ranks = np.nonzero(rank_products <= n_probes)
                scores = scores[:, code_ranks] + np.take_along_axis(
                    similarities, vertex_order[:, vertex_ranks], axis=1
                )
                codes = (
                    codes[:, code_ranks] * similarities.shape[1]
                    + vertex_order[:, vertex_ranks]
                )
                top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :n_probes]
                codes = np.take_along_axis(codes, top_indices, axis=1)
                scores = np.take_along_axis(scores, top_indices, axis=1)
            buckets.append(codes)
        return np.stack(buckets, axis=1)

    def cosines(self, vectors: np.ndarray, tables: int) -> np.ndarray:
        """Concatenate each vector's cosine similarities to the signed axes of every hash in the first ``tables`` tables."""
        unit_vectors = self._on_sphere(vectors)
        return np.hstack(
            [
                similarities
                for table in range(tables)
                for similarities in self._vertices(unit_vectors, table)
            ]
        )

    def axes_of(self, buckets: np.ndarray) -> list[np.ndarray]:
        """Return each bucket's signed-axis index in ``cosines``, per hash. Probes are ranked by these cosines' sum."""
        bits_per_hash = self.signs.shape[3].bit_length()
        widths = [
            min(bits_per_hash, self.bits - used_bits)
            for used_bits in range(0, self.bits, bits_per_hash)
        ]
        offset = (buckets >> self.bits) * sum(1 << width for width in widths)
        remaining_bits = self.bits
        axis_indices = []
        for width in widths:
            remaining_bits -= width
            axis_indices.append(offset + (buckets >> remaining_bits) % (1 << width))
            offset = offset + (1 << width)
        return axis_indices

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        scaled = (vectors - self.centre) / self.radius
        squared_norms = (scaled * scaled).sum(axis=1)
        unit_vectors = np.zeros((self.signs.shape[3], len(vectors)), np.float32)
        unit_vectors[: len(self.centre)], unit_vectors[-1] = 2 * scaled.T / (
            squared_norms + 1
        ), 1 - 2 / (squared_norms + 1)
        return unit_vectors

    def _vertices(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the cosine similarity of every vector to every signed axis, for each hash in a table."""
        remaining_bits = self.bits
        for rotation in self.signs[table]:
            rotated = unit_vectors
            for signs in rotation:
                rotated = hadamard_transform(rotated * signs)
            rotated = rotated[: 1 << min(remaining_bits, len(rotated).bit_length()) - 1]
            remaining_bits -= len(rotated).bit_length()
            yield np.hstack([rotated.T, -rotated.T])
