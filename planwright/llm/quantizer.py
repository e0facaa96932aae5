"""Product quantization for unit vectors (IVF-PQ): coarse inverted lists and a one-byte code per residual subspace.

Based on Jégou, Douze and Schmid, "Product quantization for nearest neighbor search".
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4
CODEWORDS = 256
FITTING_STEPS = 6
_POINTS_PER_BLOCK = 1024
# The distance between near-identical centres is the square root of a rounded value, so it has only half the precision.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Quantizer:
    """An IVF-PQ model: list `centres`, subspace `codebooks` and the residuals' effective dimension (`directions`)."""

    centres: np.ndarray
    codebooks: np.ndarray
    directions: float

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantizer:
        """Fit the centres and codebooks with k-means. `sample` must hold unit vectors in random order."""
        centres = _fit_k_means(sample.astype(np.float32), lists).astype(np.float64)
        residuals = (sample - centres[_find_nearest_centres(sample, centres)]).astype(
            np.float32
        )
        codebooks = np.stack(
            [
                _fit_k_means(subspace, CODEWORDS)
                for subspace in _split_subspaces(residuals)
            ]
        )
        scatter_matrix = (residuals.T @ residuals).astype(np.float64)
        return cls(
            centres,
            codebooks,
            max(
                1.0,
                np.trace(scatter_matrix) ** 2 / max(np.sum(scatter_matrix**2), 1e-300),
            ),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list ID, PQ code and L2 reconstruction error."""
        list_ids = _find_nearest_centres(vectors, self.centres)
        subspaces = _split_subspaces(vectors - self.centres[list_ids])
        codes = np.stack(
            [
                _find_nearest_centres(subspace, codebook)
                for subspace, codebook in zip(subspaces, self.codebooks)
            ]
        )
        errors = subspaces - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return (
            list_ids,
            codes.T.astype(np.uint8),
            np.sqrt(np.sum(errors**2, axis=(0, 2))),
        )

    def probes(
        self, queries: np.ndarray, radius: float, n_std_devs: float
    ) -> np.ndarray:
        """Return a query-by-list mask of the inverted lists to probe for points within `radius`.

        A point in another list lies beyond the hyperplane midway between that list's centre and the query's
        nearest centre. A random displacement of length `radius` has a standard deviation of
        `radius / sqrt(directions)` along the hyperplane's normal. A list is probed if its hyperplane is within
        `n_std_devs` standard deviations; infinity guarantees full recall.
        """
        distances = _squared_distances(queries, self.centres)
        centre_distances = np.sqrt(
            np.maximum(
                _squared_distances(
                    self.centres[distances.argmin(axis=1)], self.centres
                ),
                0,
            )
        )
        probe_radius = radius * min(1.0, n_std_devs / math.sqrt(self.directions))
        return (
            distances - distances.min(axis=1, keepdims=True)
            <= 2 * centre_distances * probe_radius + _ROUNDING_TOLERANCE
        )

    def distances(
        self, queries: np.ndarray, lists: np.ndarray | int, codes: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from the encoded vectors in `lists` (rows) to unquantized queries (columns).

        Encoded vectors are reconstructed from their codewords, so one matrix product handles any mix of lists.
        """
        residuals = self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            len(codes), -1
        )
        reconstructed = self.centres[lists] + residuals[:, : queries.shape[1]]
        return _squared_distances(
            reconstructed.astype(np.float32), queries.astype(np.float32, copy=False)
        )


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into subvectors grouped by subspace, zero-padding the last subspace."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % SUBSPACE_WIDTH)])
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = (-2 * left) @ right.T
    distances += np.sum(left**2, axis=1)[:, None]
    distances += np.sum(right**2, axis=1)
    return distances


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    blocks = (
        points[start : start + _POINTS_PER_BLOCK]
        for start in range(0, len(points), _POINTS_PER_BLOCK)
    )
    return np.concatenate(
        [_squared_distances(block, centres).argmin(axis=1) for block in blocks]
    )


def _fit_k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centres = points[:n_clusters].copy()
    for _ in range(FITTING_STEPS):
        assignments = _find_nearest_centres(points, centres)
        sizes = np.bincount(assignments, minlength=len(centres))
        sums = np.stack(
            [np.bincount(assignments, column, len(centres)) for column in points.T],
            axis=1,
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres
