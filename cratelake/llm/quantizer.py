"""IVF-PQ for unit vectors: inverted lists with product-quantised residuals (Jégou et al., 2011)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cratelake.llm.batches import sizes_to_offsets, sizes_to_parent_indices
from cratelake.llm.vectors import squared_distances, squared_lengths

CODEWORDS = 256
LLOYD_STEPS = 6
POINT_BATCH_SIZE = 1024

# Slack added to distance bounds on the unit sphere so that rounding error never drops a pair.
ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantizer:
    """Coarse ``centroids`` for the inverted lists and per-subspace residual ``codebooks``."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: pa.ListArray, n_lists: int, n_subspaces: int) -> "Quantizer":
        """Fit on a sample, using its most common vector length as the dimensionality."""
        lengths, counts = np.unique(
            sample.value_lengths().to_numpy(), return_counts=True
        )
        points = _to_unit_vectors(sample, lengths[np.argmax(counts)])
        centroids = _k_means(points, n_lists)
        residuals = points - centroids[_nearest_centroids(points, centroids)]
        parts = np.array_split(residuals, min(n_subspaces, points.shape[1]), axis=1)
        return cls(centroids, [_k_means(part, CODEWORDS) for part in parts])

    def directions(self, vectors: pa.ListArray) -> np.ndarray:
        return _to_unit_vectors(vectors, self.centroids.shape[1])

    def assign(
        self, points: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest list and a mask of the lists to probe.

        A list is probed if its boundary with the nearest list is within ``radius`` of the point.
        """
        distances = squared_distances(points, self.centroids)
        list_ids = distances.argmin(1)
        centroid_distances = np.sqrt(
            np.maximum(squared_distances(self.centroids[list_ids], self.centroids), 0)
        )
        return (
            list_ids,
            distances - distances.min(1, keepdims=True)
            <= 2 * radius * centroid_distances + ROUNDING_TOLERANCE,
        )

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ code (one byte per subspace) and its reconstruction error."""
        parts = self._residual_parts(points, list_ids)
        codes = [
            _nearest_centroids(part, codebook)
            for part, codebook in zip(parts, self.codebooks)
        ]
        errors = [
            part - codebook[code]
            for part, codebook, code in zip(parts, self.codebooks, codes)
        ]
        return np.stack(codes, 1).astype(np.uint8), np.sqrt(
            sum(map(squared_lengths, errors))
        )

    def asymmetric_distances(
        self, points: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Look up squared distances from a list's PQ codes (rows) to exact points (columns)."""
        distances = np.zeros((len(codes), len(points)), np.float32)
        for part, codebook, code in zip(
            self._residual_parts(points, list_id), self.codebooks, codes.T
        ):
            distances += squared_distances(codebook, part).astype(np.float32)[code]
        return distances

    def _residual_parts(
        self, points: np.ndarray, list_ids: np.ndarray | int
    ) -> list[np.ndarray]:
        return np.array_split(
            points - self.centroids[list_ids], len(self.codebooks), axis=1
        )


def _to_unit_vectors(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """L2-normalise the vectors, then zero-pad or truncate them to ``dimensions``.

    Neither padding nor truncation increases the distance between two vectors.
    """
    sizes = vectors.value_lengths().to_numpy()
    starts = sizes_to_offsets(sizes)[:-1]
    row_indices = sizes_to_parent_indices(sizes)
    values = vectors.flatten().to_numpy().astype(np.float64)
    values /= np.sqrt(np.add.reduceat(values * values, starts))[row_indices]
    col_indices = np.arange(len(values)) - starts[row_indices]
    in_bounds = col_indices < dimensions
    points = np.zeros((len(sizes), dimensions))
    points[row_indices[in_bounds], col_indices[in_bounds]] = values[in_bounds]
    return points


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(POINT_BATCH_SIZE, len(points), POINT_BATCH_SIZE))
    return np.concatenate(
        [squared_distances(batch, centroids).argmin(1) for batch in batches]
    )


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first points. Assumes the points are shuffled."""
    centroids = points[:n_clusters].copy()
    for _ in range(LLOYD_STEPS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, coords, len(centroids)) for coords in points.T], 1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
