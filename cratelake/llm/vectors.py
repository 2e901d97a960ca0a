"""Helpers for embeddings stored as Spark columns and NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and non-zero, with only finite, non-null components."""
    min_val = F.array_min(vector)
    max_val = F.array_max(vector)
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = (min_val > -math.inf) & (max_val < math.inf)
    return F.coalesce(
        has_no_nulls & is_finite & ((min_val != 0) | (max_val != 0)), F.lit(False)
    )


def as_matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more vectors of the same dimension to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def squared_lengths(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with a single matrix product.

    This is fast, but the rounding error scales with the vector norms.
    """
    distances = rows @ (-2 * columns.T)
    distances += squared_lengths(rows)[:, None]
    distances += squared_lengths(columns)
    return distances
