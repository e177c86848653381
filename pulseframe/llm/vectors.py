"""Shared helpers for vector operators, which expect an integer ``vec_id`` and an array ``embedding`` column.

A vector is *valid* unless it is null, zero, or contains a null or non-finite component. Vectors with fewer dimensions
than the widest valid one are treated as zero-padded.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound on the rounding error of distances derived from inner products of unit vectors.
ROUNDING_TOLERANCE = 1e-6


def is_valid_embedding() -> Column:
    """Return whether ``embedding`` has a finite, non-zero norm. Nulls evaluate to false."""
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return F.coalesce(
        squared_norm.between(math.ulp(0.0), np.finfo(float).max.item()), F.lit(False)
    )


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert valid embeddings to the rows of a float64 matrix, zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < pc.list_value_length(embeddings).to_numpy()[:, None]] = (
        pc.list_flatten(embeddings)
    )
    return matrix


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def paired_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the row-wise inner products of ``left[rows]`` and ``right[columns]``.

    Unlike matrix multiplication, this rounds identical pairs the same way regardless of position, preserving ties.
    """
    chunk_size = max(2**18 // left.shape[1], 1)
    chunks = (
        (left[rows[i : i + chunk_size]] * right[columns[i : i + chunk_size]]).sum(1)
        for i in range(0, len(rows), chunk_size)
    )
    return np.concatenate([np.empty(0), *chunks])
