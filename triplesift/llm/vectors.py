"""Shared helpers for the embedding operators."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its components are finite numbers."""
    all_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    return F.coalesce(all_finite, F.lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width), dtype)
    mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert non-zero vectors with :func:`as_matrix` and L2-normalize them without overflow."""
    matrix = as_matrix(vectors, width, np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
