"""Truncated SVD of a sparse matrix by randomised subspace iteration.

A block of vectors is multiplied alternately by the matrix and its transpose, and orthonormalised
after each product. The block stays distributed; only a small triangular factor is ever collected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplesift.functions.numeric import random_vector
from triplesift.operators import dense, sparse
from triplesift.plans.lineage import counted, materialize, release_scratch_tables
from triplesift.plans.skew import HotKeys

# Extra vectors in the block speed up convergence of the top k.
SVD_OVERSAMPLING = 11
# A direction amplified by this factor relative to the weakest vector is almost surely detected.
_CONVERGENCE_FACTOR = 10


def truncated_svd(
    matrix: DataFrame, k: int, tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Return the top ``k`` right singular vectors as ``(component, j, loading, singular_value)``.

    Components are numbered from 1, and there are fewer than ``k`` if the matrix's rank is lower.
    ``tolerance`` is the target relative error of the singular values.
    """
    matrix, num_entries = counted(materialize, matrix.select("i", "j", "val"))
    width = k + SVD_OVERSAMPLING
    columns = matrix.select(F.col("j").alias("i")).distinct()
    block = columns.withColumn("vals", random_vector("i", width, seed))

    operands = [
        (operand, HotKeys.from_sample(operand, "j"))
        for operand in (matrix, sparse.transpose(matrix))
    ]
    history, stale_tables = [], []
    while not _has_converged(history, k, tolerance, num_entries):
        for operand, hot_keys in operands:
            product = materialize(
                dense.multiply_sparse(operand, block, width, hot_keys)
            )
            release_scratch_tables(*stale_tables)
            stale_tables = [product]
            block, estimates = dense.orthonormalize(product, width)
            history.append(estimates)
            width = len(estimates)
            if width == 0:
                return _to_components_df(block.limit(0), [0.0])

    k = min(k, width)
    projected = dense.multiply_sparse(matrix, block, k, hot=operands[0][1])
    norms = projected.agg(
        *(F.sqrt(F.sum(F.col("vals")[c] ** 2)) for c in range(k))
    ).first()
    return _to_components_df(block, list(norms))


def _has_converged(
    history: list[np.ndarray], k: int, tolerance: float, num_entries: int
) -> bool:
    """Check whether the top ``k`` singular values have converged, given each step's estimates."""
    if len(history) < 3:
        return False
    k = min(k, len(history[-1]))
    # In the worst case the error decays as 1 / steps, so this bounds the remaining error.
    if len(history) * np.max(1 - history[-2][:k] / history[-1][:k]) > tolerance:
        return False
    if len(history[-1]) < k + SVD_OVERSAMPLING:
        return True
    # A random start has a share of about 1 / num_entries in any direction, so a missed dominant
    # one would raise some estimate by more than this. This distinguishes repeated singular values
    # from a masked direction.
    if (
        np.max(1 - history[-2] / history[-1])
        < (tolerance / _CONVERGENCE_FACTOR) ** 2 / num_entries
    ):
        return True
    # Estimates plateau while a dominant direction is masked by many weaker ones. Each step amplifies
    # it relative to the block's weakest vector, so require enough steps for it to be detected.
    upper_bound = history[-1][k - 1] * (1 + tolerance)
    return sum(np.log(upper_bound / estimates[-1]) for estimates in history) >= np.log(
        _CONVERGENCE_FACTOR
    )


def _to_components_df(block: DataFrame, singular_values: list[float]) -> DataFrame:
    entries = sparse.transpose(dense.to_cells(block)).filter(
        F.col("i") < len(singular_values)
    )
    component_index = F.col("i").cast("int")
    return entries.select(
        (component_index + 1).alias("component"),
        "j",
        F.col("val").alias("loading"),
        F.lit(singular_values)[component_index].alias("singular_value"),
    )
