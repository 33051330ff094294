"""Link very large clusters of near-duplicate vectors without pairwise comparison.

By the triangle inequality, vectors within half the threshold angle of a centroid are all linked to
each other, so such a dense cluster (the ``crowd`` column) only needs to be counted. This holds for
any centroid, so centroids can be chosen from a sample. Missing a cluster only costs time: its
vectors are compared like any others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplesift.llm.frames import bounded_sample
from triplesift.llm.vectors import to_unit_matrix
from triplesift.plans.lineage import materialize

NO_CLUSTER = -1
# Sample size for choosing centroids, and the minimum number of sampled neighbours per centroid.
SAMPLE_ROWS = 2048
MIN_SAMPLE_NEIGHBORS = 8

_ROUNDING_TOLERANCE = 1e-9


def assign_dense_clusters(
    nodes: DataFrame, threshold: float, dim: int, min_share: float
) -> DataFrame:
    """Add a ``crowd`` column with each ``embedding``'s dense cluster id, or ``NO_CLUSTER``.

    Only clusters that hold roughly ``min_share`` of the rows or more are detected.
    """
    sample = bounded_sample(nodes.select("embedding"), SAMPLE_ROWS).toArrow()[
        "embedding"
    ]
    min_neighbors = max(MIN_SAMPLE_NEIGHBORS, min_share * len(sample))
    centroids = _find_centroids(to_unit_matrix(sample, dim), threshold, min_neighbors)
    if not len(centroids):
        return nodes.withColumn("crowd", F.lit(NO_CLUSTER))
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE

    @F.arrow_udf("int")
    def assign_cluster(vectors: pa.Array) -> pa.Array:
        cosines = to_unit_matrix(vectors, dim) @ centroids.T
        nearest = np.where(
            cosines.max(axis=1) >= min_cosine, cosines.argmax(axis=1), NO_CLUSTER
        )
        return pa.array(nearest, pa.int32())

    # Materialize, because executors may round differently for a vector on a cluster boundary.
    return materialize(nodes.withColumn("crowd", assign_cluster("embedding")))


def build_cluster_links(nodes: DataFrame) -> DataFrame:
    """Return ``(node, other, links)`` for each member of a dense cluster.

    ``other`` is the cluster's smallest node, and ``links`` is the other members' total ``copies``.
    """
    members = nodes.filter(F.col("crowd") != NO_CLUSTER)
    # Safe to broadcast: there are at most SAMPLE_ROWS / MIN_SAMPLE_NEIGHBORS clusters.
    clusters = members.groupBy("crowd").agg(F.min("node"), F.sum("copies"))
    members = members.join(
        F.broadcast(clusters.toDF("crowd", "other", "size")), "crowd"
    )
    return members.select(
        "node", "other", (F.col("size") - F.col("copies")).alias("links")
    )


def _find_centroids(
    unit_vectors: np.ndarray, threshold: float, min_neighbors: float
) -> np.ndarray:
    """Return unit centroids of disjoint neighbourhoods with enough vectors, densest first."""
    is_neighbor = unit_vectors @ unit_vectors.T >= threshold
    unassigned = np.ones(len(unit_vectors), bool)
    centroids = []
    for row in np.argsort(-is_neighbor.sum(axis=1), kind="stable"):
        members = is_neighbor[row] & unassigned
        if unassigned[row] and members.sum() >= min_neighbors:
            vector_sum = unit_vectors[members].sum(axis=0)
            centroids.append(vector_sum / np.linalg.norm(vector_sum))
            unassigned &= ~members
    return np.array(centroids)
