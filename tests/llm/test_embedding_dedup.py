"""Test sorted-projection embedding deduplication against all-pairs cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    min_node_by_component,
    read_parquet_records,
)
from tests.support import assert_rows_equal
from triplesift.llm import embedding_dedup, queries
from triplesift.llm.embedding_dedup import find_near_duplicate_vectors

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    cluster_ids = min_node_by_component(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    return [
        (n, int(degree), cluster_ids[n], cluster_ids[n] == n)
        for n, degree in zip(ids, adjacency.sum(axis=1))
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_counts_each_pair_once_in_clusters_larger_than_window(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(150, 24))
    borderline = base[:80] + rng.normal(size=(80, 24)) * 0.32
    cluster = base[100] + rng.normal(size=(150, 24)) * 0.2
    vectors = np.vstack(
        [base, borderline, cluster, np.tile(cluster[0], (190, 1)), base[:5] * 1e9]
    )
    ids = (rng.permutation(len(vectors)) * 7 - 100).tolist()
    df = create_documents_df(spark, zip(ids, vectors.tolist()), EMBEDDINGS_SCHEMA)
    assert_rows_equal(
        find_near_duplicate_vectors(df, window=6), brute_force_dedup(ids, vectors)
    )


def test_counts_dense_clusters_exactly_without_all_pairs_comparison(spark, monkeypatch):
    tile_dfs = []
    original_tiles = embedding_dedup._LshPasses.tiles

    def tiles_spy(passes, nodes):
        tile_dfs.append(original_tiles(passes, nodes))
        return tile_dfs[-1]

    monkeypatch.setattr(embedding_dedup._LshPasses, "tiles", tiles_spy)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(200, 24))
    neighbour = base[0] + rng.normal(size=24) * 0.3
    clusters = [
        (base[0], 1800, 0.02),
        (base[0], 20, 0.3),
        (neighbour, 60, 0.05),
        (base[1], 90, 0.05),
    ]
    noisy = (
        centroid + rng.normal(size=(n_rows, 24)) * noise
        for centroid, n_rows, noise in clusters
    )
    vectors = np.vstack([base, *noisy, np.tile(base[1], (30, 1))])
    ids = rng.permutation(len(vectors)).tolist()
    df = create_documents_df(spark, zip(ids, vectors.tolist()), EMBEDDINGS_SCHEMA)
    assert_rows_equal(
        find_near_duplicate_vectors(df, window=8), brute_force_dedup(ids, vectors)
    )
    # Comparing all pairs in the largest cluster would send each member to about 25 tiles per pass.
    rows_per_pass = [
        count for _, count in tile_dfs[0].groupBy("pass").count().collect()
    ]
    assert np.mean(rows_per_pass) < 6 * len(vectors)


def test_invalid_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (20, [1e-200]),
        *[(21, [1e200, 0.0])] * 2,
    ]
    expected = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), None)]
    expected += [(20, 2, 20, True), *[(21, 2, 20, False)] * 2]
    assert_rows_equal(
        find_near_duplicate_vectors(
            create_documents_df(spark, rows, EMBEDDINGS_SCHEMA)
        ),
        expected,
    )


def test_empty_input_returns_empty_output(spark):
    assert find_near_duplicate_vectors(
        create_documents_df(spark, [], EMBEDDINGS_SCHEMA)
    ).isEmpty()


def test_query_matches_brute_force(spark, small_tables):
    rows = read_parquet_records(small_tables, "embeddings")
    ids, vectors = ([row[name] for row in rows] for name in ("vec_id", "embedding"))
    result_df = queries.embedding_duplicates(spark, small_tables)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_rows_equal(result_df, brute_force_dedup(ids, np.array(vectors)))
