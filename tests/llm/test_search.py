"""Tests that compare pruned top-k search with brute-force scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    create_df,
    sorted_rows,
    run_sql,
)
from triplesift.llm import queries, search

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(
    query_rows: list[tuple], corpus_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in corpus_rows
        ]
        top_hits = sorted(hit for hit in scores if hit[1] != query_id)[:k]
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_hits, 1)
        ]
    return results


@pytest.mark.parametrize("largest", [2, 2**29], ids=["many ties", "beyond doubles"])
def test_grid_search_matches_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(search, "CELL_ROWS", 40)
    vectors = (
        np.random.default_rng(0).integers(-largest, largest + 1, (300, 6)).tolist()
    )
    corpus_rows = [
        (3 * n - 99, vector if n % 3 else vectors[0])
        for n, vector in enumerate(vectors)
    ]
    corpus_rows += [
        corpus_rows[4],
        (1000, []),
        (1001, [1]),
        (1002, [0] * 6),
        (1003, [1] * 9),
    ]
    query_rows = corpus_rows[:90] + corpus_rows[-4:]
    invalid_rows = [
        (2000, None),
        (2001, [1, None]),
        (None, [1] * 6),
        (2002, [2**40] * 6),
    ]
    input_dfs = (
        create_df(spark, rows + invalid_rows, VECTORS_SCHEMA)
        for rows in (query_rows + query_rows[:3], corpus_rows)
    )
    result_df = search.top_k(*input_dfs, 4, skip_own=True, block=4)
    assert_rows_equal(result_df, brute_force_top_k(query_rows, corpus_rows, 4))


def test_index_prunes_blocks_of_unrelated_topics():
    rng = np.random.default_rng(1)
    topics = np.repeat(rng.integers(-50, 51, (64, 32)), 64, axis=0)
    vectors = topics + rng.integers(-3, 4, topics.shape)
    index = search.BlockMaxIndex(np.arange(len(vectors)), vectors, block=32)
    _, ids, _ = index.search(vectors[::41], 5)
    expected = np.argsort(-(vectors[::41] @ vectors.T), axis=1, kind="stable")[:, :5]
    assert ids.tolist() == expected.ravel().tolist()
    assert index.visits <= 4 * len(expected)


def test_top_k_handles_small_and_empty_inputs(spark):
    small_df = create_df(spark, [(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert_rows_equal(
        search.top_k(small_df.limit(1), small_df, 5), [(1, 1, 1, 4), (1, 2, 2, -6)]
    )
    assert (
        search.top_k(small_df, empty_df, 5).isEmpty()
        and search.top_k(empty_df, empty_df, 5).isEmpty()
    )


def test_only_finite_vectors_are_quantized(spark):
    rows = [[0.5, -0.001], [math.nan], [-math.inf], [1.0, None], None]
    df = create_df(spark, enumerate(rows), "vec_id long, embedding array<float>")
    actual = sorted_rows(df.select("vec_id", search.quantize("embedding", 256)))
    assert [vector for _, vector in actual] == [[128, -1], None, None, None, None]


def test_top_inner_products_matches_reference_sql(spark, small_tables):
    view_sql = f"CREATE VIEW embeddings AS FROM '{small_tables}/embeddings.parquet';"
    expected = run_sql(small_tables, view_sql + queries.TOP_INNER_PRODUCTS_SQL)
    assert_tables_equal(queries.top_inner_products(spark, small_tables), expected)
