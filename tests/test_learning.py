"""Tests for the learned models, including evaluation on held-out data."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.support import assert_rows_equal, create_df, iri, sorted_rows, parse_triples
from triplesift.learning import classes, communities, links, low_rank, scores
from triplesift.queries import sql
from triplesift.sources.matrix_text import MATRIX_SCHEMA
from triplesift.sources.tables import TYPE

LINKS_SQL = f"""
SELECT DISTINCT s, o FROM triples WHERE s[1] = '<' AND o[1] = '<' AND s <> o AND p <> '{TYPE}'
"""


def held_out(text: str, modulus: int) -> bool:
    return zlib.crc32(text.encode()) % modulus == 0


def copy_tables(source_dir: str, target_dir, *names: str, **transforms) -> str:
    """Copy Parquet tables, applying a per-row function to each table named in ``transforms``."""
    for name in (*names, *transforms):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [transforms.get(name, dict)(row) for row in table.to_pylist()]
        pq.write_table(
            table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def test_saved_model_scores_new_entities(spark, tmp_path):
    triples = create_df(spark, parse_triples("apb apc apd bqc"))
    features = scores.add_usage_features(
        create_df(spark, zip(map(iri, "abcdpq")), "term string"), triples
    )
    scores.fit(features.withColumn("log_score", F.col("log_degree"))).save(
        str(tmp_path / "model")
    )
    terms = create_df(spark, zip(map(iri, "xy")), "term string")
    new_triples = create_df(spark, parse_triples("xpy xpz xpw"))
    predictions = dict(
        sorted_rows(scores.predict_scores(str(tmp_path / "model"), terms, new_triples))
    )
    assert predictions == pytest.approx(
        {iri("x"): np.log(4), iri("y"): np.log(2)}, abs=0.01
    )


def test_class_model_handles_many_classes_sharing_a_predicate(spark):
    members = [
        (f"{a}-{b}-{n}", f"{a}-{b}")
        for a in range(30)
        for b in range(30)
        for n in range(4)
    ]
    usage = [
        (s, f"{part}{label.split('-')[part]}")
        for s, label in members
        for part in (0, 1)
    ]
    usage = create_df(spark, usage, "s string, p string")
    train_labels = create_df(spark, members, "s string, class_term string").filter(
        "s NOT LIKE '%0'"
    )
    assert_rows_equal(
        classes.ClassModel.fit(usage, train_labels).predict(usage), members
    )


@pytest.mark.usefixtures("as_if_huge")
def test_closure_rates_count_every_path_through_hubs(spark):
    randrange = random.Random(4).randrange
    edges = {(randrange(60), randrange(60)) for _ in range(400)} | {
        (0, n) for n in range(80)
    }
    edges = {(s, o) for s, o in edges | {(n, 0) for n in range(0, 90, 2)} if s != o}
    out_degrees = Counter(s for s, _ in edges)
    paths = [
        (s, via, o)
        for s, via in edges
        for middle, o in edges
        if via == middle and s != o
    ]
    expected = {
        bucket: np.mean(
            [
                (s, o) in edges
                for s, via, o in paths
                if out_degrees[via].bit_length() == bucket + 1
            ]
        )
        for bucket in {out_degrees[via].bit_length() - 1 for _, via, _ in paths}
    }
    edges_df = create_df(spark, edges, "s long, o long")
    assert links.compute_closure_rates(
        edges_df, links.compute_degrees(edges_df)
    ) == pytest.approx(expected)


def suggestions_by_subject(df, edges: set[tuple], k: int) -> dict[str, list[str]]:
    """Assert that the suggestions are valid and complete, and return them in rank order per subject."""
    objects = {o for _, o in edges}
    suggestions = {s: [] for s, _ in edges}
    for s, rank, o in sorted_rows(df):
        suggestions[s].append(o)
        assert rank == len(set(suggestions[s]))
        assert o in objects and o != s and (s, o) not in edges
    for s, n_links in Counter(s for s, _ in edges).items():
        assert len(suggestions[s]) == min(k, len(objects) - n_links - (s in objects))
    return suggestions


@pytest.mark.usefixtures("as_if_huge")
def test_suggests_k_links_unless_candidates_are_exhausted(spark, monkeypatch):
    monkeypatch.setattr(links, "_PIECE", 4)
    randrange = random.Random(3).randrange
    edges = {(f"n{randrange(20)}", f"n{randrange(20)}") for _ in range(50)}
    edges = {(s, o) for s, o in edges if s != o} | {("hub", f"n{n}") for n in range(18)}
    suggestions_df = links.suggest_links(
        create_df(spark, edges, "s string, o string"), 3
    )
    assert len(suggestions_by_subject(suggestions_df, edges, 3)["hub"]) < 3


def assert_top_singular_vectors(df, cells: list[tuple], k: int) -> None:
    rows, columns, values = map(np.array, zip(*cells))
    column_ids, columns = np.unique(columns, return_inverse=True)
    matrix = np.zeros((rows.max() + 1, len(column_ids)))
    matrix[rows, columns] = values
    actual = sorted_rows(df)
    assert [row[:2] for row in actual] == [
        (c + 1, j) for c in range(k) for j in column_ids
    ]
    loadings, singular_values = (
        np.array([row[n] for row in actual]).reshape(k, -1) for n in (2, 3)
    )
    assert loadings @ loadings.T == pytest.approx(np.eye(k), abs=1e-6)
    assert (singular_values == singular_values[:, :1]).all()
    assert singular_values[:, 0] == pytest.approx(
        np.linalg.norm(matrix @ loadings.T, axis=0)
    )
    assert singular_values[:, 0] == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:k], rel=0.02
    )


@pytest.mark.parametrize(
    ("cells", "rank"),
    [
        (
            [
                (0, 0, 1.0),
                (0, 7, 2.0),
                (1, 0, 2.0),
                (1, 7, 4.0),
                (2, 9, -3.0),
                (3, 11, 0.0),
            ],
            2,
        ),
        ([(n, n, 10.0**-n) for n in range(5)] + [(0, 4, 30.0)], 5),
        ([(n, n, 1.0 if n < 5 else 0.9) for n in range(600)], 5),
    ],
    ids=["low rank", "steep spectrum", "flat spectrum"],
)
def test_truncated_svd_handles_edge_case_matrices(spark, cells, rank):
    actual = low_rank.truncated_svd(create_df(spark, cells, MATRIX_SCHEMA), 5)
    assert_top_singular_vectors(actual, cells, rank)


def test_community_detection_separates_loosely_connected_cliques(spark):
    cliques = [[f"{name}{n}" for n in range(8)] for name in "abcd"]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [("a1", "b1"), ("b2", "c2"), ("c3", "d3"), ("b1", "a1"), ("a0", "a0")]
    actual = communities.find_communities(create_df(spark, edges, "s string, o string"))
    assert_rows_equal(
        actual, [(term, clique[0]) for clique in cliques for term in clique]
    )


def test_community_detection_raises_at_iteration_limit(spark, monkeypatch):
    monkeypatch.setattr(communities, "SAFETY_LIMIT", 1)
    with pytest.raises(RuntimeError, match="still moving"):
        communities.find_communities(
            create_df(spark, combinations("abcdef", 2), "s string, o string")
        )
