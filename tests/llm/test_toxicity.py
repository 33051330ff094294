"""Tests for maximal segment search and for the toxicity model on held-out documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    random_text,
    collect_records,
)
from tests.support import create_df
from triplesift.llm import queries
from triplesift.llm.toxicity import ToxicityModel, maximal_segments

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ["wozzock", "wozzocks", "wozzing", "frumple", "snivvel", "quaggle"]


def random_toxic_text(seed: object, num_words: int, every: int = 12) -> str:
    rng = random.Random(str(seed))
    words = random_text(seed, num_words).split()
    words[::every] = rng.choices(INSULTS, k=len(words[::every]))
    return " ".join(words)


def brute_force_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment (the shortest on ties), then recurse on both sides."""
    spans = [(a, b) for b in range(len(scores) + 1) for a in range(b)]
    total, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,) * 4
    )
    if total <= 0:
        return []
    left_segments = brute_force_segments(scores[:a], offset)
    right_segments = brute_force_segments(scores[b:], offset + b)
    return [*left_segments, (offset + a, offset + b, total), *right_segments]


@given(st.lists(st.integers(-6, 6), max_size=30))
def test_maximal_segments_matches_brute_force(scores):
    assert maximal_segments(scores) == brute_force_segments(scores)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [
        (n, random_toxic_text(n, 100) if n < 40 else random_text(n, 20 + n))
        for n in range(300)
    ]
    duplicated_text = f"harbour lighthouse {random_toxic_text('copied', 90)}"
    rows += [(n, f"{random_text(n, 2)} {duplicated_text}") for n in range(-60, 0)]
    labels = [(n, int(n < 40)) for n, _ in rows] + [
        (0, 0),
        (77, None),
        (None, 1),
        (12345, 1),
    ]
    labels += [(n, 0) for n, _ in edge_case_rows()]
    return ToxicityModel.fit(
        create_documents_df(spark, rows + edge_case_rows()),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    passages = [random_toxic_text(f"passage {n}", 25, every=6) for n in range(2)]
    text = f"😀 {random_text('a', 40_000)} {passages[0]} {random_text('b', 40_000)} {passages[1].upper()}"
    (row,) = collect_records(model.score(create_documents_df(spark, [(1, text)])))
    assert row["predicted"] == 1
    assert [
        text[span["start"] : span["end"]].lower() for span in row["passages"]
    ] == passages


def test_classifies_unseen_texts_and_treats_edge_cases_as_clean(spark, model):
    toxic_rows = [(n, random_toxic_text(n, 60)) for n in range(500, 520)] + [
        (520, "wozzled wozzer wozzily")
    ]
    clean_rows = [(n, random_text(n, 200)) for n in range(600, 700)] + [
        (700, "harbour lighthouse " * 9)
    ]
    docs_df = create_documents_df(spark, toxic_rows + clean_rows + edge_case_rows())
    scored_df = model.score(docs_df)
    for row in collect_records(scored_df):
        assert 0 < row["score"] < 1
        assert (
            row["predicted"]
            == (row["score"] >= 0.5)
            == (row["doc_id"] in dict(toxic_rows))
        )
    corpus.assert_extra_columns_preserved(scored_df, "Score")
    filtered_df = model.drop_toxic(docs_df)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs_df.columns,
        len(clean_rows + edge_case_rows()),
    )


def test_model_without_training_data_flags_nothing(spark):
    model = ToxicityModel.fit(
        create_documents_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert model.score(create_documents_df(spark, [])).isEmpty()
    assert (
        model.drop_toxic(
            create_documents_df(spark, [(1, random_toxic_text(1, 50)), (2, None)])
        ).count()
        == 2
    )


def test_toxicity_scores_query_predicts_held_out_labels(spark, medium_tables):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_records(queries.toxicity_scores(spark, medium_tables))
    }
    assert len(results_by_id) == len(
        corpus.read_parquet_records(medium_tables, "documents")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 5 == 0)
        for n, row in results_by_id.items()
    )
    labels = corpus.read_parquet_records(medium_tables, "labels")
    labels = [row for row in labels if results_by_id[row["doc_id"]]["held_out"]]
    y_true, y_pred = np.array(
        [(row["toxic"], results_by_id[row["doc_id"]]["predicted"]) for row in labels]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.7 and y_pred[y_true == 0].mean() <= 0.03
