"""Test MinHash signatures against exact weighted Jaccard, and clusters against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    min_node_by_component,
    edge_case_rows,
    random_text,
    words_of,
)
from tests.support import assert_rows_equal
from triplesift.llm import linking, queries
from triplesift.llm.bagminhash import ShingleBags
from triplesift.llm.near_dedup import NearDuplicateDetector
from triplesift.llm.words import TokenizedTexts


def shingles(text: str, size: int = 5) -> Counter:
    words = words_of(text)
    return Counter(
        tuple(words[n : n + size]) for n in range(max(1, len(words) - size + 1))
    )


def weighted_jaccard(a: Counter, b: Counter) -> float:
    overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return overlap / (a.total() + b.total() - overlap)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    bags = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(bags, 2)
        if weighted_jaccard(bags[a], bags[b]) >= 0.8
    ]
    cluster_ids = min_node_by_component(bags, edges)
    sizes = Counter(cluster_ids.values())
    return [
        (doc_id, cluster_id, sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in cluster_ids.items()
    ]


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "texts",
    [
        ("a " * 5 + "b " * 100, "a " * 7 + "b " * 70 + "c"),
        ("a a a", "a a a a"),
        ("a", "a " * 9),
        (random_text(0, 3000), random_text(0, 3000) + " " + random_text(1, 1500)),
    ],
    ids=["heavy weights", "one range of levels", "one shingle", "long texts"],
)
def test_signature_match_rate_approximates_weighted_jaccard(texts):
    a, b = ShingleBags.of(TokenizedTexts(texts), 1).signatures(20_000)
    expected = weighted_jaccard(*(shingles(text, 1) for text in texts))
    assert (a == b).mean() == pytest.approx(expected, abs=0.012)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["x", random_text(0, 50) * 3, "", random_text(1, 5000)]
    batch_signatures = ShingleBags.of(TokenizedTexts(texts), 5).signatures(125)
    for text, signature in zip(texts, batch_signatures):
        assert (
            ShingleBags.of(TokenizedTexts([text]), 5).signatures(125) == signature
        ).all()


@pytest.mark.usefixtures("as_if_huge")
def test_large_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, monkeypatch
):
    for name, value in {"TILE_ROWS": 16, "PARTNERS": 2}.items():
        monkeypatch.setattr(linking, name, value)
    base = random_text("base", 200)
    template = random_text("template", 200)
    chain_words = random_text("story", 500).split()
    texts = [base] * 80 + [mutate_text(base, n, n % 7) for n in range(60)]
    texts += [f"{template} {random_text(n, 12 + n)}" for n in range(50)]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 200, 4)]
    texts += [random_text("edge", 44), random_text("edge", 44) + " a b c d e f g h i j"]
    texts += [
        random_text("beyond", 44),
        random_text("beyond", 44) + " a b c d e f g h i j k",
    ]
    texts += ["la " * 50, "la " * 55, "la " * 200, "Two words", "two, WORDS!"]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    assert_rows_equal(
        NearDuplicateDetector().classes(create_documents_df(spark, rows)),
        brute_force_dedup(rows),
    )


def test_large_groups_avoid_all_pairs_verification(spark, monkeypatch):
    pair_counts, original_verify = [], linking._verify

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(linking, "_verify", verify_spy)
    base = random_text("base", 200)
    template = random_text("template", 200)
    rows = [(n, mutate_text(base, n, 1)) for n in range(1000)]
    rows += [(n, f"{template} {random_text(n, 35)}") for n in range(1000, 2000)]
    expected = [(n, 0, 1000, n == 0) if n < 1000 else (n, n, 1, True) for n, _ in rows]
    assert_rows_equal(
        NearDuplicateDetector().classes(create_documents_df(spark, rows)), expected
    )
    assert sum(pair_counts) <= 2 * len(rows)


def test_keeps_one_row_per_cluster_with_edge_cases(spark):
    edge_cases = edge_case_rows()
    long_text = edge_cases[5][1]
    null_id_text = edge_cases[6][1]
    expected = [
        *edge_cases[:6],
        edge_cases[7],
        (1, None),
        (2, null_id_text),
        (3, random_text(3, 80)),
        (3, "same id"),
    ]
    duplicates = [
        edge_cases[6],
        edge_cases[8],
        (9100, ""),
        (9101, mutate_text(long_text, 0, 500)),
        (9102, random_text(3, 80)),
    ]
    docs = create_documents_df(spark, duplicates + expected)
    deduplicated_df = NearDuplicateDetector().drop(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)
    corpus.assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_empty_output(spark):
    assert NearDuplicateDetector().classes(create_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in corpus.read_parquet_records(small_tables, "documents")
    ]
    assert_rows_equal(
        queries.near_duplicate_classes(spark, small_tables), brute_force_dedup(rows)
    )
