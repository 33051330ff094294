"""Tests that sketches, sampling and similarity search stay within their stated error bounds."""

from __future__ import annotations

import random
from itertools import combinations
from math import sqrt

import pytest

from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    create_df,
    iri,
    sorted_rows,
    run_sql,
)
from triplesift.operators import filters, similarity, sketches
from triplesift.queries import estimates, selections, structure
from triplesift.queries.common import read_scored_triples


def test_distinct_counts_are_within_five_percent(spark, medium_tables):
    exact_rows = sorted_rows(run_sql(medium_tables, structure.GRAPH_STATISTICS_SQL))
    approx_rows = sorted_rows(estimates.approx_graph_counts(spark, medium_tables))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def assert_hub_estimates(hubs, degrees: dict[str, int], min_share: float) -> None:
    hubs, threshold = dict(sorted_rows(hubs)), min_share * sum(degrees.values())
    assert {
        term for term, degree in degrees.items() if degree >= threshold
    } <= hubs.keys()
    assert min(degrees[term] for term in hubs) >= threshold / 2
    assert hubs == pytest.approx(
        {term: degrees[term] for term in hubs}, abs=threshold / 2
    )


def test_approx_hub_terms_are_within_error_bounds(spark, medium_tables):
    degrees = dict(sorted_rows(run_sql(medium_tables, structure.ENTITY_DEGREE_SQL)))
    assert_hub_estimates(
        estimates.approx_hub_terms(spark, medium_tables), degrees, 0.001
    )


def test_finds_hubs_when_cardinality_exceeds_sketch_capacity(spark):
    triples_df = spark.range(1, 60_000, numPartitions=6).selectExpr(
        "concat('s', id) AS s",
        "concat('p', floor(log(1.3, id))) AS p",
        "concat('o', id % 9000) AS o",
    )
    terms_df = triples_df.selectExpr("explode(array(s, p, o)) AS term")
    degrees = dict(sorted_rows(terms_df.groupBy("term").count()))
    assert_hub_estimates(sketches.find_hub_terms(triples_df, 0.01), degrees, 0.01)


@pytest.fixture(scope="module")
def scored(medium_tables):
    return sorted_rows(run_sql(medium_tables, selections.DECODE_SCORES_SQL))


def test_top_tenth_threshold_is_near_90th_percentile(spark, medium_tables, scored):
    filtered_df = selections.approx_filter_top_tenth(spark, medium_tables)
    threshold = filtered_df.first().threshold
    scores = [row[-1] for row in scored]
    assert threshold in scores
    assert sum(score > threshold for score in scores) <= 0.105 * len(scores)
    assert sum(score >= threshold for score in scores) >= 0.095 * len(scores)
    assert_rows_equal(
        filtered_df, [(*row, threshold) for row in scored if row[-1] >= threshold]
    )


def test_sample_is_weighted_by_score_and_independent_of_row_order(
    spark, medium_tables, scored
):
    mean_score = sum(row[-1] for row in scored) / len(scored)
    probabilities = {row[0]: min(1, 0.1 * row[-1] / mean_score) for row in scored}
    sample_df = selections.sample_triples_by_score(spark, medium_tables)
    sampled = dict(sorted_rows(sample_df.select("triple_id", "probability")))
    assert sampled == pytest.approx(
        {triple_id: probabilities[triple_id] for triple_id in sampled}
    )
    for is_high in (True, False):
        stratum = {
            triple_id
            for triple_id, probability in probabilities.items()
            if (probability > 0.1) == is_high
        }
        expected = sum(probabilities[triple_id] for triple_id in stratum)
        assert len(stratum & sampled.keys()) == pytest.approx(
            expected, abs=5 * sqrt(expected) + 5
        )
    resampled_df = filters.sample_by_score(
        read_scored_triples(spark, medium_tables).repartition(5), 0.1
    )
    assert_rows_equal(resampled_df.select("triple_id"), zip(sampled))


def test_approx_similar_subjects_matches_reference_sql(spark, medium_tables):
    expected = run_sql(medium_tables, estimates.APPROX_SIMILAR_SUBJECTS_SQL)
    assert_tables_equal(
        estimates.approx_similar_subjects(spark, medium_tables), expected
    )


@pytest.fixture(scope="module")
def crowded_subjects() -> dict[str, set[int]]:
    """Generate subjects, some exact duplicates, from so few facts that every fact is frequent."""
    rng = random.Random(5)
    facts_by_subject = {
        iri(n): set(rng.sample(range(22), rng.randint(3, 10))) for n in range(150)
    }
    return facts_by_subject | {iri(f"copy{n}"): set(range(6)) for n in range(12)}


def search(spark, facts_by_subject: dict[str, set[int]]) -> tuple[set, set]:
    triples = [
        (s, iri(fact % 3), iri(fact))
        for s, facts in facts_by_subject.items()
        for fact in facts
    ]
    actual = similarity.find_similar_subjects(
        create_df(spark, triples + triples[:50]), 0.6, min_facts=5
    )
    eligible_subjects = sorted(
        item for item in facts_by_subject.items() if len(item[1]) >= 5
    )
    pairs = {
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible_subjects, 2)
    }
    actual = sorted_rows(actual)
    assert len(set(actual)) == len(actual)
    return set(actual), {pair for pair in pairs if pair[2] >= 0.6}


def test_prefix_filter_has_no_false_negatives(spark, crowded_subjects):
    actual, expected = search(spark, crowded_subjects)
    assert any(pair[2] == 0.6 for pair in expected)
    assert actual == expected


@pytest.mark.usefixtures("as_if_huge")
def test_finds_all_pairs_when_hundreds_of_subjects_share_each_fact(spark):
    rng = random.Random(6)
    actual, expected = search(
        spark, {iri(n): set(rng.sample(range(20), 8)) for n in range(600)}
    )
    assert actual == expected
