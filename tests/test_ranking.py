"""Tests for random-walk ranking and its variants, on graphs small enough to verify by brute force."""

from __future__ import annotations

import random
import re
from statistics import median

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.brute_force import DenseGraph, items_above_mean
from tests.support import (
    TRIPLES,
    assert_rows_equal,
    create_df,
    iri,
    sorted_rows,
    run_sql,
    parse_triples,
)
from triplesift.operators import (
    rank_groups,
    rank_limit,
    ranking,
    term_index,
    transitions,
    walk,
)
from triplesift.operators.dictionaries import entity_dictionary, triple_dictionary
from triplesift.operators.graph import Graph
from triplesift.operators.walk import WalkSettings
from triplesift.plans.lineage import materialize
from triplesift.sources.matrix_text import MATRIX_SCHEMA

SHORT_WALK_SETTINGS = WalkSettings(max_steps=3)


def random_triples(seed: int, size: int = 120) -> list[tuple]:
    """Generate triples with duplicates, self-loops, predicates as subjects, and one hot subject."""
    randrange = random.Random(seed).randrange
    return [
        (iri(randrange(40) if n % 3 else 0), iri(randrange(4)), iri(randrange(40)))
        for n in range(size)
    ]


def expected_rows(rows, **options) -> list[tuple]:
    scores, steps = DenseGraph(rows).rank(**options)
    return [(term, score, steps) for term, score in scores.items()]


@pytest.mark.parametrize(
    ("words", "steps", "scores"),
    [
        ("apb apb bqc", 26, {"ap": 0.203491628, "b": 0.309852824, "cq": 0.136361196}),
        ("apa pqb", 26, {"a": 0.293065628, "bq": 0.189802044, "p": 0.317584858}),
    ],
    ids=["repeated triple", "term used twice"],
)
def test_scores_match_hand_computed_values(spark, words, steps, scores):
    actual = sorted_rows(ranking.rank_terms(create_df(spark, parse_triples(words))))
    expected = {
        iri(letter): score for letters, score in scores.items() for letter in letters
    }
    assert {term: score for term, score, _ in actual} == pytest.approx(
        expected, abs=1e-9
    )
    assert {row[2] for row in actual} == {steps}


@pytest.mark.usefixtures("as_if_huge")
def test_salting_hubs_does_not_change_scores(spark):
    rows = random_triples(1)
    graph = Graph.of(create_df(spark, rows))
    result = ranking.rank_graph(graph, SHORT_WALK_SETTINGS)
    assert graph.hubs.hashes
    assert (result.iterations, result.converged) == (3, False)
    assert_rows_equal(
        graph.index.decode(result.scores), DenseGraph(rows).rank(max_steps=3)[0].items()
    )
    expected_total = 1 - 0.85**3 * graph.n_entities / (
        graph.n_triples + graph.n_entities
    )
    assert result.scores.groupBy().sum("score").first()[0] == pytest.approx(
        expected_total
    )


def test_hash_collisions_do_not_merge_terms(spark, monkeypatch):
    monkeypatch.setattr(term_index, "HASH_BITS", 5)
    rows = random_triples(2)
    graph = Graph.of(create_df(spark, rows))
    assert graph.index.clashes.count() > 0
    assert_rows_equal(graph.decode_triples(graph.triples).drop("copies"), set(rows))
    scores = ranking.rank_graph(graph, SHORT_WALK_SETTINGS).scores
    assert_rows_equal(
        graph.index.decode(scores), DenseGraph(rows).rank(max_steps=3)[0].items()
    )


def test_copies_column_ranks_like_duplicate_rows_unless_distinct(spark):
    duplicated_rows = parse_triples("apb apb bqc")
    distinct_rows = parse_triples("apb bqc")
    counted_df = create_df(
        spark,
        [(*distinct_rows[0], 4), (*distinct_rows[1], 2)],
        f"{TRIPLES}, copies long",
    )
    assert_rows_equal(
        ranking.rank_terms(counted_df, SHORT_WALK_SETTINGS),
        expected_rows(duplicated_rows, max_steps=3),
    )
    distinct_scores = ranking.rank_terms(counted_df, SHORT_WALK_SETTINGS, distinct=True)
    assert_rows_equal(distinct_scores, expected_rows(distinct_rows, max_steps=3))


@pytest.mark.parametrize(
    "options", [{"damping": 1}, {"tolerance": -1}, {"max_steps": 0}]
)
def test_rejects_invalid_walk_settings(options):
    with pytest.raises(ValueError):
        WalkSettings(**options)


@pytest.mark.parametrize(
    ("limit", "shuffles"), [("10m", 0), (-1, 2)], ids=["small", "large"]
)
def test_walk_step_shuffles_scores_and_sums_but_not_links(
    spark, configure, monkeypatch, capsys, limit, shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    monkeypatch.setattr(walk, "MIN_LINKS_PER_PARTITION", 200)
    graph = Graph.of(create_df(spark, random_triples(1)))
    with walk.DataFrameWalk(graph.network()) as walker:
        walker.move(
            ranking.build_initial_state(graph.network(), graph.n_triples), ["score"]
        ).explain()
    # The plan also shows the one-time aggregation of the cached links by ``i`` and ``j``; exclude it.
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*)\), ENSURE_REQUIREMENTS", capsys.readouterr().out
    )
    assert sum(not re.match(r"i#\w+, j#", key) for key in shuffle_keys) == shuffles


def test_hub_in_every_triple_is_balanced_across_partitions(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(walk, "MAX_LINKS_PER_PARTITION", 1000)
    triples = spark.range(40_000).selectExpr(
        "hex(id) AS s", "'hub' AS p", "hex(-id - 1) AS o"
    )
    with walk.DataFrameWalk(Graph.of(triples).network()) as walker:
        sizes = dict(
            sorted_rows(walker._links.groupBy(F.spark_partition_id()).count())
        ).values()
    assert len(sizes) == 8
    assert max(sizes) < 1.5 * sum(sizes) / 8


def shuffle_partition_sizes(df) -> list[list[int]]:
    """Return the per-partition row counts for each shuffle of links in the physical plan."""
    java_session = df.sparkSession._jsparkSession
    sizes = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += (node.children().apply(n) for n in range(node.children().size()))
        if node.nodeName() == "Exchange" and {"i", "j"} <= set(
            node.schema().fieldNames()
        ):
            java_df = java_session.internalCreateDataFrame(
                node.execute(), node.schema(), False
            )
            partition_ids = (
                DataFrame(java_df, df.sparkSession)
                .select(F.spark_partition_id())
                .toArrow()[0]
            )
            sizes.append(partition_ids.value_counts().field("counts").to_pylist())
    return sizes


@pytest.mark.parametrize("stored", [False, True], ids=["from triples", "from matrices"])
def test_links_between_two_hubs_do_not_skew_shuffles(
    spark, configure, monkeypatch, stored
):
    p = "if(id % 3 = 0, 'type', hex(-id % 999)) AS p"
    o = "if(id % 3 = 0, 'Person', bin(id)) AS o"
    triples = spark.range(60_000).selectExpr("concat('s', id) AS s", p, o)
    if stored:
        triple_dict = triple_dictionary(triples, sort=False)
        incidence = transitions.build_incidence(
            triple_dict, entity_dictionary(triple_dict, sort=False)
        )
        matrices = transitions.triple_to_entity(
            incidence
        ), transitions.entity_to_triple(incidence)
        network, _ = ranking.build_transition_network(*map(materialize, matrices))
    else:
        network = Graph.of(triples).network()
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(walk, "_partition_count", lambda *sizes: 128)
    network.hubs.salts = 512
    shuffles = shuffle_partition_sizes(walk.DataFrameWalk(network)._links)
    assert len(shuffles[0]) == 128
    assert all(max(sizes) <= 2 * median(sizes) for sizes in shuffles)


def test_walk_recovers_from_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(walk, "MAX_LINKS_PER_PARTITION", 300)
    original_step = walk.DataFrameWalk.step

    def evict_cache_and_step(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_step(*args)

    monkeypatch.setattr(walk.DataFrameWalk, "step", evict_cache_and_step)
    rows = random_triples(5)
    assert_rows_equal(
        ranking.rank_terms(create_df(spark, rows), SHORT_WALK_SETTINGS),
        expected_rows(rows, max_steps=3),
    )


def test_walk_unpersists_cached_data(spark):
    ranking.rank_terms(
        create_df(spark, parse_triples("apb")), WalkSettings(max_steps=1)
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_dangling_nodes_redistribute_score_uniformly(spark):
    matrix = create_df(spark, [(0, 1, -3.0), (0, 2, 1.0), (2, 0, 0.0)], MATRIX_SCHEMA)
    scores = ranking.rank_matrix(matrix, WalkSettings(max_steps=1)).scores
    base_score = 0.85 * 2 / 9 + 0.05
    assert_rows_equal(
        scores,
        [(0, base_score), (1, base_score + 0.85 / 4), (2, base_score + 0.85 / 12)],
    )


@pytest.mark.parametrize("max_listed", [1000, 1])
def test_groups_are_ranked_independently(spark, monkeypatch, max_listed):
    monkeypatch.setattr(rank_groups, "MAX_LISTED_GROUPS", max_listed)
    groups = {
        None: random_triples(3),
        "": parse_triples("apb"),
        "-": [("_:a", iri("p"), '"two words"')] * 2 + parse_triples("apb"),
        "é x": random_triples(4, 12),
    }
    rows = [(*triple, name) for name, triples in groups.items() for triple in triples]
    df = create_df(spark, rows, f"{TRIPLES}, source string")
    expected = [
        (name, *row)
        for name, triples in groups.items()
        for row in expected_rows(triples, damping=0.3)
    ]
    assert len({row[-1] for row in expected}) > 1
    assert_rows_equal(
        rank_groups.rank_per_group(df, "source", WalkSettings(damping=0.3)), expected
    )


@pytest.fixture(scope="module")
def table_rows(small_tables):
    return sorted_rows(run_sql(small_tables, "SELECT s, p, o FROM triples"))


def test_error_bound_holds_when_degree_is_a_poor_score_estimate(spark):
    rows = parse_triples("apb") * 500 + [
        (iri(n), iri(f"p{n}"), iri(n + 1)) for n in range(30)
    ]
    graph = Graph.of(create_df(spark, rows))
    result = rank_limit.rank_to_convergence(graph, 0.01, WalkSettings(damping=0.7))
    assert result.converged
    actual = dict(sorted_rows(graph.index.decode(result.scores)))
    assert actual == pytest.approx(DenseGraph(rows).limit(0.7), rel=0.01)


def test_approx_top_k_takes_fewer_iterations_than_full_ranking(spark, medium_tables):
    graph = Graph.of(spark.read.parquet(f"{medium_tables}/triples.parquet"))
    top_k = rank_limit.rank_top_k_approx(graph, 100, 0.05)
    assert top_k.converged and top_k.iterations < ranking.rank_graph(graph).iterations
    converged_scores = dict(
        sorted_rows(rank_limit.rank_to_convergence(graph, 0.01).scores)
    )
    assert all(
        score == pytest.approx(converged_scores[n], rel=0.04)
        for n, score in sorted_rows(top_k.scores)
    )
