"""Tests that plans for graphs too large to broadcast return the same rows and shuffle little."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import DenseGraph
from tests.support import (
    CHANGES_SCHEMA,
    assert_rows_equal,
    make_change,
    create_df,
    iri,
    sorted_rows,
    setting,
)
from tests.test_ranking import expected_rows, random_triples
from triplesift.functions import numeric
from triplesift.jobs.reduce import reduce_files
from triplesift.jobs.transition_tables import TransitionTables
from triplesift.learning import classes, communities, links
from triplesift.operators import (
    block_walk,
    filters,
    rank_groups,
    rank_limit,
    ranking,
    transitions,
    walk,
)
from triplesift.operators import graph as graphs
from triplesift.operators.dictionaries import decode_scores
from triplesift.operators.graph import Graph
from triplesift.operators.triples import counts_by_group
from triplesift.plans import blocks, lineage, sizing, skew
from triplesift.queries.common import create_run
from triplesift.sources import versioned
from triplesift.sources.matrix_text import read_matrix_text
from triplesift.sources.ntriples import read_export, write_dump
from triplesift.sources.run_folder import Stage

BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
TWO_STEP_SETTINGS = walk.WalkSettings(max_steps=2)
ROWS = random_triples(7)


@pytest.fixture
def grow(configure, monkeypatch):
    """Return a function that forces large-graph plans and makes using ``DataFrameWalk`` fail."""

    def force_large_graph_plans() -> None:
        configure(BROADCAST_THRESHOLD_CONF, -1)
        monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
        monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        monkeypatch.setattr(block_walk, "MIN_TRIPLES_PER_BLOCK", 35)
        monkeypatch.setattr(
            walk.DataFrameWalk, "__init__", lambda *_: pytest.fail("links were listed")
        )

    return force_large_graph_plans


@pytest.fixture
def assert_same_when_large(grow):
    def compare(compute) -> None:
        expected = sorted_rows(compute())
        assert expected
        grow()
        assert_rows_equal(compute(), expected)

    return compare


@pytest.fixture
def calls_of(monkeypatch):
    """Return a helper that spies on a function and records each call's positional arguments."""

    def spy(target, name: str) -> list[tuple]:
        calls, original = [], getattr(target, name)

        def record_call(*args, **kwargs):
            calls.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, record_call)
        return calls

    return spy


@pytest.fixture(scope="module")
def graph(spark):
    return Graph.of(create_df(spark, ROWS))


def get_shuffle_partitioning(df) -> list[tuple[str, int]]:
    """Return the keys and partition count of each hash shuffle in the physical plan."""
    plan = re.sub(r"#\w+", "", df._jdf.queryExecution().executedPlan().toString())
    return [
        (keys, int(n))
        for keys, n in re.findall(r"hashpartitioning\((.*), (\d+)\),", plan)
    ]


def dense_embeddings(graph, dim: int, steps: int) -> dict[str, np.ndarray]:
    initial_rows = sorted_rows(
        graph.index.terms.select("term", "degree", numeric.random_vector("id", dim, 0))
    )
    terms, degrees, vectors = map(np.array, zip(*initial_rows))
    adjacency = np.zeros((len(terms), len(terms)))
    for triple in ROWS:
        for pair in combinations(np.searchsorted(terms, triple), 2):
            adjacency[pair] += 1
    for _ in range(steps):
        vectors = (
            (adjacency + adjacency.T)
            * (1 - 0.9 / degrees)
            * np.minimum(1, 30 / degrees)
            @ vectors
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        u, _, vt = np.linalg.svd(vectors - vectors.mean(axis=0), full_matrices=False)
        vectors = u @ vt / np.linalg.norm(u, axis=1, keepdims=True)
    return dict(zip(terms.tolist(), vectors))


def test_hub_subject_is_balanced_across_blocks(spark, grow):
    grow()
    triples_df = spark.range(4000).selectExpr("'hub' AS s", "'p' AS p", "hex(id) AS o")
    with block_walk.open_walk(Graph.of(triples_df).network()) as walker:
        block_sizes = walker.blocks.links.map(
            lambda block: block.ends.shape[1]
        ).collect()
    assert (
        sum(block_sizes) == 4000
        and max(block_sizes) < 1.5 * 4000 / spark.sparkContext.defaultParallelism
    )


def test_hash_uniform_array_matches_column_expression(spark):
    keys = spark.range(100).select(F.xxhash64("id").alias("key"))
    keys, expected = zip(
        *sorted_rows(keys.select("key", numeric.hash_uniform("key", seed=401)))
    )
    assert numeric.hash_uniform_array(np.array(keys), 401).tolist() == list(expected)


def test_communities_are_unchanged_when_hubs_are_split(spark, grow, monkeypatch):
    cliques = [[f"{name}{n}" for n in range(5)] for name in "abc"]
    edges = [pair for clique in cliques for pair in combinations([*clique, "hub"], 2)]
    edges = create_df(spark, edges, "s string, o string")
    expected = sorted_rows(communities.find_communities(edges))
    grow()
    monkeypatch.setattr(communities, "MIN_EDGES_PER_BLOCK", 30)
    assert_rows_equal(communities.find_communities(edges), expected)
    assert {name for _, name in expected} == {"a0", "b0", "c0"}


def test_accelerated_ranking_matches_with_large_graph_plan(
    graph, assert_same_when_large
):
    settings = walk.WalkSettings(max_steps=4)
    assert_same_when_large(
        lambda: rank_limit.rank_to_convergence(graph, 0.001, settings).scores
    )


def test_transition_table_merge_matches_with_large_graph_plan(
    spark, assert_same_when_large, monkeypatch
):
    changes_df = create_df(
        spark,
        [make_change(1, 1, "delete", "xyz"), make_change(2, 2, "add", "x1x")],
        CHANGES_SCHEMA,
    )
    triples_df = create_df(spark, [*ROWS, tuple(map(iri, "xyz"))])
    shuffle_keys_per_run = []

    def merge_and_decode():
        tables = TransitionTables(spark, lineage.new_scratch_path(spark, "transitions"))
        tables.start_with(triples_df)
        tables.merge(changes_df)
        decoded_df = transitions.decode_matrices(*tables.read().values())
        shuffle_keys_per_run.append(
            [keys for keys, _ in get_shuffle_partitioning(decoded_df)]
        )
        monkeypatch.setattr(versioned, "BUCKET_BYTES", 1000)
        return decoded_df.drop("triple_id", "entity_id")

    assert_same_when_large(merge_and_decode)
    assert not {"s, p, o", "triple_id, entity_id"} & set(shuffle_keys_per_run[-1])


def test_rank_per_group_matches_with_large_graph_plan(spark, assert_same_when_large):
    triples_df = create_df(spark, ROWS).withColumn(
        "source", F.expr("if(s = o, 'loops', NULL)")
    )
    settings = walk.WalkSettings(tolerance=0.03, max_steps=3)
    assert_same_when_large(
        lambda: rank_groups.rank_per_group(triples_df, "source", settings)
    )


def test_reduce_files_matches_with_large_graph_plan(spark, graph, grow, tmp_path):
    (tmp_path / "graph.nt").write_text("".join(f"{' '.join(row)} .\n" for row in ROWS))
    high_score_df = graph.high_triples(
        ranking.rank_graph(graph, TWO_STEP_SETTINGS).scores
    )
    expected = sorted_rows(graph.decode_triples(high_score_df).select("s", "p", "o"))
    grow()
    output_dirs = reduce_files(
        spark, str(tmp_path), create_run(spark).root, ["TRIPLES"], TWO_STEP_SETTINGS
    )
    assert_rows_equal(
        read_export(spark, *output_dirs.values()).select("s", "p", "o"), expected
    )


def test_triples_with_unscored_term_get_no_score(graph, assert_same_when_large):
    scores_df = graph.entities.filter("degree > 2").selectExpr(
        "id", "1 / degree AS score"
    )
    assert_same_when_large(lambda: graph.score_triples(scores_df))
    assert not get_shuffle_partitioning(graph.score_triples(scores_df))


def test_link_suggestions_are_independent_of_head_size(spark, monkeypatch):
    known_links_df = create_df(
        spark, {(s, o) for s, _, o in ROWS if s != o}, "s string, o string"
    )
    expected = sorted_rows(links.suggest_links(known_links_df, 3))
    monkeypatch.setattr(links, "_HEAD", 2)
    assert_rows_equal(links.suggest_links(known_links_df, 3), expected)


def test_distinct_ranking_recovers_from_lost_cached_blocks(spark, grow, monkeypatch):
    original_advance = block_walk.BlockWalk.advance

    def unpersist_and_advance(*args, **metrics):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_advance(*args, **metrics)

    grow()
    monkeypatch.setattr(blocks, "PASSES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(block_walk.BlockWalk, "advance", unpersist_and_advance)
    result_df = ranking.rank_terms(
        create_df(spark, ROWS), walk.WalkSettings(max_steps=4), distinct=True
    )
    assert_rows_equal(result_df, expected_rows(list(set(ROWS)), max_steps=4))
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_class_prediction_does_not_shuffle_individual_votes(spark):
    usage_df = create_df(
        spark, [(f"s{n}", f"p{n % 2}") for n in range(200)], "s string, p string"
    )
    members = [(f"s{n}", f"c{min(n, 140 + n % 2)}") for n in range(200)]
    model = classes.ClassModel.fit(
        usage_df, create_df(spark, members, "s string, class_term string")
    )
    with setting(spark, BROADCAST_THRESHOLD_CONF, -1):
        predictions_df = model.predict(usage_df)
        assert "profile, class_term" not in dict(
            get_shuffle_partitioning(predictions_df)
        )
        assert_rows_equal(
            predictions_df, [(f"s{n}", f"c{140 + n % 2}") for n in range(200)]
        )


def test_entity_paths_partition_count_scales_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    cells_df = spark.range(5000).selectExpr("id AS i", "id AS j", "1D AS val")
    assert ("triple_id", 500) in get_shuffle_partitioning(
        transitions.entity_paths(cells_df, cells_df)
    )


def test_counts_by_group_partition_count_scales_with_row_count(
    spark, grow, monkeypatch
):
    grow()
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    triples_df = spark.range(300).selectExpr(
        "hex(id % 100) AS s", "'p' AS p", "s AS o", "id % 3 AS g"
    )
    counts_df = counts_by_group(triples_df, "g")
    assert dict(get_shuffle_partitioning(counts_df))["term"] >= 90
    expected = [
        (True, None, 300, 100, 101),
        *((False, g, 100, 100, 101) for g in range(3)),
    ]
    assert_rows_equal(counts_df, expected)


@pytest.mark.parametrize("seed", [0, -3, 2**40])
def test_random_vector_entries_match_column_expression(spark, seed):
    keys = spark.range(20).select(F.xxhash64("id").alias("key"))
    keys, expected = zip(
        *keys.select("key", numeric.random_vector("key", 5, seed)).collect()
    )
    assert numeric.random_vector_entries(
        np.array(keys), range(5), seed
    ).T.tolist() == list(expected)


def test_high_triples_avoids_shuffle_for_dense_ids(spark, configure):
    configure(BROADCAST_THRESHOLD_CONF, "32k")
    ids_df = spark.range(-100, 20_000).toDF("triple_id")
    triples_df = ids_df.selectExpr(
        "triple_id", "hex(triple_id) AS s", "'p' AS p", "'o' AS o"
    )
    filtered_df = filters.high_triples(
        triples_df, ids_df.withColumn("score", F.expr("pmod(triple_id, 3)"))
    )
    assert "triple_id" not in dict(get_shuffle_partitioning(filtered_df))
    assert_rows_equal(
        filtered_df.select("triple_id"),
        [(n,) for n in range(-100, 20_000) if n % 3 == 2],
    )


@pytest.mark.parametrize("n_rare", [5, 1500])
def test_rows_with_frequent_predicate_bypass_joins(spark, configure, calls_of, n_rare):
    configure(BROADCAST_THRESHOLD_CONF, "16k")
    common_rows = [(iri(n), iri("common"), iri(-n)) for n in range(5000)]
    rare_rows = [(iri(n), iri(f"rare{n % n_rare}"), iri(n + 1)) for n in range(1500)]
    rare_rows += [(iri(2), None, iri(1))] * 2
    terms = {iri("common"), *map(iri, range(2, 15_000, 3))}
    terms |= {iri(f"rare{n}") for n in range(3, n_rare)}
    terms_df = lineage.materialize(
        create_df(spark, [(term,) for term in terms], "term string")
    )
    lookup_calls = calls_of(filters, "lookup")
    filtered_df = filters.filter_triples_by_terms(
        create_df(spark, common_rows + rare_rows), terms_df, ("s", "p", "o")
    )
    assert_rows_equal(
        filtered_df, [row for row in common_rows + rare_rows if terms & set(row)]
    )
    assert lookup_calls[0][0].count() <= len(rare_rows)


def test_reduce_files_reads_gzip_dump_and_writes_gzip_matrix_copies(
    spark, graph, tmp_path
):
    lines = [("graph.nt", n, f"{' '.join(row)} .") for n, row in enumerate(ROWS, 1)]
    lines = create_df(spark, lines, "file_name string, line_no long, line_text string")
    run = create_run(spark)
    source = str(tmp_path / "dump")
    write_dump(lines, source, compression="gzip")
    output_dirs = reduce_files(
        spark, source, run.root, ["TRIPLES"], TWO_STEP_SETTINGS, readable_codec="gzip"
    )
    high_score_df = graph.decode_triples(
        graph.high_triples(ranking.rank_graph(graph, TWO_STEP_SETTINGS).scores)
    )
    assert_rows_equal(
        read_export(spark, *output_dirs.values()),
        sorted_rows(high_score_df.select("s", "p", "o")),
    )
    for matrix in (Stage.W, Stage.F):
        readable_df = read_matrix_text(spark, run.path(f"{matrix.folder}_readable"))
        assert all(name.endswith(".gz") for name in readable_df.inputFiles())
        assert_rows_equal(readable_df, sorted_rows(run.read(matrix)))


def test_distinct_graph_recounts_degrees_only_for_duplicate_triples(spark, calls_of):
    rows = [*set(ROWS), ROWS[0], ROWS[0]]
    degree_calls = calls_of(graphs, "term_degrees")
    distinct_graph = Graph.of(create_df(spark, rows), distinct=True)
    assert sum(triples_df.count() for triples_df, _ in degree_calls) == 1
    expected = Counter(term for row in set(ROWS) for term in row)
    assert_rows_equal(
        distinct_graph.index.decode(distinct_graph.entities), expected.items()
    )
