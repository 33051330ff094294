"""Test connected components, distances and reachability against a reference BFS."""

from __future__ import annotations

import random

import pytest

from tests import brute_force
from tests.support import assert_rows_equal, create_df
from triplesift.operators import components, reports, traversal

LINKS_SCHEMA = "a string, b string"
NODES = "node string"


def random_links(seed: int, num_nodes: int, num_links: int) -> list[tuple[str, str]]:
    randrange = random.Random(seed).randrange
    return [
        (f"n{randrange(num_nodes)}", f"n{randrange(num_nodes)}")
        for _ in range(num_links)
    ]


def chain_links(length: int) -> list[tuple[str, str]]:
    return [(f"c{n}", f"c{n + 1}") for n in range(length)]


def count_calls(monkeypatch, module, name: str) -> list:
    calls, original = [], getattr(module, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return calls


@pytest.mark.usefixtures("as_if_huge")
def test_connected_components_span_batches_and_partitions(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    monkeypatch.setattr(components, "EDGES_PER_BATCH", 25)
    iterations = count_calls(monkeypatch, components, "_leaders")
    star_links = [("hub", f"leaf{n}") for n in range(300)]
    links = (
        chain_links(500)
        + star_links
        + random_links(1, 200, 120)
        + [("😀", "ｚ"), ("alone", "alone")]
    )
    random.Random(0).shuffle(links)
    result_df = components.connected_components(create_df(spark, links, LINKS_SCHEMA))
    assert_rows_equal(result_df, brute_force.connected_components(links))
    assert 1 < len(iterations) <= 12


def test_shared_literals_do_not_connect_components(spark):
    triples = [
        ("<urn:a>", "<urn:p>", '"x"'),
        ("_:b", "<urn:p>", '"x"'),
        ("_:b", "<urn:p>", "_:c"),
    ]
    expected = [("<urn:a>", "<urn:a>", 1), ("_:b", "_:b", 2), ("_:c", "_:b", 2)]
    assert_rows_equal(
        components.resource_components(create_df(spark, triples)), expected
    )


def test_shortest_hops_converges_in_few_iterations_on_long_chain(spark, monkeypatch):
    iterations = count_calls(monkeypatch, traversal, "_relax_and_skip")
    links = [*chain_links(200), ("c200", "c0")]
    sources = ["c3", "c150"]
    result_df = traversal.shortest_hops(
        create_df(spark, links, LINKS_SCHEMA), create_df(spark, zip(sources), NODES)
    )
    assert_rows_equal(result_df, brute_force.bfs_distances(links, sources).items())
    assert len(iterations) <= 10


def test_shortest_hops_matches_bfs_on_random_graphs(spark):
    links = [
        (f"{seed}{a}", f"{seed}{b}")
        for seed in range(20)
        for a, b in random_links(seed, 30, 30 + 2 * seed)
    ]
    sources = [f"{seed}n{n}" for seed in range(20) for n in (0, 1, 1)] + ["unlinked"]
    result_df = traversal.shortest_hops(
        create_df(spark, links, LINKS_SCHEMA), create_df(spark, zip(sources), NODES)
    )
    assert_rows_equal(result_df, brute_force.bfs_distances(links, sources).items())


def test_reachability_handles_chains_cycles_and_diamonds(spark):
    links = chain_links(9) + random_links(2, 25, 35)
    sources = {a for a, _ in links} | {"unlinked"}
    expected = [
        (source, node)
        for source in sources
        for node in brute_force.bfs_distances(links, [source])
    ]
    result_df = traversal.find_reachable_nodes(
        create_df(spark, links, LINKS_SCHEMA), create_df(spark, zip(sources), NODES)
    )
    assert_rows_equal(result_df, expected)


def test_class_importance_handles_deep_chain_and_cycle_without_transitive_closure(
    spark, monkeypatch
):
    join_calls = count_calls(monkeypatch, traversal, "join_many")
    links = chain_links(2000) + [(f"r{n}", f"r{(n + 1) % 2000}") for n in range(2000)]
    triples = [(a, "below", b) for a, b in links] + [
        ("x", "type", "c0"),
        ("y", "type", "r7"),
    ]
    scores_df = create_df(spark, [("x", 0.5), ("y", 0.5)], "term string, score double")
    result_df = reports.class_importance(
        create_df(spark, triples), scores_df, "type", "below"
    )
    classes = {name for link in links for name in link}
    assert_rows_equal(
        result_df, [(name, int(name in ("c0", "r7")), 1, 0.5) for name in classes]
    )
    assert len(join_calls) <= 13


@pytest.mark.usefixtures("as_if_huge")
def test_neighbourhoods_follow_only_outgoing_links(spark):
    links = [*chain_links(5), ("c1", "c0"), *[("c0", "c1")] * 5]
    sources = [("x", "c0"), ("x", "c0"), ("x", None), ("y", "c5"), ("z", "unknown")]
    result_df = traversal.find_neighbourhoods(
        create_df(spark, links, LINKS_SCHEMA),
        create_df(spark, sources, "topic string, term string"),
        max_hops=2,
    )
    assert_rows_equal(
        result_df, [("x", "c0", 0), ("x", "c1", 1), ("x", "c2", 2), ("y", "c5", 0)]
    )
