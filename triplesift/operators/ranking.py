"""Score entities and triples with a damped random walk.

For ``T`` triples and ``N`` entities, every score starts at ``T / (N (T + N))``, and each iteration
computes ``damping * propagated + (1 - damping) / N``. The default tolerance stops well before the
fixed point and the scores are not normalised, so the result depends on the initial scores and the
stopping criterion.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplesift.functions.terms import SPO
from triplesift.operators import sparse
from triplesift.operators.block_walk import open_walk, get_cached_walk
from triplesift.operators.graph import Graph
from triplesift.operators.transitions import (
    SELF_LOOP_PROBABILITY,
    entity_paths,
    weighted_triples,
)
from triplesift.operators.walk import DEFAULT_SETTINGS, WalkLane, Network, WalkSettings
from triplesift.plans.concurrency import run_concurrently
from triplesift.plans.lineage import checkpoint, save_with_metrics
from triplesift.plans.skew import HotKeys


@dataclass(frozen=True)
class Ranking:
    """A ranking result: ``(id, score)`` rows, the iteration count and whether the walk converged."""

    scores: DataFrame
    iterations: int
    converged: bool


def uniform_score(network: Network) -> float:
    """Return the per-node score under a uniform distribution."""
    return 1 / max(network.n_nodes, 1)


def build_initial_state(network: Network, n_triples: int) -> DataFrame:
    """Return the nodes of an entity network with their initial ``score``."""
    total_score = n_triples / max(n_triples + network.n_nodes, 1)
    return network.nodes.withColumn(
        "score", F.lit(total_score * uniform_score(network))
    )


def rank_from_state(
    network: Network,
    initial_state: DataFrame,
    settings: WalkSettings,
    stranded: float = 0.0,
) -> Ranking:
    """Run the walk from ``initial_state``. ``stranded`` is the total ``score`` on dangling nodes."""
    lane = WalkLane("score", settings.damping, uniform_score(network), stranded)
    with open_walk(network) as walk:
        result = walk.settle(initial_state, [lane], settings)
    return Ranking(
        result.state.select("id", "score"), result.steps["score"], result.converged
    )


def rank_graph(graph: Graph, settings: WalkSettings = DEFAULT_SETTINGS) -> Ranking:
    """Rank the entities of a graph."""
    network = graph.network()
    return rank_from_state(
        network, build_initial_state(network, graph.n_triples), settings
    )


def rank_terms(
    triples: DataFrame,
    settings: WalkSettings = DEFAULT_SETTINGS,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Return ``(term, score, iterations)`` for every term in the given ``(s, p, o)`` rows."""
    graph = Graph.of(triples, distinct=distinct)
    ranking = rank_graph(graph, settings)
    return graph.index.decode(ranking.scores).withColumn(
        "iterations", F.lit(ranking.iterations)
    )


def build_transition_network(w: DataFrame, f: DataFrame) -> tuple[Network, int]:
    """Build the entity network from two transition matrices and return it with the triple count.

    ``w`` is the triple-to-entity matrix and ``f`` is the entity-to-triple matrix. Entities and
    triples are counted rather than inferred from the maximum id, so ids need not be contiguous.
    """
    row_counts = f.groupBy(F.col("i").alias("id")).agg(F.count("*").alias("cells"))
    # Each triple's entries cover three positions, so triples can be counted without a shuffle.
    positions = F.rint(F.col("val") * len(SPO)).cast("long")
    (row_counts, metrics), (n_positions,) = run_concurrently(
        f.sparkSession,
        lambda: save_with_metrics(
            checkpoint,
            row_counts,
            nodes=F.count("*"),
            cells=F.zeroifnull(F.sum("cells")),
        ),
        w.agg(F.zeroifnull(F.sum(positions))).first,
    )
    triples = weighted_triples(f, w)
    network = Network(
        nodes=row_counts.select("id", F.lit(1.0).alias("out_weight")),
        links=entity_paths(f, w, SELF_LOOP_PROBABILITY, metrics["cells"]),
        n_nodes=metrics["nodes"],
        n_links=metrics["cells"] * (len(SPO) - 1),
        hubs=HotKeys.from_counts(row_counts, "id", "cells"),
        stay=SELF_LOOP_PROBABILITY,
        triples=triples.drop("triple_id"),
        source=f,
        numbered_triples=triples,
    )
    return network, n_positions // len(SPO)


def rank_transitions(
    w: DataFrame, f: DataFrame, settings: WalkSettings = DEFAULT_SETTINGS
) -> Ranking:
    """Rank entities using only the two transition matrices."""
    network, n_triples = build_transition_network(w, f)
    return rank_from_state(network, build_initial_state(network, n_triples), settings)


def triple_scores(f: DataFrame, entity_scores: DataFrame) -> DataFrame:
    """Propagate ``(entity_id, score)`` rows to ``(triple_id, score)`` rows, without damping.

    Inside ``reusing_blocks``, the product reuses the blocks cached while ranking ``f``, which avoids
    two more shuffles of its entries. Save the result before that ``with`` block exits.
    """
    vector = entity_scores.select("entity_id", "score").toDF("i", "val")
    if (walk := get_cached_walk(f)) is not None:
        return walk.intakes(vector.toDF("id", "score"), ["triple_id", "score"])
    return sparse.multiply_vector(sparse.transpose(f), vector).toDF(
        "triple_id", "score"
    )


def rank_matrix(
    matrix: DataFrame, settings: WalkSettings = DEFAULT_SETTINGS
) -> Ranking:
    """Rank the indices of a sparse matrix, using the absolute values of its entries as edge weights.

    Scores start uniform and always sum to 1: a dangling node's score is redistributed to all nodes.
    """
    edges = checkpoint(matrix.select("i", "j", F.abs("val").alias("val")))
    endpoints = edges.select(
        F.stack(F.lit(2), "i", "val", "j", F.lit(0.0)).alias("id", "val")
    )
    nodes, metrics = save_with_metrics(
        checkpoint,
        endpoints.groupBy("id").agg(
            F.sum("val").alias("out_weight"),
            F.count_if(F.col("val") > 0).alias("cells"),
        ),
        nodes=F.count("*"),
        cells=F.zeroifnull(F.sum("cells")),
        dead_ends=F.count_if(F.col("cells") == 0),
    )
    network = Network(
        nodes=nodes.drop("cells"),
        links=edges.filter(F.col("val") > 0),
        n_nodes=metrics["nodes"],
        n_links=metrics["cells"],
        hubs=HotKeys.from_counts(nodes, "id", "cells"),
    )
    state = network.nodes.withColumn("score", F.lit(uniform_score(network)))
    return rank_from_state(
        network, state, settings, stranded=metrics["dead_ends"] * uniform_score(network)
    )
