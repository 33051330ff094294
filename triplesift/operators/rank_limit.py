"""Compute the stationary scores of the random walk to a guaranteed relative error.

The fixed point solves ``score = damping * propagated + (1 - damping) / N``. Power iteration reduces
the error by a factor of ``damping`` per step. The entity walk is reversible, with eigenvalues between
0 and 1, so Chebyshev acceleration applies: at a damping of 0.85 the factor drops to 0.44.

Scores proportional to the degrees are invariant under a transition. So if a power iteration step
changes no score by more than ``r`` times its degree, all later steps together add at most
``r * damping / (1 - damping)`` times the degree. This bound is the stopping criterion.

The approximate top-k does not use this bound, which is dominated by the slowest-converging part of
the graph. It estimates each term's error from its own score change and checks only the candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplesift.operators.block_walk import open_walk
from triplesift.operators.graph import Graph
from triplesift.operators.ranking import Ranking, uniform_score
from triplesift.operators.walk import (
    DEFAULT_SETTINGS,
    WalkLane,
    StateUpdate,
    WalkSettings,
)


def rank_to_convergence(
    graph: Graph, relative_error: float, settings: WalkSettings = DEFAULT_SETTINGS
) -> Ranking:
    """Iterate until every score, including the smallest, is within ``relative_error`` of its limit."""

    def all_converged(
        _: DataFrame, error_per_degree: float, min_score_per_degree: float
    ) -> bool:
        return error_per_degree <= relative_error * (
            min_score_per_degree - error_per_degree
        )

    return _iterate_until_converged(graph, all_converged, settings)


def rank_top_k_approx(
    graph: Graph,
    k: int,
    relative_error: float,
    settings: WalkSettings = DEFAULT_SETTINGS,
) -> Ranking:
    """Return the top ``k`` scores once every candidate's estimated error is within ``relative_error``."""
    error = F.abs("score_change") * settings.damping / (1 - settings.damping)

    def candidates_converged(state: DataFrame, *_: float) -> bool:
        candidates = state.orderBy((F.col("score") + error).desc()).limit(2 * k)
        return candidates.filter(error > relative_error * F.col("score")).isEmpty()

    ranking = _iterate_until_converged(graph, candidates_converged, settings)
    return replace(
        ranking, scores=ranking.scores.orderBy(F.desc("score"), "id").limit(k)
    )


def top_entities(
    graph: Graph,
    k: int,
    relative_error: float,
    settings: WalkSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the result of :func:`rank_top_k_approx` decoded to ``(term, score)`` rows."""
    return graph.index.decode(
        rank_top_k_approx(graph, k, relative_error, settings).scores
    )


def _iterate_until_converged(
    graph: Graph,
    has_converged: Callable[[DataFrame, float, float], bool],
    settings: WalkSettings,
) -> Ranking:
    network = graph.network()
    damping = settings.damping
    lane = WalkLane("score", damping, uniform_score(network))
    weight = F.col("out_weight")
    score = F.col("score")
    change = F.col(lane.change)
    normalized_degree = weight / network.nodes.agg(F.sum(weight)).scalar()
    initial_score = damping * normalized_degree + (1 - damping) * lane.jump
    state = network.nodes.withColumn("score", initial_score).withColumn(
        "earlier", score
    )

    with open_walk(network, width=2) as walk:
        walk.start(state)
        for step, momentum in enumerate(
            islice(_chebyshev_weights(damping), settings.max_steps), 1
        ):
            next_state, metrics = walk.advance(
                [lane],
                change=F.zeroifnull(F.max(F.abs(change) / weight)),
                lowest=F.zeroifnull(F.min(score / weight)),
            )
            converged = has_converged(
                next_state,
                metrics["change"] * damping / (1 - damping),
                metrics["lowest"],
            )
            if converged:
                break
            walk.revise(_make_momentum_update(lane, momentum))
        return Ranking(walk.lasting(next_state.select("id", "score")), step, converged)


def _make_momentum_update(lane: WalkLane, momentum: float) -> StateUpdate:
    """Return an update that combines a power iteration step with the previous iteration's scores."""
    change, damping = lane.change, lane.damping

    def apply_momentum(state: Any) -> dict[str, Any]:
        current = state["score"] - state[change]
        relaxed = current + state[change] * (2 / (2 - damping))
        return {
            "score": relaxed * momentum + state["earlier"] * (1 - momentum),
            "earlier": current,
        }

    return apply_momentum


def _chebyshev_weights(damping: float) -> Iterator[float]:
    spectral_radius = damping / (2 - damping)
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
