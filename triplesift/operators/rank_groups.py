"""Rank many independent graphs in a single random walk.

Each term is prefixed with its group, so the groups become disjoint subgraphs of one large graph.
The work is then partitioned by entity, which balances the load even when group sizes are skewed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplesift.functions.terms import SPO
from triplesift.operators.block_walk import open_walk
from triplesift.operators.graph import Graph
from triplesift.operators.walk import DEFAULT_SETTINGS, WalkLane, WalkSettings
from triplesift.plans.lineage import checkpoint, counted, materialize
from triplesift.plans.skew import lookup

# Maximum number of unconverged groups to inline in an IN list. Above this, a join is used.
MAX_LISTED_GROUPS = 1000
_NULL_TAG = "-"


def rank_per_group(
    triples: DataFrame, group: str, settings: WalkSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each group independently and return ``(<group>, term, score, iterations)``.

    Counts and convergence are tracked per group. Rows with a null group form a group of their own.
    """
    tag = F.coalesce(F.hex(F.col(group).cast("string")), F.lit(_NULL_TAG))
    graph = Graph.of(
        triples.withColumns({name: F.concat_ws(" ", tag, name) for name in SPO})
    )
    lane = WalkLane("score", settings.damping, "jump")
    (state, n_active), results, add_active_flag = _build_initial_state(graph), [], None
    with open_walk(graph.network(), width=3) as walk:
        walk.start(state)
        for step in range(1, settings.max_steps + 1):
            next_state, _ = walk.advance([lane])
            # Converged groups stay in the walk but cannot affect other groups. Ignore their rows.
            if add_active_flag is not None:
                next_state = add_active_flag(next_state).filter("moving").drop("moving")
            tolerance = settings.tolerance if step < settings.max_steps else math.inf
            add_active_flag, n_remaining = _find_unconverged_groups(
                next_state, lane, tolerance
            )
            if n_remaining < n_active or n_remaining == 0:
                scores = walk.lasting(
                    add_active_flag(next_state)
                    .filter("NOT moving")
                    .select("id", "score")
                )
                results.append(scores.withColumn("iterations", F.lit(step)))
            if n_remaining == 0:
                break
            n_active = n_remaining

    parts = F.split("term", " ", 2)
    group_value = F.when(parts[0] != _NULL_TAG, F.unhex(parts[0]).cast("string"))
    return graph.index.decode(reduce(DataFrame.union, results)).select(
        group_value.cast(triples.schema[group].dataType).alias(group),
        parts[1].alias("term"),
        "score",
        "iterations",
    )


def _build_initial_state(graph: Graph) -> tuple[DataFrame, int]:
    """Return the nodes with ``island`` (group id), ``jump`` and ``score``, and the group count."""
    subject_counts = graph.triples.groupBy(F.col("s_id").alias("id")).agg(
        F.count("*").alias("stated")
    )
    tags = graph.index.terms.select(
        "id", F.substring_index("term", " ", 1).alias("tag")
    )
    n_triples = F.sum("stated")
    n_entities = F.count("*")
    groups = (
        tags.join(subject_counts, "id", "left")
        .groupBy("tag")
        .agg(
            F.min("id").alias("island"),
            (1 / n_entities).alias("jump"),
            (n_triples / (n_triples + n_entities) / n_entities).alias("score"),
        )
    )
    groups, n_groups = counted(materialize, groups)
    members = lookup(tags, groups, "tag").drop("tag")
    return checkpoint(graph.network().nodes.join(members, "id")), n_groups


def _find_unconverged_groups(
    state: DataFrame, lane: WalkLane, tolerance: float
) -> tuple[Callable[[DataFrame], DataFrame], int]:
    """Return a function that flags nodes of unconverged groups as ``moving``, and the group count."""
    group_status = state.groupBy("island").agg(
        (lane.distance() > tolerance).alias("moving")
    )
    active = group_status.filter("moving")
    active_ids = [row.island for row in active.take(MAX_LISTED_GROUPS + 1)]
    if len(active_ids) <= MAX_LISTED_GROUPS:
        return lambda df: df.withColumn(
            "moving", F.col("island").isin(active_ids)
        ), len(active_ids)
    active, n_active = counted(materialize, active)
    return (
        lambda df: lookup(df, active, "island", how="left").fillna(False, "moving"),
        n_active,
    )
