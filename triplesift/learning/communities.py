"""Community detection with a parallel variant of the Louvain method.

At each level, nodes move to the neighbouring community with the highest modularity gain, until a
pass no longer improves modularity. The communities then become the nodes of the next, coarser
level. Only a random subset of the nodes moves in each pass, because neighbours that move
simultaneously would just swap communities.

Each level's edges are partitioned into blocks once. A pass shuffles only each neighbour's community
and that community's volume (total degree).
"""

from __future__ import annotations

import math
import sys
from types import SimpleNamespace

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplesift.functions.numeric import hash_uniform_array
from triplesift.operators.components import label_components
from triplesift.operators.term_index import TermIndex
from triplesift.plans.blocks import (
    HUB_SHARE,
    GraphBlocks,
    BlockMessages,
    partition_by_id,
    get_block_ids,
    concat_ghost_values,
)
from triplesift.plans.lineage import (
    checkpoint,
    counted,
    materialize,
    save_with_metrics,
    release_scratch_tables,
)
from triplesift.plans.sizing import num_partitions_for_bytes
from triplesift.plans.skew import HotKeys, lookup

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOVING_SHARE = 0.75
# Maximum number of levels, and of passes per level. Exceeding either raises an error.
SAFETY_LIMIT = 200
MIN_EDGES_PER_BLOCK = 20_000
MAX_EDGES_PER_BLOCK = 1_500_000


def find_communities(links: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return ``(term, community)`` for every endpoint in a two-column edge list.

    Links are undirected and unweighted. Each community is labelled with its smallest term. Both
    the pass loop and the level loop stop once the modularity gain is at most ``tolerance``.
    """
    links = checkpoint(links.toDF("a", "b").filter(F.col("a") != F.col("b")))
    index = TermIndex.of(links, ["a", "b"])
    both_directions = F.stack(F.lit(2), "a_id", "b_id", "b_id", "a_id").alias("a", "b")
    edges = index.encode(links, ["a", "b"]).select(both_directions).distinct()
    edges, num_edges = counted(materialize, edges.withColumn("weight", F.lit(1.0)))
    nodes, total_degree, modularity = _init_singleton_communities(edges)

    levels = []
    for level in range(SAFETY_LIMIT):
        stale_tables, (blocks, ghost_degrees) = [edges, nodes], _partition_edges(
            edges, nodes, num_edges
        )
        with blocks:
            optimized = _optimize_level(
                blocks,
                ghost_degrees,
                total_degree,
                tolerance,
                seed=level * SAFETY_LIMIT,
            )
            assignments = materialize(_to_assignments_df(blocks, optimized))
            edges, num_edges = counted(materialize, _coarsen(blocks, optimized))
        nodes, _, new_modularity = _init_singleton_communities(edges)
        gain = new_modularity - modularity
        modularity = new_modularity
        if gain > 0:
            levels.append(assignments)
        release_scratch_tables(*stale_tables)
        if gain <= tolerance:
            return _label_terms(index, levels)
    raise RuntimeError(f"communities were still merging after {SAFETY_LIMIT} levels")


def _label_terms(index: TermIndex, levels: list[DataFrame]) -> DataFrame:
    """Propagate the last level's communities down to the terms, from coarsest level to finest."""
    *finer_levels, members = levels or [
        index.terms.select("id", F.col("id").alias("community"))
    ]
    for assignments in reversed(finer_levels):
        merged = lookup(assignments, members.toDF("community", "merged"), "community")
        members = materialize(merged.select("id", F.col("merged").alias("community")))
    labelled = label_components(index.decode(members).toDF("term", "group"))
    return labelled.select("term", F.col("name").alias("community"))


def _partition_edges(
    edges: DataFrame, nodes: DataFrame, size: int
) -> tuple[GraphBlocks, RDD | None]:
    """Partition edges into blocks by source, or by target if the source is a hub.

    Also returns the degrees of each block's ghost nodes, or ``None`` if there are no hubs.
    """
    num_blocks = num_partitions_for_bytes(
        edges.sparkSession, size, MIN_EDGES_PER_BLOCK, MAX_EDGES_PER_BLOCK
    )
    hubs = HotKeys.from_counts(nodes, "id", "edges")
    is_hub = (
        hubs.heavier_than(HUB_SHARE * size / num_blocks, "a")
        if num_blocks > 1
        else None
    )
    edges = edges.withColumn("hub", F.lit(False) if is_hub is None else is_hub)
    blocks = GraphBlocks(
        nodes.select("id", "degree"), edges, 2, F.expr("if(hub = 1, b, a)"), num_blocks
    )
    return blocks, None if is_hub is None else blocks.lend(lambda owned: owned.weights)


def _optimize_level(
    blocks: GraphBlocks,
    ghost_degrees: RDD | None,
    total: float,
    tolerance: float,
    seed: int,
) -> RDD:
    """Run local-move passes on one level and return the best community assignment found."""
    nodes = blocks.keep(
        blocks.apply(lambda owned: SimpleNamespace(community=owned.ids), blocks.homes)
    )
    best, best_score = nodes, -math.inf
    for iteration in range(SAFETY_LIMIT):
        updated = blocks.keep(
            _run_local_move_pass(blocks, nodes, ghost_degrees, total, seed + iteration)
        )
        score, num_improvable = updated.map(
            lambda block: np.array([block.merit, block.restless])
        ).sum()
        gain = score - best_score
        if gain > 0:
            best = nodes
        if gain <= tolerance or not num_improvable:
            return best
        nodes, best_score = updated, score
    raise RuntimeError(f"nodes were still moving after {SAFETY_LIMIT} passes")


def _init_singleton_communities(edges: DataFrame) -> tuple[DataFrame, float, float]:
    """Put each node in its own community. Returns the nodes, total degree and modularity."""
    nodes = edges.groupBy(F.col("a").alias("id")).agg(
        F.count("*").alias("edges"),
        F.sum("weight").alias("degree"),
        F.sum(F.when(F.col("a") == F.col("b"), F.col("weight"))).alias("inside"),
    )
    total_degree = F.sum("degree")
    modularity = (
        F.zeroifnull(F.sum("inside")) / total_degree
        - F.sum(F.col("degree") ** 2) / total_degree**2
    )
    nodes, metrics = save_with_metrics(
        materialize, nodes, total=total_degree, modularity=modularity
    )
    return nodes, metrics["total"] or 1.0, metrics["modularity"] or 0.0


def _run_local_move_pass(
    blocks: GraphBlocks, nodes: RDD, ghost_degrees: RDD | None, total: float, seed: int
) -> RDD:
    """Run one local-move pass and return each node's new ``community``.

    Each block also reports two metrics for the assignment *before* the pass: ``merit``, its
    contribution to the modularity up to a constant, and ``restless``, the number of its nodes that
    had a better community available.
    """
    num_blocks = blocks.count

    def compute_partial_volumes(
        owned: SimpleNamespace, nodes: SimpleNamespace
    ) -> BlockMessages:
        community_ids, inverse = np.unique(nodes.community, return_inverse=True)
        volumes = np.bincount(inverse, owned.weights).astype(np.int64)
        return partition_by_id(
            np.array([community_ids, volumes]), community_ids, num_blocks
        )

    def get_node_states(
        owned: SimpleNamespace, nodes: SimpleNamespace, volume_replies: BlockMessages
    ) -> np.ndarray:
        community_ids, inverse = np.unique(nodes.community, return_inverse=True)
        volumes = np.empty_like(community_ids)
        request_order = np.argsort(
            get_block_ids(community_ids, num_blocks), kind="stable"
        )
        volumes[request_order] = np.concatenate(
            [community_ids[:0], *volume_replies.values()]
        )
        return np.array([nodes.community, volumes[inverse]])

    def build_hub_moves(
        owned,
        links,
        nodes,
        volume_replies: BlockMessages,
        ghost_states: BlockMessages,
        ghost_degrees: BlockMessages,
    ) -> BlockMessages:
        states = concat_ghost_values(
            get_node_states(owned, nodes, volume_replies), ghost_states
        )
        moves = _build_candidate_moves(
            links,
            states,
            concat_ghost_values(owned.weights, ghost_degrees),
            of_hubs=True,
        )
        return partition_by_id(moves, moves[0] ^ moves[1], num_blocks)

    def prune_hub_moves(moves: BlockMessages) -> BlockMessages:
        if not moves:
            return {}
        best, stay_moves = _select_best_moves(np.hstack([*moves.values()]), total, seed)
        shortlist = np.hstack([best[:, best[1] != best[-1]], stay_moves])
        return partition_by_id(shortlist, shortlist[0], num_blocks)

    def assign_communities(
        owned,
        links,
        nodes,
        volume_replies: BlockMessages,
        ghost_states: BlockMessages,
        hub_moves: BlockMessages | None = None,
    ):
        current, volume = owned_states = get_node_states(owned, nodes, volume_replies)
        local_moves = _build_candidate_moves(
            links,
            concat_ghost_values(owned_states, ghost_states),
            owned.weights,
            of_hubs=False,
        )
        # Staying is always a candidate, even without a neighbour in the same community.
        default_moves = [
            owned.ids,
            current,
            np.zeros_like(current),
            volume,
            owned.weights.astype(np.int64),
            current,
        ]
        best, stay_moves = _select_best_moves(
            np.hstack([local_moves, default_moves, *(hub_moves or {}).values()]),
            total,
            seed,
        )
        can_move = hash_uniform_array(owned.ids, seed) < MOVING_SHARE
        return SimpleNamespace(
            community=np.where(can_move, best[1], current),
            restless=np.count_nonzero(best[1] != current),
            merit=((stay_moves[2] - owned.weights * volume / total) / total).sum(),
        )

    volume_replies = blocks.send(
        _aggregate_community_volumes,
        blocks.send(compute_partial_volumes, blocks.homes, nodes),
    )
    inputs = [
        blocks.homes,
        blocks.links,
        nodes,
        volume_replies,
        blocks.lend(get_node_states, nodes, volume_replies),
    ]
    if ghost_degrees is not None:
        # A hub's moves are scored across all blocks; its owner receives only the best from each.
        inputs.append(
            blocks.send(
                prune_hub_moves, blocks.send(build_hub_moves, *inputs, ghost_degrees)
            )
        )
    return blocks.apply(assign_communities, *inputs)


def _aggregate_community_volumes(parts: BlockMessages) -> BlockMessages:
    """Sum the blocks' ``(community, partial volume)`` pairs and reply to each with the totals."""
    if not parts:
        return {}
    community_ids, volumes = np.hstack([*parts.values()])
    _, inverse = np.unique(community_ids, return_inverse=True)
    end_offsets = np.cumsum([part.shape[1] for part in parts.values()])
    return dict(
        zip(
            parts,
            np.split(
                np.bincount(inverse, volumes).astype(np.int64)[inverse], end_offsets
            ),
        )
    )


def _build_candidate_moves(
    links: SimpleNamespace, states: np.ndarray, degrees: np.ndarray, of_hubs: bool
) -> np.ndarray:
    """Build one candidate move per hub edge or per non-hub edge, depending on ``of_hubs``.

    Each column of the result is ``(id, community, weight, volume, degree, current community)``.
    """
    (community, volume), mask = states, links.weights[1] == of_hubs
    src, dst = links.ends[:, mask]
    weight = np.where(src == dst, 0, links.weights[0, mask]).astype(np.int64)
    degree = degrees[src].astype(np.int64)
    return np.array(
        [links.ids[src], community[dst], weight, volume[dst], degree, community[src]]
    )


def _select_best_moves(
    moves: np.ndarray, total: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum move weights by node and community. Returns each node's best and stay moves, by id."""
    order = np.lexsort((moves[1], moves[0]))
    starts = _group_starts(moves[:2].take(order, axis=1))
    weights = np.add.reduceat(moves[2, order], starts)
    moves = moves.take(order[starts], axis=1)
    moves[2] = weights
    _, community, weight, volume, degree, current = moves

    is_current = community == current
    volume_without_node = np.where(is_current, volume - degree, volume).astype(float)
    # Ties are common. A tiny offset breaks them by hash rather than by row order.
    tie_break = np.where(is_current, 1.0, hash_uniform_array(community, seed)) / (
        2 * total
    )
    gain = weight - degree * volume_without_node / total + tie_break
    starts = _group_starts(moves[:1])
    max_gain = np.repeat(
        np.maximum.reduceat(gain, starts), np.diff(starts, append=len(gain))
    )
    best = moves[:, gain == max_gain]
    return best[:, _group_starts(best[:1])], moves[:, is_current]


def _group_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal columns in the sorted ``keys``."""
    is_start = np.ones(keys.shape[1], bool)
    is_start[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return np.flatnonzero(is_start)


def _to_assignments_df(blocks: GraphBlocks, nodes: RDD) -> DataFrame:
    """Convert a community assignment to a DataFrame of ``(id, community)``."""
    schema = {"id": "long", "community": "long"}
    return blocks.rows(
        schema,
        lambda owned, assignment: [owned.ids, assignment.community],
        blocks.homes,
        nodes,
    )


def _coarsen(blocks: GraphBlocks, nodes: RDD) -> DataFrame:
    """Aggregate edges by community. Edges within a community become a self-loop."""

    def relabel_edges(
        links: SimpleNamespace,
        assignment: SimpleNamespace,
        ghost_communities: BlockMessages,
    ) -> list[np.ndarray]:
        return [
            *concat_ghost_values(assignment.community, ghost_communities)[links.ends],
            links.weights[0],
        ]

    ghost_communities = blocks.lend(lambda _, assignment: assignment.community, nodes)
    schema = {"a": "long", "b": "long", "weight": "double"}
    edges = blocks.rows(schema, relabel_edges, blocks.links, nodes, ghost_communities)
    return edges.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
