"""Block-partitioned random walk over a large graph of triples.

Expanding each triple into six directed edges, and shuffling a keyed sum for most of them on every
iteration, costs many times the size of the graph. Instead, each triple is stored once, partitioned
into a block by its first term, and each term is owned by the block of one of its triples. On each
iteration, a block receives one value per ghost node (a term owned by another block) and sends one
partial sum back.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from contextvars import ContextVar
from types import SimpleNamespace
from typing import Any

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplesift.operators.walk import (
    WalkLane,
    Network,
    StateUpdate,
    DataFrameWalk,
    BaseWalk,
)
from triplesift.plans.blocks import (
    HUB_SHARE,
    GraphBlocks,
    BlockMessages,
    get_numeric_column_types,
    concat_ghost_values,
)
from triplesift.plans.lineage import SaveFn, materialize, save_with_metrics
from triplesift.plans.sizing import num_partitions_for_bytes

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_TRIPLES_PER_BLOCK = 10_000
MAX_TRIPLES_PER_BLOCK = 2_000_000
# Upper bound on triples per block times state columns, so a wider state gets smaller blocks.
MAX_VALUES_PER_BLOCK = 2**25

_ENDS = 3
_WAYS = _ENDS * (_ENDS - 1)

_block_reuse_scope: ContextVar[SimpleNamespace | None] = ContextVar(
    "reusing_blocks", default=None
)


def open_walk(network: Network, width: int = 1) -> AbstractContextManager[BaseWalk]:
    """Choose a walk implementation for the network's size and ``width`` state columns."""
    if network.triples is None or network.fits_broadcast(width):
        return DataFrameWalk(network, width)
    if (
        (scope := _block_reuse_scope.get()) is None
        or network.source is None
        or width > 1
    ):
        return BlockWalk(network, width)
    if network.source not in scope.walks:
        scope.walks[network.source] = scope.ends.enter_context(BlockWalk(network))
    return nullcontext(scope.walks[network.source])


@contextmanager
def reusing_blocks() -> Iterator[None]:
    """Partition each large graph once and reuse its blocks for all operations in this context."""
    with ExitStack() as stack:
        stack.callback(
            _block_reuse_scope.reset,
            _block_reuse_scope.set(SimpleNamespace(ends=stack, walks={})),
        )
        yield


def get_cached_walk(source: DataFrame) -> BlockWalk | None:
    """Return the walk cached by :func:`reusing_blocks` for the network of ``source``, if any."""
    return scope.walks.get(source) if (scope := _block_reuse_scope.get()) else None


class BlockWalk(BaseWalk):
    """A walk over cached blocks of triples. State stays co-partitioned across iterations."""

    def __init__(self, network: Network, width: int = 1) -> None:
        triples = network.triples
        n_triples = network.n_links // _WAYS
        max_size = min(MAX_TRIPLES_PER_BLOCK, MAX_VALUES_PER_BLOCK // width)
        n_blocks = num_partitions_for_bytes(
            triples.sparkSession, n_triples, MIN_TRIPLES_PER_BLOCK, max_size
        )
        id_cols = triples.columns[:_ENDS]
        partition_key = F.col(id_cols[0])
        if (
            is_hub := network.hubs.heavier_than(
                HUB_SHARE * n_triples / n_blocks, id_cols[0]
            )
        ) is not None:
            partition_key = F.when(is_hub, F.xxhash64(*id_cols)).otherwise(
                partition_key
            )
        self._triple_kinds = dict.fromkeys(triples.columns, "double") | dict.fromkeys(
            id_cols, "long"
        )
        nodes = network.nodes.select("id", "out_weight")
        n_tags = 0
        if network.numbered_triples is not None:
            triples, n_tags = network.numbered_triples, 1
            self._triple_kinds["triple_id"] = "long"
        self.blocks = GraphBlocks(
            nodes, triples, _ENDS, partition_key, n_blocks, n_tags
        )
        self._stay = network.stay

    def __enter__(self) -> BlockWalk:
        self.blocks.follow_links()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.blocks.__exit__(*exc_info)

    def start(self, state: DataFrame) -> None:
        self._kinds = get_numeric_column_types(state.drop("id"))
        self._state = self.blocks.keep(self.blocks.place(state))

    def advance(
        self,
        lanes: Sequence[WalkLane],
        save: SaveFn | None = None,
        /,
        **metrics: Column,
    ) -> tuple[DataFrame, dict[str, Any]]:
        params = [
            (lane.column, lane.change, lane.damping, lane.restarting, lane.jump)
            for lane in lanes
        ]

        def update_state(state: dict, propagated: np.ndarray) -> dict:
            new_state = dict(state)
            for (column, delta_col, damping, restart_mass, jump), incoming in zip(
                params, propagated
            ):
                teleport = restart_mass * (
                    state[jump] if isinstance(jump, str) else jump
                )
                new_state[column] = damping * incoming + teleport
                new_state[delta_col] = new_state[column] - state[column]
            return new_state

        def to_columns(local_nodes: SimpleNamespace, state: dict) -> list[np.ndarray]:
            return [local_nodes.ids, *(state[name] for name in schema)]

        schema = self._kinds | {lane.change: "double" for lane in lanes}
        blocks = self.blocks
        columns = [lane.column for lane in lanes]
        self._state = blocks.keep(self.move(self._state, columns, update_state))
        state_df = blocks.rows(
            {"id": "long"} | schema, to_columns, blocks.homes, self._state
        )
        if save is not None:
            return save_with_metrics(save, state_df, **metrics)
        agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
        return state_df, state_df.agg(*agg_exprs).first().asDict() if agg_exprs else {}

    def revise(self, update_fn: StateUpdate) -> None:
        self._state = self.blocks.apply(
            lambda state: state | update_fn(state), self._state
        )

    def lasting(self, rows: DataFrame) -> DataFrame:
        return materialize(rows)

    def move(
        self, state: RDD, columns: Sequence, update_fn: Callable | None = None
    ) -> RDD:
        """Propagate ``columns`` by one undamped step.

        Return the resulting matrix for each block, or ``update_fn(state, matrix)`` if given.
        """

        def get_contribs(local_nodes: SimpleNamespace, state: Any) -> np.ndarray:
            return _divide_by_weights(
                np.array([state[column] for column in columns]), local_nodes.weights
            )

        return self._pass_on(
            get_contribs, state, self.blocks.lend(get_contribs, state), update_fn
        )

    def move_drawn(self, draw: Callable[[np.ndarray], np.ndarray]) -> RDD:
        """Propagate the matrix ``draw(ids)`` by one undamped step.

        Each block also calls ``draw`` locally for its ghost nodes.
        """

        def get_contribs(
            local_nodes: SimpleNamespace, matrix: np.ndarray
        ) -> np.ndarray:
            return _divide_by_weights(matrix, local_nodes.weights)

        def get_ghost_contribs(
            links: SimpleNamespace, weights: BlockMessages
        ) -> BlockMessages:
            ghosts = links.guests.items()
            return {
                owner: _divide_by_weights(draw(links.ids[idx]), weights[owner])
                for owner, idx in ghosts
            }

        blocks = self.blocks
        initial_state = blocks.apply(lambda nodes: draw(nodes.ids), blocks.homes)
        ghost_contribs = blocks.apply(
            get_ghost_contribs, blocks.links, blocks.lend(lambda nodes: nodes.weights)
        )
        return self._pass_on(get_contribs, initial_state, ghost_contribs)

    def _pass_on(
        self,
        contrib_fn: Callable,
        state: RDD,
        ghost_contribs: RDD,
        update_fn: Callable | None = None,
    ) -> RDD:
        blocks, self_loop_prob = self.blocks, self._stay

        def compute_ghost_sums(
            local_nodes: SimpleNamespace,
            links: SimpleNamespace,
            state: Any,
            ghost_values: BlockMessages,
        ) -> BlockMessages:
            sums = _sum_incoming_scores(
                links, concat_ghost_values(contrib_fn(local_nodes, state), ghost_values)
            )
            return {owner: sums[:, idx] for owner, idx in links.guests.items()}

        def merge_sums(
            local_nodes: SimpleNamespace,
            links: SimpleNamespace,
            state: Any,
            ghost_values: BlockMessages,
            remote_sums: BlockMessages,
        ) -> Any:
            contribs = contrib_fn(local_nodes, state)
            # Recomputing a block's local sums is cheaper than sending them through the shuffle.
            sums = _sum_incoming_scores(
                links, concat_ghost_values(contribs, ghost_values)
            )[:, : len(local_nodes.ids)]
            sums = sums + self_loop_prob * local_nodes.weights * contribs
            for sender, partial_sums in remote_sums.items():
                sums[:, local_nodes.wanted[sender]] += partial_sums
            return update_fn(state, sums) if update_fn else sums

        inputs = blocks.homes, blocks.links, state, ghost_contribs
        return blocks.apply(
            merge_sums, *inputs, blocks.send(compute_ghost_sums, *inputs)
        )

    def intakes(self, scores: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Return triples with a ``score`` column holding the total inflow from their terms.

        Only triples whose terms all have an ``(id, score)`` row in ``scores`` are included.
        ``columns`` selects the output columns and defaults to all of them.
        """

        def get_contribs(local_nodes: SimpleNamespace, state: dict) -> np.ndarray:
            return np.array(
                [
                    _divide_by_weights(state["score"], local_nodes.weights),
                    state["known"],
                ]
            )

        def score_triples(
            local_nodes: SimpleNamespace,
            links: SimpleNamespace,
            state: dict,
            ghost_values: BlockMessages,
        ) -> list:
            contribs, has_score = concat_ghost_values(
                get_contribs(local_nodes, state), ghost_values
            )
            inflow = _ENDS * (contribs[links.ends] * links.weights).sum(axis=0)
            all_scored = has_score[links.ends].all(axis=0)
            fields = dict(
                zip(
                    full_schema,
                    (*links.ids[links.ends], *links.weights, *links.tags, inflow),
                )
            )
            return [fields[name][all_scored] for name in schema]

        blocks = self.blocks
        full_schema = self._triple_kinds | {"score": "double"}
        schema = {name: full_schema[name] for name in columns or full_schema}
        valid_scores = scores.filter("score IS NOT NULL").selectExpr(
            "id", "score", "1 AS known"
        )
        state = blocks.place(valid_scores)
        ghost_values = blocks.lend(get_contribs, state)
        return blocks.rows(
            schema, score_triples, blocks.homes, blocks.links, state, ghost_values
        )


def _divide_by_weights(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return values / np.where(weights == 0, np.inf, weights)


def _sum_incoming_scores(links: SimpleNamespace, contribs: np.ndarray) -> np.ndarray:
    """Sum each node's contributions from the other two positions of its triples in one block."""
    endpoints = links.ends.astype(np.intp)
    sums = np.zeros(contribs.shape)
    for lane_contribs, lane_sums in zip(contribs, sums):
        a, b, c = lane_contribs.take(endpoints) * links.weights
        for node_idx, incoming in zip(endpoints, (b + c, a + c, a + b)):
            lane_sums += np.bincount(node_idx, incoming, len(lane_contribs))
    return sums
