"""The damped random walk used by all rankings.

The links are merged, partitioned once and cached, so each step only has to move the scores:

* A large graph's links are partitioned by source, with hot keys salted across many partitions.
  Contributions to each target are aggregated map-side, and only the partial sums are shuffled.
* If the scores can be broadcast, the links are partitioned by target and a step needs no shuffle.

The scores are checkpointed after every step, and one metric per walk is returned to the driver to
check convergence. Steps use SQL expressions, which need far fewer JVM calls than the Column API.

See ``block_walk`` for a cheaper implementation specialized for large graphs of triples.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplesift.operators.sparse import sum_duplicate_cells
from triplesift.plans.lineage import SaveFn, checkpoint, save_with_metrics
from triplesift.plans.sizing import (
    get_broadcast_threshold,
    num_partitions_for_bytes,
    get_shuffle_partitions,
)
from triplesift.plans.skew import HotKeys

MIN_LINKS_PER_PARTITION = 30_000
MAX_LINKS_PER_PARTITION = 4_000_000
# Approximate size limit of the state hash table that each partition of a large graph builds per step.
MAX_STATE_BYTES_PER_PARTITION = 2**27

_NODE_BYTES = 24
_COLUMN_BYTES = 8

# Computes new columns from a state. Its arithmetic must work on both Spark columns and NumPy arrays.
StateUpdate = Callable[[Any], dict[str, Any]]


@dataclass(frozen=True)
class WalkSettings:
    """Walk parameters. A walk converges once a step's L2 change is at most ``tolerance``."""

    damping: float = 0.85
    tolerance: float = 0.001
    max_steps: int = 1000

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1:
            raise ValueError(
                f"damping must be at least 0 and below 1, not {self.damping}"
            )
        if self.tolerance < 0 or self.max_steps < 1:
            raise ValueError(
                "tolerance must not be negative, and max_steps must be at least 1"
            )


DEFAULT_SETTINGS = WalkSettings()


@dataclass(frozen=True)
class Network:
    """The weighted directed graph that a walk runs on.

    ``nodes`` has ``(id, out_weight)`` and ``links`` has ``(i, j, val)``, with parallel links
    allowed. A link transfers ``val / out_weight`` of its source's score. ``stay`` is the self-loop
    probability of every node.

    ``triples`` optionally represents the same links as three ids followed by either one shared
    ``val`` or one per id. Every position links to the other two. ``source`` is the table the
    network was built from, used to look up blocks previously built for it. ``numbered_triples``
    optionally holds the triples with a trailing ``triple_id`` column.
    """

    nodes: DataFrame
    links: DataFrame
    n_nodes: int
    n_links: int
    hubs: HotKeys
    stay: float = 0.0
    triples: DataFrame | None = None
    source: DataFrame | None = None
    numbered_triples: DataFrame | None = None

    def state_bytes(self, width: int) -> int:
        """Estimate the size in bytes of the nodes with ``width`` additional columns."""
        return self.n_nodes * (_NODE_BYTES + _COLUMN_BYTES * width)

    def fits_broadcast(self, width: int = 1) -> bool:
        """Return whether a state of the given width is within the broadcast threshold."""
        return self.state_bytes(width) <= get_broadcast_threshold(
            self.nodes.sparkSession
        )

    def all_links(self) -> DataFrame:
        """Return the links plus a self-loop with probability ``stay`` for every node."""
        self_loops = self.nodes.select("id", "id", F.col("out_weight") * self.stay)
        return self.links.union(self_loops)


@dataclass(frozen=True)
class WalkLane:
    """One of several walks run together on a network, each with its own score column.

    ``jump`` is a node's teleport probability, given as a constant or a column name.
    ``stranded`` is the current total score of dangling nodes, which is also teleported.
    """

    column: str
    damping: float
    jump: float | str
    stranded: float = 0.0

    @property
    def change(self) -> str:
        """The name of the column holding each node's score delta after a step."""
        return f"{self.column}_change"

    @property
    def restarting(self) -> float:
        """The total score that a step redistributes according to ``jump``."""
        return 1 - self.damping + self.damping * self.stranded

    def distance(self) -> Column:
        """Return an aggregate expression for the L2 norm of a step's score deltas."""
        return F.expr(f"sqrt(coalesce(sum({self.change} * {self.change}), 0))")

    def stepped(self) -> str:
        """Return the SQL expression for a node's next score, given its ``<column>_moved``."""
        teleport_prob = (
            self.jump if isinstance(self.jump, str) else _double_literal(self.jump)
        )
        teleport_mass = _double_literal(self.restarting)
        return f"{_double_literal(self.damping)} * {self.column}_moved + {teleport_mass} * {teleport_prob}"


@dataclass(frozen=True)
class WalkResult:
    """The final scores, the step count per lane, and whether all lanes converged."""

    state: DataFrame
    steps: dict[str, int]
    converged: bool


class BaseWalk(ABC):
    """Base class for stateful random walks. Use as a context manager.

    A state is the network's ``nodes`` with up to ``width`` additional numeric columns. Columns that
    a step doesn't update are passed through unchanged.
    """

    @abstractmethod
    def start(self, state: DataFrame) -> None:
        """Set the initial state."""

    @abstractmethod
    def advance(
        self,
        lanes: Sequence[WalkLane],
        save: SaveFn | None = None,
        /,
        **metrics: Column,
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Run one step per lane. Return the state with score deltas, and the metric values.

        Unless ``save`` persists the returned rows, they are only valid until the walk is closed.
        """

    @abstractmethod
    def revise(self, update_fn: StateUpdate) -> None:
        """Update state columns before the next step."""

    @abstractmethod
    def lasting(self, rows: DataFrame) -> DataFrame:
        """Ensure that rows derived from a step remain valid after the walk is closed."""

    def settle(
        self, state: DataFrame, lanes: Sequence[WalkLane], settings: WalkSettings
    ) -> WalkResult:
        """Iterate until convergence or ``max_steps``. Converged lanes are no longer updated."""
        self.start(state)
        steps = {}
        for step in range(1, settings.max_steps + 1):
            metrics = {}
            for lane in lanes:
                steps[lane.column] = step
                metrics[lane.change] = lane.distance()
                metrics[lane.column] = F.expr(
                    f"sum(if(out_weight = 0, {lane.column}, 0))"
                )
            new_state, observed = self.advance(lanes, **metrics)
            lanes = [
                replace(lane, stranded=observed[lane.column])
                for lane in lanes
                if observed[lane.change] > settings.tolerance
            ]
            if not lanes:
                break
        return WalkResult(
            self.lasting(new_state.selectExpr(*state.columns)),
            steps,
            converged=not lanes,
        )


class DataFrameWalk(BaseWalk):
    """A DataFrame-based walk for any network. Links are cached between steps."""

    def __init__(self, network: Network, width: int = 1) -> None:
        spark = network.links.sparkSession
        state_bytes = network.state_bytes(width)
        self._broadcast = network.fits_broadcast(width)
        self._hubs = network.hubs
        self._partitions = _partition_count(
            spark, network.n_links + network.n_nodes, state_bytes
        )
        links, keys = network.all_links(), ["j"]
        if self._broadcast and network.n_links <= MAX_LINKS_PER_PARTITION:
            # All links would fit in one task, so a single shuffle can partition and merge them.
            links = sum_duplicate_cells(links.repartition(self._partitions, *keys))
        else:
            # Salting can't split parallel links between two hot keys, so merge them map-side.
            links = sum_duplicate_cells(links)
            if not self._broadcast:
                links = self._hubs.spread(links, "i")
                keys = self._hubs.join_keys("i")
            links = links.repartition(self._partitions, *keys)
        self._links = links.sortWithinPartitions(keys[0])

    def __enter__(self) -> DataFrameWalk:
        # The planner only uses a cache's partitioning once the cache is materialized.
        self._links.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._links.unpersist()

    def move(
        self,
        state: DataFrame,
        columns: Sequence[str],
        passthrough: Sequence[str] | None = None,
    ) -> DataFrame:
        """Propagate each column along the links once, without damping, as ``<column>_moved``.

        ``passthrough`` lists the state columns to keep, by default all of them.
        """
        sources = state.withColumnRenamed("id", "i")
        if self._broadcast:
            joined = self._links.join(F.broadcast(sources), "i")
        else:
            sources = self._hubs.replicate(sources, "i").hint("shuffle_hash")
            joined = self._links.join(sources, self._hubs.join_keys("i"))
        # Read each node's own columns from its self-loop row to avoid a second join.
        state_cols = (name for name in passthrough or state.columns if name != "id")
        fields = [f"max(if(i = j, {name}, NULL)) AS {name}" for name in state_cols]
        transition_prob = "if(val = 0, 0, val / out_weight)"
        fields += [
            f"sum({transition_prob} * {name}) AS {name}_moved" for name in columns
        ]
        nodes = joined.groupBy("j").agg(F.expr(f"struct({', '.join(fields)}) AS node"))
        if self._broadcast:
            # This moves no data. It ends the whole-stage codegen stage before the caller's
            # literals, so that all steps and graphs reuse the same compiled code.
            nodes = nodes.coalesce(self._partitions)
        return nodes.selectExpr("j AS id", "node.*")

    def step(self, state: DataFrame, lanes: Sequence[WalkLane]) -> DataFrame:
        """Return the state after one damped step of each lane, with score delta columns added."""
        exprs = {name: name for name in state.columns}
        for lane in lanes:
            exprs[lane.column] = lane.stepped()
            exprs[lane.change] = f"{lane.stepped()} - {lane.column}"
        propagated = self.move(state, [lane.column for lane in lanes])
        return propagated.selectExpr(
            *(f"{expr} AS {name}" for name, expr in exprs.items())
        )

    def start(self, state: DataFrame) -> None:
        self._state, self._columns = state, state.columns

    def advance(
        self,
        lanes: Sequence[WalkLane],
        save: SaveFn | None = None,
        /,
        **metrics: Column,
    ) -> tuple[DataFrame, dict[str, Any]]:
        new_state = self.step(self._state.selectExpr(*self._columns), lanes)
        self._state, observed = save_with_metrics(
            save or checkpoint, new_state, **metrics
        )
        return self._state, observed

    def revise(self, update_fn: StateUpdate) -> None:
        self._state = self._state.withColumns(update_fn(self._state))

    def lasting(self, rows: DataFrame) -> DataFrame:
        return rows


def _partition_count(spark: SparkSession, n_links: int, state_bytes: int) -> int:
    preferred = num_partitions_for_bytes(
        spark, n_links, MIN_LINKS_PER_PARTITION, MAX_LINKS_PER_PARTITION
    )
    # Exceed the session's shuffle partition count only if memory requires it, to avoid tiny blocks.
    min_required = math.ceil(state_bytes / MAX_STATE_BYTES_PER_PARTITION)
    return max(min(preferred, get_shuffle_partitions(spark)), min_required)


def _double_literal(number: float) -> str:
    return f"{float(number)!r}D"
