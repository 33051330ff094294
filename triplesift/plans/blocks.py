"""A graph partitioned into blocks of NumPy arrays, for algorithms that iterate over the same edges.

Keys make up most of a shuffled row, and an iterative job would shuffle the same keys in every
iteration. Here each partition is one block. It owns some nodes and stores some edges, whose remote
endpoints are its ghost nodes. Blocks exchange ghost node ids once. After that they exchange only
values, one per ghost node, regardless of how many of a block's edges reference it.

A *block RDD* has one item per block. A *table* is an array with one row per field.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice
from operator import itemgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplesift.plans.lineage import get_shared_folder
from triplesift.sources import files

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# At most this many iterations are recomputed after an executor is lost.
PASSES_PER_CHECKPOINT = 12
# A node with more than this fraction of a block's edges has them distributed across all blocks.
HUB_SHARE = 1 / 16

_CACHED_PASSES = 3
_COLUMNS_PER_PARCEL = 128
_ROWS_PER_BATCH = 2**14

# Arrays keyed by destination or source block id.
BlockMessages = dict[int, np.ndarray]


class GraphBlocks:
    """The cached blocks of a graph. Use as a context manager, and save results before it exits.

    ``nodes`` has an id and a weight. ``links`` has ``n_ends`` ids followed by any weights, and each
    edge is assigned to the block that owns its ``partition_key``. Its last ``n_tags`` columns are
    longs that are passed through unchanged. The inputs become two block RDDs:

    * ``homes``: the sorted ``ids`` of the nodes a block owns, their ``weights``, and the positions
      of the nodes requested by each other block (``wanted``);
    * ``links``: the ``ids`` of its owned nodes followed by its ghost nodes, the slice of ghost
      nodes from each other block (``guests``), the edge endpoints as positions in those ids
      (``ends``), and the edges' ``weights`` and ``tags``.
    """

    def __init__(
        self,
        nodes: DataFrame,
        links: DataFrame,
        n_ends: int,
        partition_key: Column,
        count: int,
        n_tags: int = 0,
    ) -> None:
        self.spark, self.count = nodes.sparkSession, count
        self._held = []
        self._states = []
        self._sent = []
        self._passes = 0
        self._moves = None
        get_shared_folder(self.spark)
        node_tables = self._tables(
            _select_block_columns(nodes, 1), F.col(nodes.columns[0])
        )
        edge_tables = self._tables(
            _select_block_columns(links, n_ends, n_tags), partition_key
        )
        self.links = self.cache(
            self.apply(
                partial(_build_link_layout, n_ends, n_tags, count),
                node_tables,
                edge_tables,
            )
        )
        self.homes = self.cache(
            self.apply(
                _resolve_ghost_requests,
                node_tables,
                self.send(_build_ghost_requests, self.links),
            )
        )
        self._sent.clear()

    def __enter__(self) -> GraphBlocks:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard(*self._held)

    def follow_links(self) -> None:
        """Migrate each node with no edge in its owner block to a block where it is a ghost node.

        This removes one ghost copy per migrated node, leaving none for nodes with a single edge,
        such as most literals. Call it once, before loading any state with :meth:`place`. Afterwards
        :func:`get_block_ids` only identifies the block that records a node's new owner.
        """
        if self.count == 1:
            return
        old_rdds = self.homes, self.links
        self._moves = self.cache(
            self.apply(partial(_plan_migrations, self.count), *old_rdds)
        )
        messages = self.send(_build_migration_messages, self.homes, self._moves)
        migrated = self.cache(
            self.apply(_apply_migrations, *old_rdds, self._moves, messages)
        )
        self.links = self.cache(self.apply(itemgetter(1), migrated))
        node_tables = self.apply(itemgetter(0), migrated)
        requests = self.send(_build_ghost_requests, self.links)
        self.homes = self.cache(
            self.apply(_resolve_ghost_requests, node_tables, requests)
        )
        self.homes.count()
        self.discard(*old_rdds, migrated)
        self._sent.clear()

    def apply(self, func: Callable, *rdds: RDD) -> RDD:
        """Apply ``func`` to each block's items from ``rdds``."""
        return self._beside(rdds).mapPartitions(lambda items: [func(*items)], True)

    def send(self, func: Callable[..., BlockMessages], *rdds: RDD) -> RDD:
        """Shuffle the messages from ``func`` to their destination blocks, ordered by sender."""

        def emit(sender: int, items: Iterator) -> Iterator[tuple]:
            return ((dest, (sender, message)) for dest, message in func(*items).items())

        def receive(messages: Iterator[tuple]) -> list[BlockMessages]:
            return [
                dict(sorted((message for _, message in messages), key=itemgetter(0)))
            ]

        shuffled = (
            self._beside(rdds).mapPartitionsWithIndex(emit).partitionBy(self.count)
        )
        self._sent.append(shuffled)
        return shuffled.mapPartitions(receive, True)

    def lend(self, func: Callable[..., np.ndarray], *rdds: RDD) -> RDD:
        """Send each node's values, computed by ``func(homes, *items)``, to its ghost copies."""

        def build_messages(homes: SimpleNamespace, *items: object) -> BlockMessages:
            values = func(homes, *items)
            return {
                dest: values.take(positions, axis=-1)
                for dest, positions in homes.wanted.items()
            }

        return self.send(build_messages, self.homes, *rdds)

    def place(self, rows: DataFrame) -> RDD:
        """Load ``rows`` into blocks as one array per numeric column, summed by node ``id``."""
        column_types = {
            name: kind
            for name, kind in get_numeric_column_types(rows).items()
            if name != "id"
        }
        columns = (
            F.col(name).cast(kind)
            for name, kind in ({"id": "long"} | column_types).items()
        )

        def sum_by_node(
            homes: SimpleNamespace, table: np.ndarray
        ) -> dict[str, np.ndarray]:
            values = {
                name: np.zeros(len(homes.ids), _to_numpy_dtype(kind))
                for name, kind in column_types.items()
            }
            positions = _find_positions(homes.ids, table[0])
            for sums, field in zip(values.values(), table[1:]):
                np.add.at(sums, positions, field.view(sums.dtype))
            return values

        tables = self._tables(rows.select(*columns), F.col("id"))
        if self._moves is not None:
            forwarded = self.send(_forward, self._moves, tables)
            tables = self.apply(_merge_forwarded_nodes, self._moves, tables, forwarded)
        return self.apply(sum_by_node, self.homes, tables)

    def rows(
        self,
        column_types: dict[str, str],
        func: Callable[..., Sequence[np.ndarray]],
        *rdds: RDD,
    ) -> DataFrame:
        """Build a DataFrame from the columns that ``func`` returns for each block.

        ``column_types`` maps each column name to ``long`` or ``double``.
        """

        def serialize(items: Iterator) -> Iterator[tuple[bytes]]:
            fields = func(*items)
            for start in range(0, len(fields[0]), _ROWS_PER_BATCH):
                yield (
                    b"".join(
                        field[start : start + _ROWS_PER_BATCH].tobytes()
                        for field in fields
                    ),
                )

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for payload in (
                payload for batch in batches for payload in batch["parcel"]
            ):
                table = np.frombuffer(payload.as_py(), np.int64).reshape(
                    len(column_types), -1
                )
                fields = [
                    field.view(_to_numpy_dtype(kind))
                    for field, kind in zip(table, column_types.values())
                ]
                yield pa.record_batch(fields, names=list(column_types))

        payloads = self._beside(rdds).mapPartitions(serialize)
        payload_df = self.spark.createDataFrame(payloads, "parcel binary")
        return payload_df.mapInArrow(
            deserialize,
            ", ".join(f"`{name}` {column_types[name]}" for name in column_types),
        )

    def cache(self, rdd: RDD) -> RDD:
        """Persist a block RDD until it is discarded."""
        self._held.append(rdd)
        return rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def keep(self, state: RDD) -> RDD:
        """Cache the latest iteration's state, evict the oldest, and checkpoint periodically."""
        self._states.append(self.cache(state))
        self._passes += 1
        if self._passes % PASSES_PER_CHECKPOINT == 0:
            state.checkpoint()
        # Spark cleans up shuffle files upstream of a checkpoint once nothing references them.
        self._sent.clear()
        if len(self._states) > _CACHED_PASSES:
            evicted = self._states.pop(0).unpersist()
            if not evicted.isCheckpointed():
                self._held.remove(evicted)
        return state

    def cut(self, rdd: RDD) -> RDD:
        """Eagerly checkpoint a block RDD and delete the shuffle files of messages sent so far."""
        self.cache(rdd).checkpoint()
        rdd.count()
        while self._sent:
            self._sent.pop().cleanShuffleDependencies(blocking=True)
        return rdd.unpersist()

    def discard(self, *rdds: RDD) -> None:
        """Unpersist RDDs cached here and delete their checkpoints. They must not be read again."""
        for rdd in rdds:
            self._held.remove(rdd)
            if checkpoint_dir := rdd.unpersist().getCheckpointFile():
                fs, hadoop_path = files.resolve_hadoop_path(self.spark, checkpoint_dir)
                fs.delete(hadoop_path, True)

    def _beside(self, rdds: Sequence[RDD]) -> RDD:
        # Spark unions RDDs that share a partitioner partition by partition, without a shuffle.
        return rdds[0] if len(rdds) == 1 else self.spark.sparkContext.union(list(rdds))

    def _tables(self, rows: DataFrame, partition_key: Column) -> RDD:
        """Partition ``rows`` into one table per block, with values reinterpreted as int64."""
        count, n_columns = self.count, len(rows.columns)

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = (
                [np.asarray(f).view(np.int64) for f in batch.columns]
                for batch in batches
            )
            while chunk := list(islice(tables, 1 + _COLUMNS_PER_PARCEL // n_columns)):
                table = np.hstack(chunk)
                messages = partition_by_id(table[1:], table[0], count)
                payloads = pa.array(
                    [message.tobytes() for message in messages.values()], pa.binary()
                )
                yield pa.record_batch(
                    [pa.array(list(messages), pa.int32()), payloads], ["to", "parcel"]
                )

        def deserialize(payloads: Iterator[tuple]) -> list[np.ndarray]:
            tables = (
                np.frombuffer(payload, np.int64).reshape(n_columns, -1)
                for _, payload in payloads
            )
            return [np.hstack([np.empty((n_columns, 0), np.int64), *tables])]

        keyed_df = rows.select(partition_key.cast("long").alias("_anchor"), "*")
        payloads = keyed_df.mapInArrow(serialize, "to int, parcel binary").rdd
        return payloads.partitionBy(count).mapPartitions(deserialize, True)


def get_block_ids(ids: np.ndarray, count: int) -> np.ndarray:
    """Return the block of each id. Ids are hashed first so that strided ids distribute evenly."""
    hashes = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return (hashes * np.uint64(count) >> np.uint64(32)).astype(np.int32)


def partition_by_id(table: np.ndarray, ids: np.ndarray, count: int) -> BlockMessages:
    """Hash-partition a table's entries into blocks by id, preserving their order."""
    return _split_by_block(table, get_block_ids(ids, count))


def concat_ghost_values(
    local_values: np.ndarray, ghost_values: BlockMessages
) -> np.ndarray:
    """Concatenate the values of a block's owned and ghost nodes, in the order of ``links.ids``."""
    return np.concatenate([local_values, *ghost_values.values()], axis=-1)


def get_numeric_column_types(rows: DataFrame) -> dict[str, str]:
    """Map each numeric column to its storage type in blocks, ``long`` or ``double``."""
    return {
        name: "long" if kind.endswith("int") else "double" for name, kind in rows.dtypes
    }


def _to_numpy_dtype(kind: str) -> type:
    return np.int64 if kind == "long" else np.float64


def _select_block_columns(rows: DataFrame, n_ids: int, n_tags: int = 0) -> DataFrame:
    names = rows.columns[: len(rows.columns) - n_tags]
    ids = (F.col(name).cast("long") for name in names[:n_ids])
    weights = (
        F.zeroifnull(F.col(name).cast("double")).alias(name) for name in names[n_ids:]
    )
    tags = (F.col(name).cast("long") for name in rows.columns[len(names) :])
    return rows.select(*ids, *weights, *tags)


def _split_by_block(table: np.ndarray, homes: np.ndarray) -> BlockMessages:
    order = np.argsort(homes, kind="stable")
    return {
        dest: table.take(order[span], axis=-1)
        for dest, span in _get_run_slices(homes[order]).items()
    }


def _get_run_slices(sorted_values: np.ndarray) -> dict[int, slice]:
    runs = np.unique(sorted_values, return_index=True, return_counts=True)
    return {int(value): slice(start, start + size) for value, start, size in zip(*runs)}


def _find_positions(sorted_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    positions = np.searchsorted(sorted_ids, ids)
    if (positions == len(sorted_ids)).any() or (sorted_ids[positions] != ids).any():
        raise ValueError("some ids are not among the graph's nodes")
    return positions.astype(np.int32)


def _build_link_layout(
    n_ends: int, n_tags: int, count: int, nodes: np.ndarray, links: np.ndarray
) -> SimpleNamespace:
    endpoints, weights, tags = np.split(links, [n_ends, len(links) - n_tags])
    ids, inverse = np.unique(
        np.concatenate([*endpoints, nodes[0]]), return_inverse=True
    )
    owners = get_block_ids(ids, count)
    owners[inverse[endpoints.size :]] = -1
    order = np.argsort(owners, kind="stable")
    positions = np.empty(len(ids), np.int32)
    positions[order] = np.arange(len(ids))
    return SimpleNamespace(
        ids=ids[order],
        guests={
            owner: span
            for owner, span in _get_run_slices(owners[order]).items()
            if owner >= 0
        },
        ends=positions[inverse[: endpoints.size]].reshape(endpoints.shape),
        weights=weights.copy().view(np.float64),
        tags=tags.copy(),
    )


def _build_ghost_requests(links: SimpleNamespace) -> BlockMessages:
    return {owner: links.ids[span] for owner, span in links.guests.items()}


def _resolve_ghost_requests(nodes: np.ndarray, named: BlockMessages) -> SimpleNamespace:
    ids, weights = nodes.take(np.argsort(nodes[0]), axis=1)
    requested = {
        block_id: _find_positions(ids, ghost_ids)
        for block_id, ghost_ids in named.items()
    }
    return SimpleNamespace(ids=ids, weights=weights.view(np.float64), wanted=requested)


def _is_linked(links: SimpleNamespace) -> np.ndarray:
    has_edge = np.zeros(len(links.ids), bool)
    has_edge[links.ends] = True
    return has_edge


def _plan_migrations(
    count: int, homes: SimpleNamespace, links: SimpleNamespace
) -> SimpleNamespace:
    """Return a block's ``ids``, a mask of those migrating (``leaving``), and new owners (``to``)."""
    ids = homes.ids
    n_ghosts = np.zeros(len(homes.ids), np.int32)
    for positions in homes.wanted.values():
        n_ghosts[positions] += 1
    is_migrating = (n_ghosts > 0) & ~_is_linked(links)[: len(ids)]
    new_owners = get_block_ids(ids, count)
    # Choose among the blocks with a ghost copy by hashing the node id, to keep blocks balanced.
    ghost_index = np.where(
        is_migrating, get_block_ids(ids, 2**30) % np.maximum(n_ghosts, 1), -1
    )
    for block_id, positions in homes.wanted.items():
        new_owners[positions[ghost_index[positions] == 0]] = block_id
        ghost_index[positions] -= 1
    return SimpleNamespace(ids=ids, leaving=is_migrating, to=new_owners)


def _build_migration_messages(
    homes: SimpleNamespace, moves: SimpleNamespace
) -> BlockMessages:
    """Build messages with each ghost node's new owner. The owner itself gets -1 and the weight."""
    messages = {}
    for dest, positions in homes.wanted.items():
        owners = moves.to[positions]
        weights = homes.weights[positions].view(np.int64)
        messages[dest] = np.array(
            [np.where(owners == dest, -1, owners), np.where(owners == dest, weights, 0)]
        )
    return messages


def _apply_migrations(
    homes: SimpleNamespace,
    links: SimpleNamespace,
    moves: SimpleNamespace,
    news: BlockMessages,
) -> tuple[np.ndarray, SimpleNamespace]:
    """Return a block's node table and reindexed edge layout after migration."""
    local_values = np.array(
        [np.where(moves.leaving, moves.to, -1), homes.weights.view(np.int64)]
    )
    owners, weights = concat_ghost_values(local_values, news)
    retained = np.flatnonzero((owners < 0) | _is_linked(links))
    order = retained[np.lexsort((links.ids[retained], owners[retained]))]
    positions = np.empty(len(owners), np.int32)
    positions[order] = np.arange(len(order))
    ghost_slices = {
        owner: span
        for owner, span in _get_run_slices(owners[order]).items()
        if owner >= 0
    }
    updates = {
        "ids": links.ids[order],
        "guests": ghost_slices,
        "ends": positions[links.ends],
    }
    return np.array([links.ids[owners < 0], weights[owners < 0]]), SimpleNamespace(
        **vars(links) | updates
    )


def _forward(moves: SimpleNamespace, table: np.ndarray) -> BlockMessages:
    positions = _find_positions(moves.ids, table[0])
    is_migrated = moves.leaving[positions]
    return _split_by_block(table[:, is_migrated], moves.to[positions[is_migrated]])


def _merge_forwarded_nodes(
    moves: SimpleNamespace, table: np.ndarray, forwarded: BlockMessages
) -> np.ndarray:
    is_local = ~moves.leaving[_find_positions(moves.ids, table[0])]
    return np.hstack([table.compress(is_local, axis=1), *forwarded.values()])
