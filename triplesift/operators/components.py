"""Connected components by iterative graph contraction.

Each iteration gives the nodes new random priorities. Every node takes as its leader the
highest-priority node it is connected to within any single batch of edges. Edge endpoints are then
replaced by their leaders, and the resulting self-loops are dropped. Each iteration is expected to
eliminate a constant fraction of the nodes, regardless of how the edges are partitioned, so even a
long chain needs only a logarithmic number of iterations. The final iteration is the one whose
edges fit in a single batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplesift.functions.terms import is_literal
from triplesift.operators.term_index import TermIndex
from triplesift.plans.lineage import (
    checkpoint,
    counted,
    materialize,
    release_scratch_tables,
)
from triplesift.plans.skew import lookup, lookup_columns

# Approximate number of edges that a task holds in memory at a time.
EDGES_PER_BATCH = 1_000_000


def resource_components(triples: DataFrame) -> DataFrame:
    """Compute the :func:`connected_components` of subjects and objects, excluding literals."""
    s, o = (F.when(~is_literal(position), F.col(position)) for position in ("s", "o"))
    edges = triples.select(F.coalesce(s, o).alias("a"), F.coalesce(o, s).alias("b"))
    return connected_components(edges.dropna())


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(term, component, component_size)`` for every term in a two-column edge list.

    Edges are undirected. Each component is labelled with its smallest term in UTF-8 byte order.
    A term with only a self-loop forms a singleton component.
    """
    links = checkpoint(links.toDF("a", "b"))
    index = TermIndex.of(links, ["a", "b"])
    roots = find_component_roots(index.encode(links, ["a", "b"]).select("a_id", "b_id"))
    members = index.terms.join(roots, "id", "left")
    members = members.select("term", F.coalesce("root", "id").alias("group"))
    return label_components(members).toDF("term", "component", "component_size")


def label_components(members: DataFrame) -> DataFrame:
    """Map ``(term, group)`` to ``(term, name, size)``, naming each group by its smallest term."""
    members = materialize(members)
    labels = members.groupBy("group").agg(
        F.min("term").alias("name"), F.count("*").alias("size")
    )
    return lookup(members, labels, "group").select("term", "name", "size")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(id, root)`` for each long id adjacent to another, with one root per component."""
    not_self_loop = F.col("a") != F.col("b")
    edges = edges.toDF("a", "b")
    levels = []
    to_release = []
    while True:
        edges, n_edges = counted(materialize, edges.filter(not_self_loop).distinct())
        release_scratch_tables(*to_release)
        to_release = [edges]
        n_batches = 1 + n_edges // EDGES_PER_BATCH
        levels.append(
            materialize(_leaders(edges.coalesce(n_batches), seed=len(levels)))
        )
        if n_batches == 1:
            break
        leader_cols = ("a_leader", "b_leader")
        edges = lookup_columns(edges, levels[-1], ["a", "b"])
        edges = edges.select(
            F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
        )
    release_scratch_tables(*to_release)

    roots = levels.pop()
    for leaders in reversed(levels):
        to_release = [roots, leaders]
        joined = lookup(leaders, roots.toDF("leader", "root"), "leader", how="left")
        roots = materialize(
            joined.select("id", F.coalesce("root", "leader").alias("root"))
        )
        release_scratch_tables(*to_release)
    return roots.toDF("id", "root")


def union_components(roots: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Run union-find on the edges in ``ends``, a 2 x N array of endpoints.

    Return each node's updated root, which is the smallest node in its component.
    """
    roots, ends = roots.copy(), roots[ends]
    while (ends := ends[:, ends[0] != ends[1]]).size:
        np.minimum.at(roots, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        ends = roots[ends]
    return roots


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(id, leader)`` for both endpoints of every edge."""
    batch_size = EDGES_PER_BATCH

    def find_local_leaders(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, a_rank, b_rank = (
            col.to_numpy() for col in pa.Table.from_batches(batches).columns
        )
        ids, first, ends = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        order = np.argsort(np.concatenate([a_rank, b_rank])[first], kind="stable")
        ids = ids[order]
        ends = np.argsort(order)[ends].reshape(2, -1)
        leader_idx = union_components(np.arange(len(ids)), ends)
        return pa.record_batch([ids, ids[leader_idx]], names=["id", "leader"])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield find_local_leaders(buffer)
                buffer = []
        if buffer:
            yield find_local_leaders(buffer)

    ranks = (
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_turn")
        for endpoint in ("a", "b")
    )
    candidates = edges.select("a", "b", *ranks).mapInArrow(
        process_partition, "id long, leader long"
    )
    min_rank_leader = F.min_by("leader", F.xxhash64(F.lit(seed), "leader"))
    return candidates.groupBy("id").agg(min_rank_leader.alias("leader"))
