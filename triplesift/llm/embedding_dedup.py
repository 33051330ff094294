"""Find near-duplicate embeddings with multi-pass, sorted-neighbourhood LSH.

Each pass sorts the distinct vectors lexicographically by the sign bits of their random projections
and compares each vector with a bounded window of its neighbours. The verified pairs from all passes
form a graph whose connected components are the duplicate groups.

Similar vectors are likely to share a key prefix, which acts as their LSH bucket. The prefix length
is chosen so that an average bucket fits in the window. Larger buckets are compared exhaustively in
tiles, so the window loses no links in dense regions and the number of passes can be derived from
the accepted miss probability.

Pairs are aggregated within each task. A pair is counted in the first pass in which its vectors
share a prefix, and only link counts and a spanning forest are emitted. The few pairs that fall in
the same window without ever sharing a prefix are emitted explicitly and then deduplicated. Exact
duplicates are collapsed into one vector, and members of a large, dense cluster (see ``crowds``) are
compared only with vectors outside it. Counting the links among any other ``n`` near-duplicates
takes ``n * n`` dot products, distributed over many tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplesift.llm.crowds import NO_CLUSTER, build_cluster_links, assign_dense_clusters
from triplesift.llm.tasks import ship_library
from triplesift.llm.vectors import is_finite, to_unit_matrix
from triplesift.operators.components import find_component_roots, union_components
from triplesift.plans.lineage import materialize, save_with_metrics
from triplesift.plans.ordering import add_row_numbers
from triplesift.plans.skew import lookup

KEY_BITS = 48
WINDOWS_PER_TILE = 8


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    window: int = 256,
    miss: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Rows are linked if their cosine similarity, in double precision, is at least ``threshold``. A
    pair exactly at the threshold is missed with probability at most ``miss``, regardless of table
    size; more similar pairs are missed far less often. ``component_id`` is the minimum id in the
    connected component, and the row with that id is marked as kept.

    Vectors that are null, empty, zero or contain a null or non-finite element are never linked.
    Rows with a null id are never linked and always kept. Shorter vectors are zero-padded. Repeated
    rows are linked like any other duplicates and all get the same result.
    """
    if not (0 < threshold < 1 and 0 < miss < 1 and window >= 1):
        raise ValueError(
            "threshold and miss must lie between 0 and 1, and the window be positive"
        )
    ship_library(embeddings.sparkSession)
    vector = F.col("embedding")
    vec_id = F.col("vec_id")
    is_valid = (
        vec_id.isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    digest = F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    rows = embeddings.select("vec_id", vector, F.when(is_valid, digest).alias("digest"))
    nodes = rows.dropna(subset="digest").groupBy("digest", vector)
    nodes = nodes.agg(
        F.min(vec_id.cast("long")).alias("least"), F.count("*").alias("copies")
    )
    nodes = nodes.withColumn("node", F.monotonically_increasing_id())
    nodes, metrics = save_with_metrics(
        materialize, nodes, rows=F.count("*"), width=F.max(F.size(vector))
    )

    passes = _LshPasses(
        threshold, window, miss, seed, max(1, metrics["rows"]), metrics["width"] or 1
    )
    nodes = assign_dense_clusters(
        nodes, threshold, passes.width, min_share=window / passes.rows
    )
    edges = materialize(passes.compare(nodes.select("node", "copies", "crowd", vector)))
    edges = edges.filter(~F.col("listed")).union(edges.filter("listed").distinct())
    edges = edges.drop("listed").union(build_cluster_links(nodes))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    roots = find_component_roots(edges.select("node", "other")).toDF("node", "root")

    nodes = nodes.join(link_counts, "node", "left").join(roots, "node", "left")
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    root = F.coalesce("root", "node").alias("root")
    nodes = materialize(nodes.select("digest", "least", n_links, root))
    component_ids = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    rows = lookup(
        rows.drop(vector), lookup(nodes, component_ids, "root"), "digest", how="left"
    )
    component_id = F.coalesce("component_id", vec_id.cast("long"))
    return rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        vec_id.eqNullSafe(component_id).alias("kept"),
    )


@dataclass(frozen=True)
class _LshPasses:
    threshold: float
    window: int
    miss: float
    seed: int
    rows: int
    width: int

    @property
    def prefix_bits(self) -> int:
        return min(KEY_BITS, ((self.rows - 1) // self.window).bit_length())

    @property
    def count(self) -> int:
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.prefix_bits
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
        )

    def compare(self, nodes: DataFrame) -> DataFrame:
        """Compare the vectors in every tile and return ``(node, other, links, listed)``.

        Each row adds ``links`` to the link count of ``node`` and connects it to ``other``.
        ``listed`` marks explicitly emitted pairs, which can repeat across passes.
        """
        tiles = self.tiles(nodes).groupBy("pass", "left", "right")
        schema = "node long, other long, links long, listed boolean"
        return tiles.applyInArrow(
            lambda tile: self._compare_tile(tile.sort_by("rank")), schema
        )

    def tiles(self, nodes: DataFrame) -> DataFrame:
        """Replicate each vector to every tile it is compared in.

        A tile is a pair of rank blocks, ``left`` and ``right``, within one pass.
        """

        def block_index(rank_col: str) -> Column:
            return F.floor(F.col(rank_col) / (self.window * WINDOWS_PER_TILE))

        def block_range(start_col: str, end_col: str) -> Column:
            return F.sequence(block_index(start_col), block_index(end_col))

        around_cluster = F.array_union(
            block_range("from", "first"), block_range("last", "to")
        )
        blocks = F.when(
            F.col("crowd") == NO_CLUSTER, block_range("from", "to")
        ).otherwise(around_cluster)
        rows = (
            self._reaches(nodes)
            .join(nodes, "node")
            .withColumn("met", F.explode(blocks))
        )
        own_block = block_index("rank")
        rows = rows.withColumns(
            {"left": F.least(own_block, "met"), "right": F.greatest(own_block, "met")}
        )
        return rows.drop("met", "from", "first", "last")

    def _reaches(self, nodes: DataFrame) -> DataFrame:
        """Return each node's ``rank`` per ``pass`` and its comparison range, ``from`` to ``to``.

        Within a prefix bucket, a dense cluster occupies the contiguous ranks ``first`` to ``last``.
        """

        @F.arrow_udf("array<long>")
        def compute_keys(vectors: pa.Array) -> pa.Array:
            flat_keys = self._keys(to_unit_matrix(vectors, self.width)).ravel()
            return pa.FixedSizeListArray.from_arrays(flat_keys, self.count).cast(
                pa.list_(pa.int64())
            )

        keyed = nodes.select(
            "node",
            "crowd",
            F.posexplode(compute_keys("embedding")).alias("pass", "key"),
        )
        keyed = keyed.withColumn(
            "prefix", F.shiftright("key", KEY_BITS - self.prefix_bits)
        )
        group_cols = ["pass", "prefix", "crowd"]
        rank = F.col("rank")
        ranked = add_row_numbers(keyed, "place", [*group_cols, "key", "node"])
        ranked = ranked.select(
            *group_cols, "node", (F.col("place") % self.rows).alias("rank")
        )
        group_bounds = ranked.groupBy(group_cols).agg(
            F.min(rank).alias("first"), F.max(rank).alias("last")
        )
        bucket_window = Window.partitionBy("pass", "prefix")
        bucket_bounds = {
            "from": F.min("first").over(bucket_window),
            "to": F.max("last").over(bucket_window),
        }
        group_bounds = materialize(group_bounds.withColumns(bucket_bounds))
        rank_range = {
            "from": F.least("from", F.greatest(rank - self.window, F.lit(0))),
            "to": F.greatest("to", F.least(rank + self.window, F.lit(self.rows - 1))),
        }
        return (
            lookup(ranked, group_bounds, *group_cols)
            .withColumns(rank_range)
            .drop("prefix", "crowd")
        )

    def _compare_tile(self, tile: pa.Table) -> pa.Table:
        """Compare the vectors in one block of a pass with those in the same or a later block."""
        current_pass, left, right = (
            tile[name][0].as_py() for name in ("pass", "left", "right")
        )
        nodes, copies, ranks, max_ranks = (
            tile[x].to_numpy() for x in ("node", "copies", "rank", "to")
        )
        unit_vectors = to_unit_matrix(tile["embedding"], self.width)
        clusters = tile["crowd"].to_numpy()
        prefixes = (self._keys(unit_vectors) >> (KEY_BITS - self.prefix_bits)).T.copy()
        blocks = ranks // (self.window * WINDOWS_PER_TILE)
        left_count = np.sum(blocks == left)
        right_start = np.searchsorted(blocks, right)

        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        listed_pairs = []
        for start in range(0, left_count, self.window):
            rows = slice(start, min(start + self.window, left_count))
            cols = slice(
                max(start, right_start),
                np.searchsorted(ranks, max_ranks[rows].max(), "right"),
            )
            is_match = unit_vectors[rows] @ unit_vectors[cols].T >= self.threshold
            is_match &= (ranks[cols] > ranks[rows, None]) & (
                ranks[cols] <= max_ranks[rows, None]
            )
            is_match &= (clusters[cols] != clusters[rows, None]) | (
                clusters[cols] == NO_CLUSTER
            )
            pairs = np.add(np.nonzero(is_match), [[rows.start], [cols.start]])
            for pass_index, prefix in enumerate(prefixes):
                same_prefix = prefix[pairs[0]] == prefix[pairs[1]]
                if pass_index == current_pass:
                    counted_pairs = pairs[:, same_prefix]
                    np.add.at(
                        link_counts,
                        counted_pairs.ravel(),
                        copies[counted_pairs[::-1].ravel()],
                    )
                    roots = union_components(roots, counted_pairs)
                pairs = pairs[:, ~same_prefix]
            listed_pairs += [pairs, pairs[::-1]]

        linked = np.flatnonzero(link_counts)
        edges = np.hstack([[linked, roots[linked]], *listed_pairs])
        is_listed = np.arange(edges.shape[1]) >= len(linked)
        added_links = np.where(is_listed, copies[edges[1]], link_counts[edges[0]])
        return pa.table(
            [*nodes[edges], added_links, is_listed],
            ["node", "other", "links", "listed"],
        )

    def _keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's LSH key for each pass.

        Values are rounded to integers so that the projection signs are identical on all machines.
        """
        rng = np.random.default_rng(self.seed)
        quantized = np.rint(unit_vectors * 2**20)
        keys = np.empty((len(unit_vectors), self.count), np.int64)
        for pass_index in range(self.count):
            directions = np.rint(rng.standard_normal((self.width, KEY_BITS)) * 2**12)
            keys[:, pass_index] = (quantized @ directions > 0) @ 2.0 ** np.arange(
                KEY_BITS
            )
        return keys
