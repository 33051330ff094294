"""Compute exact connected components from candidate buckets without materializing all pairs.

The result is the same as verifying every pair in every bucket. It is computed in three steps:

1. Elements unique to one set give a lower bound on its difference from any other set. A set is
   pruned from each bucket where this bound rules out every match, which empties buckets caused
   only by a shared template.
2. Each set is verified against the leaders of its buckets, which connects a group of
   near-duplicates in linear time.
3. If a bucket still has several components, the sets outside the largest one are compared with all
   members, in bounded tiles. A bitmap filter rejects nearly all dissimilar pairs and has no false
   negatives. Each set emits its top few candidates; if any were truncated, the step is repeated
   with a higher limit.
"""

from __future__ import annotations

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplesift.operators.components import find_component_roots
from triplesift.plans.lineage import (
    counted,
    materialize,
    save_with_metrics,
    release_scratch_tables,
)
from triplesift.plans.skew import HotKeys, lookup

# Buckets with more members than this get a second leader.
CROWD = 8
TILE_ROWS = 1024
PARTNERS = 8
BITS_PER_ELEMENT = 4

_ROUNDING = 1e-9


def link_buckets(
    members: DataFrame, bags: DataFrame, threshold: float, hot: HotKeys
) -> DataFrame:
    """Return ``(node, root)`` for nodes that share a bucket with a similar node.

    Nodes are similar if their Jaccard similarity is at least ``threshold``. ``members`` is
    ``(bucket, node, size, count)``, where ``size`` is the node's set size and ``count`` is the
    bucket size. ``hot`` identifies the largest buckets. ``bags`` is ``(node, bag, bitmap)``, with
    each set and its bitmap from :func:`build_bitmaps`.
    """
    # Two sets are similar if their symmetric difference is at most this fraction of their summed sizes.
    leeway = (1 - threshold) / (1 + threshold) + _ROUNDING
    with_leaders = materialize(_add_bucket_leaders(members, bags, leeway, hot))
    checked_pairs = materialize(
        _verify(_build_leader_pairs(with_leaders), bags, leeway)
    )
    members = with_leaders.drop("typical", "smallest")
    max_candidates = PARTNERS
    has_more = True
    while True:
        roots = find_component_roots(
            checked_pairs.filter("similar").select("node", "other")
        )
        roots = roots.toDF("node", "root")
        new_pair_count = 0
        while has_more and not new_pair_count:
            candidates = _generate_candidate_pairs(
                members, roots, bags, leeway, max_candidates, hot
            )
            candidates, metrics = save_with_metrics(
                materialize, candidates, held=F.count_if("held_back")
            )
            has_more = metrics["held"] > 0
            max_candidates = max_candidates * PARTNERS
            truncated_buckets = materialize(
                candidates.filter("held_back").select("bucket").distinct()
            )
            members = lookup(members, truncated_buckets, "bucket", how="semi", hot=hot)
            pairs = candidates.select("node", "other").distinct()
            pairs, new_pair_count = counted(
                materialize, pairs.join(checked_pairs, ["node", "other"], "anti")
            )
        if not new_pair_count:
            release_scratch_tables(with_leaders)
            return roots
        checked_pairs = checked_pairs.union(materialize(_verify(pairs, bags, leeway)))


def build_bitmaps(bags: pa.ListArray) -> pa.Array:
    """Build a parity bitmap for each set.

    Each element flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    bitmaps = []
    for bag in bags:
        num_bits = 1 << max(6, (BITS_PER_ELEMENT * len(bag) - 1).bit_length())
        flip_counts = np.bincount(
            bag.values.to_numpy() & num_bits - 1, minlength=num_bits
        )
        bitmaps.append(np.packbits(flip_counts & 1).tobytes())
    return pa.array(bitmaps, pa.binary())


def _add_bucket_leaders(
    members: DataFrame, bags: DataFrame, leeway: float, hot: HotKeys
) -> DataFrame:
    """Prune members that cannot match and add each bucket's ``typical`` and ``smallest`` leaders.

    Two sets can be similar only if the sum of their ``slack`` values is non-negative.
    """
    element_counts = bags.select("node", F.explode("bag").alias("element")).groupBy(
        "element"
    )
    element_counts = element_counts.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unique_counts = (
        element_counts.filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    members = members.join(unique_counts, "node", "left")
    size = F.col("size")
    num_unique = F.zeroifnull("own")
    is_large_bucket = F.col("count") > CROWD
    # A set's best possible match is itself minus its unique elements. Drop the set if even that
    # would not be similar enough.
    members = members.filter(num_unique <= leeway * (2 * size - num_unique))
    members = members.withColumns(
        {"slack": leeway * size - num_unique, "oddity": num_unique / size}
    )
    members = materialize(members)

    tiebreaker = F.xxhash64("node")
    leaders = members.groupBy("bucket").agg(
        F.min_by("node", F.struct("oddity", tiebreaker)).alias("typical"),
        F.min_by("node", F.when(is_large_bucket, F.struct(size, tiebreaker))).alias(
            "smallest"
        ),
        F.max("slack").alias("most_slack"),
    )
    members = lookup(members, leaders, "bucket", hot=hot)
    members = members.filter(F.col("slack") + F.col("most_slack") >= 0)
    return members.select("bucket", "node", "size", "slack", "typical", "smallest")


def _build_leader_pairs(members: DataFrame) -> DataFrame:
    """Return ``(node, other)``, pairing each node with its most frequent leader of each kind."""
    leaders = (F.nullif(leader_col, "node") for leader_col in ("typical", "smallest"))
    most_frequent = F.array(*(F.mode(leader, deterministic=True) for leader in leaders))
    pairs = members.groupBy("node").agg(F.array_distinct(most_frequent).alias("others"))
    return materialize(
        pairs.select("node", F.explode("others").alias("other")).dropna()
    )


def _verify(pairs: DataFrame, bags: DataFrame, leeway: float) -> DataFrame:
    """Return ``(node, other, similar)``, based on the exact intersection size of each pair."""
    bags = bags.select("node", "bag")
    hot = HotKeys.from_sample(pairs, "other")
    other_bags = bags.toDF("other", "other_bag").join(
        pairs.select("other").distinct(), "other", "semi"
    )
    joined = lookup(pairs.join(bags, "node"), other_bags, "other", hot=hot)
    total_size = F.size("bag").cast("long") + F.size("other_bag")
    is_similar = (
        2 * F.size(F.array_intersect("bag", "other_bag")) >= (1 - leeway) * total_size
    )
    return joined.select("node", "other", is_similar.alias("similar"))


def _generate_candidate_pairs(
    members: DataFrame,
    roots: DataFrame,
    bags: DataFrame,
    leeway: float,
    most: int,
    hot: HotKeys,
) -> DataFrame:
    """Return ``(bucket, node, other, held_back)`` candidates between each bucket's components.

    ``held_back`` is true if the node had more than ``most`` candidates in the tile.
    """
    members = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_sizes = members.groupBy("bucket", "root").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"),
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    members = lookup(
        members, bucket_stats.filter(F.col("outsiders") > 0), "bucket", hot=hot
    )
    members = members.join(bags.select("node", "bitmap"), "node")

    # Hash-partition nodes outside the largest component across the rows of a tile grid, and all
    # members across its columns.
    (row, rows), (column, columns) = _assign_tiles("outsiders"), _assign_tiles(
        "members"
    )
    is_outside = F.col("root") != F.col("main")
    column_tiles = F.transform(
        rows, lambda x: F.struct(x.alias("row"), column.alias("column"))
    )
    row_tiles = F.transform(
        columns, lambda x: F.struct(row.alias("row"), x.alias("column"))
    )
    tiles = F.inline(
        F.when(is_outside, F.array_union(column_tiles, row_tiles)).otherwise(
            column_tiles
        )
    )
    tiled = members.select("*", tiles).select(
        *("bucket", "row", "column", "node", "root", "size", "slack", "bitmap"),
        is_outside.alias("outside"),
        (is_outside & (F.col("row") == row)).alias("asks"),
        (F.col("column") == column).alias("answers"),
    )
    compare = partial(_compare_tile, leeway=leeway, most=most)
    schema = "bucket long, node long, other long, held_back boolean"
    return tiled.groupBy("bucket", "row", "column").applyInArrow(
        lambda t: compare(t), schema
    )


def _assign_tiles(count_col: str) -> tuple[Column, Column]:
    """Return a node's hash partition and all partition indices along one axis of the tile grid.

    The ``count_col`` rows are split into partitions of at most ``TILE_ROWS`` rows on average.
    """
    num_partitions = F.ceil(F.col(count_col) / TILE_ROWS)
    return F.pmod(F.xxhash64("node"), num_partitions), F.sequence(
        F.lit(0).cast("long"), num_partitions - 1
    )


def _compare_tile(tile: pa.Table, leeway: float, most: int) -> pa.Table:
    """Return each probe node's nearest candidates in other components that pass the bitmap filter."""
    names = ("node", "root", "size", "slack", "outside", "asks", "answers")
    nodes, roots, sizes, slack, is_outside, is_probe, is_target = (
        tile[name].to_numpy() for name in names
    )
    packed = [np.frombuffer(bitmap, np.uint64) for bitmap in tile["bitmap"].to_pylist()]
    widths = np.array(list(map(len, packed)))
    fold_to_width = cache(partial(_fold_bitmaps, packed))

    pairs = []
    for probe in np.flatnonzero(is_probe):
        max_distances = leeway * (sizes + sizes[probe])
        within_bounds = (np.abs(sizes - sizes[probe]) <= max_distances) & (
            slack + slack[probe] >= 0
        )
        # If both nodes are outside the largest component, compare them in one direction only.
        is_eligible = (
            is_target & (roots != roots[probe]) & (~is_outside | (nodes < nodes[probe]))
        )
        if not len(candidates := np.flatnonzero(within_bounds & is_eligible)):
            continue
        common_widths = np.minimum(widths[candidates], widths[probe])
        distances = np.empty(len(candidates))
        for width in set(common_widths.tolist()):
            row_indices, matrix = fold_to_width(width)
            diff_bits = (
                matrix[row_indices[candidates[common_widths == width]]]
                ^ matrix[row_indices[probe]]
            )
            distances[common_widths == width] = np.bitwise_count(diff_bits).sum(axis=1)
        distances /= max_distances[candidates]
        nearest = candidates[np.argsort(distances)[: np.sum(distances <= 1)]]
        pairs += [
            (nodes[probe], other, len(nearest) > most)
            for other in nodes[nearest[:most]]
        ]

    node, other, is_truncated = np.array(pairs, np.int64).reshape(-1, 3).T
    columns = [
        np.full(len(pairs), tile["bucket"][0].as_py()),
        node,
        other,
        is_truncated > 0,
    ]
    return pa.table(columns, ["bucket", "node", "other", "held_back"])


def _fold_bitmaps(
    packed: list[np.ndarray], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """XOR-fold the bitmaps of at least ``width`` words down to that width.

    Return each bitmap's row index and the matrix of folded bitmaps.
    """
    is_wide_enough = [len(bitmap) >= width for bitmap in packed]
    reshaped = (bitmap.reshape(-1, width) for bitmap in packed if len(bitmap) >= width)
    return np.cumsum(is_wide_enough) - 1, np.array(
        [np.bitwise_xor.reduce(rows) for rows in reshaped]
    )
