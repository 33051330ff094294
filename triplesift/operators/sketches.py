"""Single-pass approximate statistics for profiling a graph before processing it."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplesift.functions.terms import SPO
from triplesift.operators.triples import unpivot

# 2^14 registers give a relative standard error of 0.8%.
HLL_PRECISION = 14
# A frequent-items sketch that tracks n items has an error of at most 2.625 / n of the stream length.
_TRACKING_ERROR = 2.625
# Per-task sketches are first merged into this many groups, so that no single task receives them all.
_MERGE_GROUPS = 256


def approx_counts_by_group(
    triples: DataFrame, group_col: str, precision: int = HLL_PRECISION
) -> DataFrame:
    """Return exact ``n_rows`` plus ``est_triples`` and ``est_entities``, per group and overall.

    Only HyperLogLog sketches are shuffled. The overall sketches are the union of the per-group ones.
    """
    position_sketches = (
        F.hll_sketch_agg(F.xxhash64(position), precision) for position in SPO
    )
    per_group = triples.groupBy(group_col).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64(*SPO), precision).alias("triples"),
        reduce(F.hll_union, position_sketches).alias("entities"),
        F.lit(False).alias("whole_graph"),
    )
    overall = per_group.agg(
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.hll_union_agg("triples").alias("triples"),
        F.hll_union_agg("entities").alias("entities"),
        F.lit(True).alias("whole_graph"),
    )
    return per_group.unionByName(overall, allowMissingColumns=True).select(
        "whole_graph",
        group_col,
        "n_rows",
        F.hll_sketch_estimate("triples").alias("est_triples"),
        F.hll_sketch_estimate("entities").alias("est_entities"),
    )


def find_hub_terms(triples: DataFrame, share: float) -> DataFrame:
    """Return ``(term, est_degree)`` for heavy hitters: terms in about ``share`` or more of all positions.

    The estimation error is at most ``share / 4`` of all positions. Every term at or above ``share``
    is reported, and no term below ``share / 2`` is.
    """
    max_items_tracked = math.ceil(_TRACKING_ERROR / (share / 4))
    partial_sketches = (
        unpivot(triples)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("positions"),
        )
    )
    # Group by a constant so that an empty graph, which has no sketches to combine, yields no row.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("positions").alias("positions"),
    )
    frequent_items = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
    )
    estimates = merged.select("positions", frequent_items.alias("term", "est_degree"))
    is_hub = F.col("est_degree") >= F.col("positions") * share * 0.75
    return estimates.filter(is_hub).drop("positions")
