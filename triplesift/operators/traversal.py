"""Reachability in directed graphs. ``links`` is any two-column edge list: source and target."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplesift.plans.lineage import (
    counted,
    materialize,
    save_with_metrics,
    release_scratch_tables,
)
from triplesift.plans.skew import join_many, lookup, lookup_distinct


def find_neighbourhoods(
    links: DataFrame, starts: DataFrame, max_hops: int
) -> DataFrame:
    """Run a breadth-first search per topic from start nodes given as ``(topic, term)`` rows.

    Returns one ``(topic, term, hops)`` row per term within ``max_hops`` of any of the topic's
    start nodes. Start nodes that do not appear in any link are excluded.
    """
    links = links.toDF("term", "target")
    endpoints = links.select(F.explode(F.array("term", "target")).alias("term"))
    matched_starts = lookup_distinct(
        endpoints, starts.select("topic", "term").distinct(), "term"
    )
    frontier = materialize(matched_starts.select("topic", "term").distinct())
    levels = [frontier]
    for _ in range(max_hops):
        out_links = lookup_distinct(links, frontier, "term")
        reached = out_links.select("topic", F.col("target").alias("term"))
        visited = reduce(DataFrame.union, levels)
        frontier, size = counted(
            materialize, reached.distinct().join(visited, visited.columns, "anti")
        )
        if size == 0:
            break
        levels.append(frontier)
    with_hops = (
        level.withColumn("hops", F.lit(hops)) for hops, level in enumerate(levels)
    )
    return reduce(DataFrame.union, with_hops)


def shortest_hops(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Return ``(node, hops)`` for every node reachable from the single-column ``starts`` table.

    Each iteration relaxes all links once. It also applies pointer jumping: a link bypasses its
    source if that has in-degree 1, which preserves distances and never adds a link. This halves
    chains, such as RDF lists, so they take a logarithmic rather than linear number of iterations.
    """
    source = F.col("source")
    target = F.col("target")
    length = F.col("length")
    # A row with a null source holds the best known distance from the start nodes to its target.
    is_distance = source.isNull()
    paths = (
        links.toDF("source", "target")
        .filter(source != target)
        .withColumn("length", F.lit(1))
    )
    distances = starts.toDF("target").distinct().withColumn("length", F.lit(0))
    paths = paths.unionByName(distances, allowMissingColumns=True)
    metrics = {
        "reached": F.count_if(is_distance),
        "hops": F.sum(F.when(is_distance, length)),
    }

    paths, prev_stats = save_with_metrics(materialize, paths, **metrics)
    while True:
        prev_paths, (paths, stats) = paths, save_with_metrics(
            materialize, _relax_and_skip(paths), **metrics
        )
        release_scratch_tables(prev_paths)
        if stats == prev_stats:
            return (
                paths.filter(is_distance)
                .select("target", "length")
                .toDF("node", "hops")
            )
        prev_stats = stats


def find_reachable_nodes(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``(origin, node)`` for every node reachable from each of the single-column origins.

    Every origin reaches itself. Origins are propagated along the links, with pointer jumping as in
    :func:`shortest_hops`, so the full transitive closure is never computed.
    """
    source = F.col("source")
    in_degree = F.col("ways_in")
    links = materialize(
        links.toDF("source", "target").filter(source != F.col("target")).distinct()
    )
    origins = origins.toDF("origin").distinct().withColumn("node", F.col("origin"))
    reached, size = counted(materialize, origins)
    while True:
        propagated = join_many(reached.toDF("origin", "source"), links, "source").drop(
            "source"
        )
        in_degrees = links.groupBy("target").agg(F.count("*"), F.max(source))
        joined = lookup(links, in_degrees.toDF("source", "ways_in", "parent"), "source")
        new_source = (
            F.when(in_degree == 1, F.col("parent")).otherwise(source).alias("source")
        )
        next_links = (
            joined.select(new_source, "target")
            .filter(source != F.col("target"))
            .distinct()
        )
        prev_tables, prev_size = (reached, links), size
        reached, size = counted(materialize, reached.union(propagated).distinct())
        if size == prev_size:
            release_scratch_tables(*prev_tables)
            return reached
        links = materialize(next_links)
        release_scratch_tables(*prev_tables)


def _relax_and_skip(paths: DataFrame) -> DataFrame:
    source = F.col("source")
    length = F.col("length")
    in_degree = F.zeroifnull("ways_in")
    nodes = paths.groupBy("target").agg(
        F.min(F.when(source.isNull(), length)).alias("distance"),
        F.count(source).alias("ways_in"),
        F.max(source).alias("parent"),
        F.max(F.when(source.isNotNull(), length)).alias("parent_length"),
    )
    nodes = nodes.withColumnRenamed("target", "source")
    links = lookup(paths.filter(source.isNotNull()), nodes, "source", how="left")
    relaxed = (F.lit(None), F.col("distance") + length)
    # A source with in-degree 0 has its final distance, so its links are dropped once relaxed.
    shortcut = (
        F.when(in_degree == 1, F.col("parent")).otherwise(source),
        F.when(in_degree == 1, F.col("parent_length") + length).when(
            in_degree > 1, length
        ),
    )
    stacked = F.stack(F.lit(2), *relaxed, *shortcut).alias("source", "length")
    candidates = links.select("target", stacked)
    candidates = candidates.filter(
        length.isNotNull() & ~source.eqNullSafe(F.col("target"))
    )
    merged = paths.filter(source.isNull()).unionByName(candidates)
    return merged.groupBy("source", "target").agg(F.min("length").alias("length"))
