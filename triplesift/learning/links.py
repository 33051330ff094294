"""Link prediction: suggest links that are probably missing from a graph.

A subject's candidates come from two kinds of route, and each is scored by its best route:

* two-hop paths through an entity that the subject links to. The score is the rate at which such
  paths are closed by a direct link, estimated over the whole graph for each out-degree bucket
  (size class) of the intermediate entity;
* popularity. The score is the fraction of all subjects that link to the candidate.

Within a route, candidates are ranked by popularity. A subject with ``d`` links can exclude at most
``d + 1`` of them, so reading the first ``k + d + 1`` of each route gives the exact top ``k``. This
avoids fully expanding a hub for every subject that links to it.
"""

from __future__ import annotations

from itertools import chain, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplesift.operators.term_index import TermIndex
from triplesift.plans.lineage import checkpoint, materialize, save_with_metrics
from triplesift.plans.ordering import add_row_numbers, top_k_per_group
from triplesift.plans.skew import HotKeys, join_many, lookup, lookup_columns

# Long candidate ranges are split into chunks of this size, so that no single row grows large.
_PIECE = 10_000
# Number of top candidates stored inline with each route as an array, enough for most reads.
_HEAD = 64


def suggest_links(links: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most likely new objects for each subject, as ``(s, place, o)``.

    ``links`` must already be deduplicated.
    """
    links = checkpoint(links.select("s", "o"))
    index = TermIndex.of(links, ["s", "o"])
    edges = index.encode(links, ["s", "o"]).select("s_id", "o_id").toDF("s", "o")
    nodes, metrics = save_with_metrics(
        materialize, compute_degrees(edges), subjects=F.count_if(F.col("out") > 0)
    )

    routes = _get_route_candidates(edges, nodes, k).filter(F.col("s") != F.col("o"))
    rates = compute_closure_rates(edges, nodes)
    rate_array = F.lit(
        [rates.get(size_class, 0.0) for size_class in range(max(rates, default=0) + 1)]
    )
    score = F.coalesce(
        F.get(rate_array, "size_class"), F.col("popularity") / metrics["subjects"]
    )

    # Two hubs can be connected by very many paths, so these are combined before the shuffle.
    # Existing edges are unioned in with a null score, which excludes their pairs.
    scored = routes.select("s", "o", "popularity", score.alias("chance"))
    pairs = scored.unionByName(edges, allowMissingColumns=True).groupBy("s", "o")
    candidates = pairs.agg(
        F.max("popularity").alias("popularity"),
        F.max("chance").alias("chance"),
        F.every(F.col("chance").isNotNull()).alias("is_new"),
    )
    order = [F.desc("chance"), F.desc("popularity"), "o"]
    top_k = top_k_per_group(candidates.filter("is_new"), "s", order, k)
    top_k = top_k.select("s", "place", "o").toDF("s_id", "place", "o_id")
    return index.decode_columns(top_k, s_id="s", o_id="o").select("s", "place", "o")


def compute_closure_rates(edges: DataFrame, nodes: DataFrame) -> dict[int, float]:
    """Return the fraction of two-hop paths closed by a direct link, by middle node size class.

    Paths are counted from degrees rather than enumerated. Closed paths are found by enumerating
    triangles with edges oriented from lower to higher degree, which keeps hubs out of the middle
    of the enumerated wedges.
    """
    degree = (F.col("out") + F.col("popularity")).alias("degree")
    sort_key = F.struct(degree, "id", _size_class("out"))
    node_keys = materialize(nodes.select("id", sort_key.alias("at")))
    keyed_edges = lookup_columns(
        edges.filter(F.col("s") != F.col("o")), node_keys, ["s", "o"]
    )
    is_ascending = F.col("s_at") < F.col("o_at")
    oriented = keyed_edges.groupBy(F.least("s_at", "o_at"), F.greatest("s_at", "o_at"))
    oriented = materialize(
        oriented.agg(F.count_if(is_ascending), F.count_if(~is_ascending)).toDF(
            "a", "b", "ab", "ba"
        )
    )

    wedges = join_many(oriented, oriented.toDF("b", "c", "bc", "cb"), "b")
    triangles = wedges.join(oriented.toDF("a", "c", "ac", "ca"), ["a", "c"])
    closure_exprs = (
        (F.col(f"{via}.size_class"), F.col(s + via) * F.col(via + o) * F.col(s + o))
        for s, via, o in permutations("abc")
    )
    closed = triangles.select(
        F.stack(F.lit(6), *chain(*closure_exprs)).alias("size_class", "closed")
    )
    paths = nodes.select(
        _size_class("out"), (F.col("popularity") * F.col("out")).alias("paths")
    )
    # A reciprocal link creates a round trip through each endpoint; subtract those paths.
    reciprocal = oriented.filter(F.col("ab") * F.col("ba") > 0)
    round_trips = reciprocal.select(
        F.explode(F.array("a.size_class", "b.size_class")), F.lit(-1)
    )
    counts = paths.union(round_trips).unionByName(closed, allowMissingColumns=True)
    rate = F.try_divide(F.zeroifnull(F.sum("closed")), F.sum("paths")).alias("rate")
    # There is one rate per power of two, so at most 64 rows are collected to the driver.
    return dict(counts.groupBy("size_class").agg(rate).dropna().collect())


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each node's out-degree and in-degree as ``(id, out, popularity)``."""
    endpoints = edges.select(F.posexplode(F.array("s", "o")).alias("end", "id"))
    return endpoints.groupBy("id").agg(
        F.count_if(F.col("end") == 0).alias("out"),
        F.count_if(F.col("end") == 1).alias("popularity"),
    )


def _get_route_candidates(edges: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """Return ``(s, o, popularity, size_class)`` for the top candidates of each route.

    ``size_class`` is null for the popularity route.
    """
    objects = nodes.filter(F.col("popularity") > 0).select(
        F.col("id").alias("o"), "popularity"
    )
    # Number all candidates globally, so that each route occupies a contiguous range of slots.
    ranked = lookup(edges.toDF("via", "o"), objects, "o")
    ranked = ranked.unionByName(objects, allowMissingColumns=True)
    ranked = materialize(
        add_row_numbers(ranked, "slot", ["via", F.desc("popularity"), "o"])
    )
    slot_ranges = ranked.groupBy("via").agg(
        F.min("slot").alias("first"), F.count("*").alias("size")
    )
    top_by_route = top_k_per_group(ranked, "via", ["slot"], _HEAD).groupBy("via")
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("slot", "o", "popularity"))
    )
    heads = top_by_route.agg(
        sorted_candidates["o"].alias("o"),
        sorted_candidates["popularity"].alias("popularity"),
    )

    subjects = nodes.filter(F.col("out") > 0).select(F.col("id").alias("s"), "out")
    first_hops = lookup(edges.toDF("s", "via"), subjects, "s")
    hubs = HotKeys.from_counts(nodes, "id", "popularity")
    path_routes = lookup(first_hops, slot_ranges.join(heads, "via"), "via", hot=hubs)
    path_routes = path_routes.select(
        "s", "out", "first", "size", _size_class("size"), "o", "popularity"
    )
    # Nulls sort first, so the popularity route's range starts at slot 0.
    num_objects = objects.agg(F.count("*")).scalar()
    most_popular = (
        ranked.filter(F.col("via").isNull() & (F.col("slot") < _HEAD))
        .agg(sorted_candidates)
        .scalar()
    )
    popularity_head = most_popular["o"], most_popular["popularity"]
    routes = path_routes.union(
        subjects.select(
            "s", "out", F.lit(0), num_objects, F.lit(None), *popularity_head
        )
    )

    read_length = F.least("size", F.col("out") + k + 1)
    head_slice = F.slice(
        F.arrays_zip("o", "popularity"),
        1,
        F.least(read_length, F.lit(_HEAD)).cast("int"),
    )
    head_candidates = routes.select("s", "size_class", F.inline(head_slice))

    last_slot = F.col("first") + read_length - 1
    chunk_starts = F.sequence(F.col("first") + _HEAD, last_slot, F.lit(_PIECE))
    long_routes = routes.filter(
        (F.col("size") > _HEAD) & (F.col("out") + k + 1 > _HEAD)
    )
    chunks = materialize(
        long_routes.drop("o", "popularity").withColumn("start", F.explode(chunk_starts))
    )
    slot = F.explode(
        F.sequence("start", F.least(F.col("start") + _PIECE - 1, last_slot))
    )
    tail_slots = chunks.repartition("s", "start").select(
        "s", "size_class", slot.alias("slot")
    )
    return head_candidates.unionByName(
        lookup(tail_slots, ranked.drop("via"), "slot").drop("slot")
    )


def _size_class(size: str) -> Column:
    return F.floor(F.log2(size)).cast("int").alias("size_class")
