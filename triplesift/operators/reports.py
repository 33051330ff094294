"""Reports on a completed run: rankings, filter mode statistics and consistency checks.

``triples`` and ``entities`` are the run's dictionary tables. A ``scored`` table is one of them
joined to its scores by ``decode_scores``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplesift.functions.numeric import exceeds_mean
from triplesift.functions.terms import SPO, is_literal, literal_text, term_kind
from triplesift.operators.filters import (
    FilterMode,
    high_terms,
    add_term_match_flags,
    mean_score,
)
from triplesift.operators.traversal import find_reachable_nodes
from triplesift.operators.triples import distinct_entities, term_degrees, unpivot
from triplesift.plans.concurrency import run_concurrently
from triplesift.plans.lineage import materialize
from triplesift.plans.ordering import add_running_total, top_k_per_group
from triplesift.plans.skew import HotKeys, join_many, lookup


def build_leaderboard(scored: DataFrame) -> DataFrame:
    """Add ``place`` (rank by score, shared by ties) and ``top_fraction`` (cumulative row fraction).

    Only the distinct scores are sorted. Their ranks are then joined back to the rows.
    """
    score_counts = materialize(scored.groupBy("score").agg(F.count("*").alias("tied")))
    hot_scores = HotKeys.from_counts(score_counts, "score", "tied")
    score_counts, total = add_running_total(
        score_counts, "tied", [F.desc("score")], "higher"
    )
    ranks = score_counts.select(
        "score",
        (F.col("higher") + 1).alias("place"),
        ((F.col("higher") + F.col("tied")) / total).alias("top_fraction"),
    )
    ranked = lookup(scored, ranks, "score", hot=hot_scores)
    return ranked.select(*scored.columns, "place", "top_fraction")


def top_members_per_class(
    triples: DataFrame, scored: DataFrame, type_predicate: str, k: int
) -> DataFrame:
    """Return the top ``k`` direct members of each class by score."""
    members = lookup(_get_class_memberships(triples, type_predicate), scored, "term")
    top_members = top_k_per_group(
        members, "class_term", [F.desc("score"), "entity_id"], k
    )
    return top_members.select("class_term", "place", "term", "score")


def subject_summaries(scored: DataFrame, k: int) -> DataFrame:
    """Return each subject's top ``k`` triples by score, with its total triple count as ``n_facts``."""
    top_triples = top_k_per_group(scored, "s", [F.desc("score"), "triple_id"], k)
    fact_counts = scored.groupBy("s").agg(F.count("*").alias("n_facts"))
    return top_triples.join(fact_counts, "s").select(
        "s", "place", "p", "o", "score", "n_facts"
    )


def predicate_importance(triples: DataFrame, triple_scores: DataFrame) -> DataFrame:
    """Return each predicate's usage counts, total and mean score, and above-mean triple count."""
    return (
        _join_triple_scores(triples, triple_scores)
        .groupBy("p")
        .agg(
            F.count("*").alias("n_triples"),
            F.count_distinct("s").alias("n_subjects"),
            F.count_distinct("o").alias("n_objects"),
            F.count_if("high").alias("n_kept"),
            F.zeroifnull(F.sum("score")).alias("score_sum"),
            F.avg("score").alias("mean_score"),
        )
    )


def class_importance(
    triples: DataFrame, scored: DataFrame, type_predicate: str, subclass_predicate: str
) -> DataFrame:
    """Return each class's direct member count, and its member count and score including subclasses.

    An entity counts once per class, however many paths lead to it. Only entities with multiple
    classes can be double-counted, so all others are pre-aggregated to one row per class before
    the rollup.
    """
    memberships = materialize(_get_class_memberships(triples, type_predicate))
    members = memberships.groupBy("term").agg(F.count("*").alias("n_classes"))
    members = members.join(scored.select("term", "score"), "term", "left")
    is_multi_class = F.col("n_classes") > 1
    group_name = F.when(is_multi_class, F.col("term")).otherwise(F.col("class_term"))
    group_key = F.struct(is_multi_class.alias("alone"), group_name.alias("name"))
    member_groups = materialize(
        lookup(memberships, members, "term")
        .groupBy(group_key.alias("party"), "class_term")
        .agg(F.count("*").alias("size"), F.zeroifnull(F.sum("score")).alias("score"))
    )
    hierarchy = triples.filter(F.col("p") == subclass_predicate).select("s", "o")
    ancestors = find_reachable_nodes(
        hierarchy, member_groups.select("class_term")
    ).toDF("origin", "class_term")
    expanded = join_many(
        member_groups.withColumnRenamed("class_term", "origin"), ancestors, "origin"
    )
    is_direct = F.col("origin") == F.col("class_term")
    expanded = expanded.withColumn(
        "direct", F.when(is_direct, F.col("size")).otherwise(0)
    )
    deduplicated = expanded.groupBy("party", "class_term").agg(
        *(F.max(metric).alias(metric) for metric in ("direct", "size", "score"))
    )
    return deduplicated.groupBy("class_term").agg(
        F.sum("direct").alias("n_direct"),
        F.sum("size").alias("n_members"),
        F.sum("score").alias("score_sum"),
    )


def best_entity_per_label(
    triples: DataFrame, scored: DataFrame, label_predicate: str
) -> DataFrame:
    """Return the top entity per trimmed, lowercased label, with its share of the candidates' score."""
    labels = triples.filter((F.col("p") == label_predicate) & is_literal("o"))
    labels = labels.select(F.lower(F.trim(literal_text("o"))), "s").toDF(
        "label_text", "term"
    )
    labels = labels.distinct().filter(F.col("label_text") != "")
    candidates = lookup(labels, scored.filter(F.col("score") > 0), "term")
    return candidates.groupBy("label_text").agg(
        F.count("*").alias("n_candidates"),
        F.min_by("term", F.struct(-F.col("score"), "entity_id")).alias("term"),
        F.max("score").alias("score"),
        (F.max("score") / F.sum("score")).alias("confidence"),
    )


def score_degree_correlation(triples: DataFrame, scored: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of entity score and degree, per term kind and for ``'all'``."""
    entities = scored.join(term_degrees(triples.select(*SPO)), "term", "left").fillna(
        0, "degree"
    )
    entities = materialize(entities.withColumn("kind", term_kind("term")).drop("term"))
    entities = entities.withColumn("kind", F.explode(F.array("kind", F.lit("all"))))
    score_ranks, degree_ranks = run_concurrently(
        triples.sparkSession,
        lambda: _compute_average_ranks(entities, "score"),
        lambda: _compute_average_ranks(entities, "degree"),
    )
    ranked = lookup(
        lookup(entities, score_ranks, "kind", "score"), degree_ranks, "kind", "degree"
    )
    has_variance = (F.min("score") < F.max("score")) & (
        F.min("degree") < F.max("degree")
    )
    stddev_product = F.stddev_pop("score_rank") * F.stddev_pop("degree_rank")
    spearman = F.when(
        has_variance, F.covar_pop("score_rank", "degree_rank") / stddev_product
    )
    return ranked.groupBy("kind").agg(
        F.count("*").alias("n_entities"), spearman.alias("spearman")
    )


def filter_mode_report(
    triples: DataFrame,
    entities: DataFrame,
    triple_scores: DataFrame,
    entity_scores: DataFrame,
) -> DataFrame:
    """Return one row per filter mode with the triple count, entity count and score it would keep."""
    scored = _join_triple_scores(
        add_term_match_flags(triples, high_terms(entities, entity_scores)),
        triple_scores,
    )
    flagged = scored.select(
        "score",
        *(_filter_mode_condition(mode).alias(mode.name) for mode in FilterMode),
        F.posexplode(F.array(*SPO)).alias("position", "term"),
    )
    # Count each triple on its subject row only, so a single groupBy on term yields all metrics.
    is_subject = F.col("position") == 0
    metrics = {}
    for mode in FilterMode:
        is_kept = F.col(mode.name)
        metrics[mode.name] = {
            "n_kept": F.count_if(is_subject & is_kept),
            "n_dropped": F.count_if(is_subject & ~is_kept),
            "n_entities": F.max(is_kept.cast("long")),
            "kept_score": F.sum(F.when(is_subject & is_kept, F.col("score"))),
        }
    agg_exprs = {
        f"{mode}_{name}": expr
        for mode, exprs in metrics.items()
        for name, expr in exprs.items()
    }
    per_term = flagged.groupBy("term").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    totals = per_term.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in agg_exprs)
    )
    mode_structs = (
        F.struct(
            F.lit(mode).alias("filter_mode"),
            *(F.col(f"{mode}_{name}").alias(name) for name in exprs),
        )
        for mode, exprs in metrics.items()
    )
    return totals.select(F.inline(F.array(*mode_structs)))


def audit_scores(
    triples: DataFrame,
    entities: DataFrame,
    triple_scores: DataFrame,
    entity_scores: DataFrame,
) -> DataFrame:
    """Return ``(problem, item_id)`` for each referential integrity violation among the four tables.

    The filters drop such rows silently.
    """
    unknown_terms = lookup(
        unpivot(triples, keep=["triple_id"]),
        entities.select("term"),
        "term",
        how="anti",
    )
    unused_entities = entities.join(distinct_entities(triples), "term", "anti")
    violations = [
        _find_unmatched_ids(triples, triple_scores, "triple"),
        _find_unmatched_ids(entities, entity_scores, "entity"),
        unknown_terms.select(F.lit("triple_with_unknown_term"), "triple_id").distinct(),
        unused_entities.select(F.lit("unused_entity"), "entity_id"),
    ]
    return reduce(DataFrame.union, violations)


def _get_class_memberships(triples: DataFrame, type_predicate: str) -> DataFrame:
    type_triples = triples.filter(F.col("p") == type_predicate)
    return type_triples.select("s", "o").toDF("term", "class_term").distinct()


def _join_triple_scores(triples: DataFrame, triple_scores: DataFrame) -> DataFrame:
    """Left-join each triple to its ``score`` and add ``high``, true if it is above the mean."""
    is_above_mean = exceeds_mean(F.col("score"), mean_score(triple_scores).scalar())
    scored = triples.join(triple_scores, "triple_id", "left")
    return scored.withColumn("high", F.coalesce(is_above_mean, F.lit(False)))


def _filter_mode_condition(mode: FilterMode) -> Column:
    if mode is FilterMode.TRIPLES:
        return F.col("high")
    return reduce(or_, (F.col(f"{position}_marked") for position in mode.positions))


def _compute_average_ranks(entities: DataFrame, value_col: str) -> DataFrame:
    """Return the average rank of each distinct value within each kind.

    Ranks do not restart for each kind, since a constant offset does not affect the correlation.
    """
    value_counts = entities.groupBy("kind", value_col).agg(F.count("*").alias("tied"))
    value_counts, _ = add_running_total(
        value_counts, "tied", ["kind", value_col], "lower"
    )
    rank = F.col("lower") + (F.col("tied") + 1) / 2
    return value_counts.select("kind", value_col, rank.alias(f"{value_col}_rank"))


def _find_unmatched_ids(
    dictionary: DataFrame, scores: DataFrame, item_type: str
) -> DataFrame:
    join_key = f"{item_type}_id"
    joined = dictionary.select(join_key, F.lit(True).alias("known")).join(
        scores.select(join_key, F.lit(True).alias("scored")), join_key, "outer"
    )
    problem = F.when(F.col("scored").isNull(), f"{item_type}_without_score").when(
        F.col("known").isNull(), f"score_without_{item_type}"
    )
    return joined.select(
        problem.alias("problem"), F.col(join_key).alias("item_id")
    ).dropna()
