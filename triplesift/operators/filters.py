"""Filter a scored graph down to its most relevant triples and entities.

Triples have the schema ``(triple_id, s, p, o)`` and entities ``(entity_id, term)``. Scores are stored
in separate tables. A *scored triple* is a triple joined to its score by ``decode_scores``.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplesift.functions.numeric import TIE_TOLERANCE, exceeds_mean, hash_uniform
from triplesift.functions.terms import SPO, is_blank_node
from triplesift.operators.dictionaries import decode_scores
from triplesift.operators.traversal import shortest_hops
from triplesift.operators.triples import term_roles
from triplesift.plans.lineage import checkpoint, materialize
from triplesift.plans.ordering import add_running_total
from triplesift.plans.sizing import fits_broadcast, with_accurate_size_stats
from triplesift.plans.skew import HotKeys, lookup, lookup_distinct, lookup_columns


class FilterMode(Enum):
    """Selects what must score above the mean: the triple, or a term in any of the given positions."""

    TRIPLES = ()
    NODES = ("p", "s", "o")
    PREDICATES = ("p",)
    NON_PREDICATES = ("s", "o")

    @classmethod
    def parse(cls, mode: FilterMode | str) -> FilterMode:
        """Return the mode with the given case-sensitive name."""
        if isinstance(mode, cls):
            return mode
        if mode not in cls.__members__:
            raise ValueError(
                f"unknown filter mode {mode!r}; use {', '.join(cls.__members__)}"
            )
        return cls[mode]

    @property
    def positions(self) -> tuple[str, ...]:
        """The triple positions whose terms this mode checks."""
        return self.value


def mean_score(scores: DataFrame) -> DataFrame:
    """Return a single-row DataFrame containing ``mean_score``."""
    return scores.agg(F.avg("score").alias("mean_score"))


def filter_above_mean(scores: DataFrame) -> DataFrame:
    """Return the rows whose ``score`` exceeds the overall mean, with a ``mean_score`` column added."""
    with_mean = scores.withColumn("mean_score", mean_score(scores).scalar())
    return with_mean.filter(exceeds_mean(F.col("score"), F.col("mean_score")))


def high_triples(triples: DataFrame, triple_scores: DataFrame) -> DataFrame:
    """Return the triples that score above the mean. The mean includes scores of unmatched ids."""
    above_mean = filter_above_mean(triple_scores)
    if not fits_broadcast(triple_scores):
        # Pack the dense ids into a bitmap so that far more fit in a broadcast, avoiding a shuffle.
        word = F.shiftright("triple_id", 6)
        bit = F.expr("shiftleft(1L, int(triple_id & 63))")
        bitmap = materialize(
            above_mean.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
        )
        if fits_broadcast(bitmap):
            is_set = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
            return triples.join(F.broadcast(bitmap), is_set, "semi")
    return triples.join(above_mean, "triple_id", "semi")


def filter_entities_above_mean(
    entities: DataFrame, entity_scores: DataFrame
) -> DataFrame:
    """Return the entities that score above the global entity mean, regardless of position."""
    return decode_scores(filter_above_mean(entity_scores), entities)


def high_terms(entities: DataFrame, entity_scores: DataFrame) -> DataFrame:
    """Return the distinct terms of :func:`filter_entities_above_mean`, cheap to join repeatedly."""
    above_mean = entities.join(filter_above_mean(entity_scores), "entity_id", "semi")
    return with_accurate_size_stats(above_mean.select("term").distinct())


def filter_triples_by_terms(
    triples: DataFrame, terms: DataFrame, positions: Sequence[str]
) -> DataFrame:
    """Return each row that has one of ``terms`` in any of ``positions``, without duplicating it.

    ``terms`` must be distinct. Uses a single pass with one join per position. Predicates have low
    cardinality, so they can be broadcast even when the full term table cannot, and rows that match
    on the predicate skip the remaining joins.
    """
    occurrences = triples.select(F.explode(F.array(*positions)).alias("term"))
    hubs = HotKeys.from_sample(occurrences, "term")
    flagged = triples
    can_broadcast = fits_broadcast(terms)
    early_matches = []
    for position in sorted(positions, key=lambda name: name != "p"):
        term_flags = terms.select(
            F.col("term").alias(position), F.lit(True).alias(f"_{position}")
        )
        if can_broadcast:
            flagged = flagged.join(F.broadcast(term_flags), position, "left")
            continue
        if position == "p":
            term_flags = materialize(
                term_flags.join(triples.select("p").distinct(), "p", "semi")
            )
            must_shuffle = len(positions) > 1 or not fits_broadcast(term_flags)
            if (
                must_shuffle
                and (predicates := _broadcast_predicates(term_flags, hubs)) is not None
            ):
                early_matches.append(
                    triples.join(predicates, "p", "semi").select(triples.columns)
                )
                flagged = triples.join(predicates, "p", "anti")
        flagged = lookup(flagged, term_flags, position, how="left", hot=hubs)
    has_match = F.coalesce(*(f"_{position}" for position in positions))
    return reduce(
        DataFrame.union,
        early_matches,
        flagged.filter(has_match).select(triples.columns),
    )


def add_term_match_flags(triples: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``s_marked``, ``p_marked`` and ``o_marked``, each true if that term is in ``terms``."""
    flagged = lookup_columns(
        triples, terms.select("term", F.lit(True).alias("marked")), SPO, "left"
    )
    return flagged.fillna(False, [f"{position}_marked" for position in SPO])


def match_triples_to_topics(triples: DataFrame, topic_terms: DataFrame) -> DataFrame:
    """Return, per ``topic``, the distinct triples containing one of its terms and the matched role."""
    matches = lookup_distinct(
        term_roles(triples, keep=SPO), topic_terms.distinct(), "term"
    )
    return matches.groupBy("topic", *SPO).agg(
        F.bool_or("is_p").alias("by_predicate"),
        F.bool_or(F.col("is_s") | F.col("is_o")).alias("by_non_predicate"),
    )


def filter_top_score_mass(scored: DataFrame, share: float) -> DataFrame:
    """Return the top-scoring triples that together account for ``share`` of the total positive score.

    ``mass_before`` is the cumulative share of strictly higher scores, so ties are never split.
    """
    positive = checkpoint(scored.filter(F.col("score") > 0))
    score_mass = positive.groupBy("score").agg(F.sum("score").alias("mass"))
    score_mass, total = add_running_total(
        score_mass, "mass", [F.desc("score")], "higher"
    )
    score_mass = score_mass.select(
        "score", (F.col("higher") / total).alias("mass_before")
    )
    return lookup(
        positive,
        score_mass.filter(F.col("mass_before") < share - TIE_TOLERANCE),
        "score",
    )


def filter_top_fraction_approx(
    scored: DataFrame, fraction: float, rank_error: float = 1e-4
) -> DataFrame:
    """Return the scored triples at or above an approximate percentile, added as ``threshold``."""
    percentile = F.percentile_approx("score", 1 - fraction, round(1 / rank_error))
    threshold = scored.agg(percentile).first()[0]
    # Embed the estimate as a literal so that every evaluation of the result returns the same rows.
    with_threshold = scored.withColumn("threshold", F.lit(threshold).cast("double"))
    return with_threshold.filter(F.col("score") >= F.col("threshold"))


def sample_by_score(scored: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample triples with a positive score, using ``probability = min(1, fraction * score / mean)``.

    Sampling is based on a hash of the triple id, so it is deterministic.
    """
    positive = scored.filter(F.col("score") > 0)
    relative_score = F.col("score") / mean_score(positive).scalar()
    weighted = positive.withColumn(
        "probability", F.least(F.lit(1.0), relative_score * fraction)
    )
    return weighted.filter(hash_uniform("triple_id", seed=seed) < F.col("probability"))


def expand_blank_nodes(triples: DataFrame, selected: DataFrame) -> DataFrame:
    """Return ``selected`` plus the triples that describe its blank-node objects, recursively.

    ``hops`` is 0 for a selected triple, and otherwise the minimum number of expansions to reach it.
    """
    selected = checkpoint(selected.select("triple_id", *SPO))
    blank_node_triples = triples.filter(is_blank_node("s"))
    reachable = shortest_hops(
        links=blank_node_triples.filter(is_blank_node("o")).select("s", "o"),
        starts=selected.filter(is_blank_node("o")).select("o"),
    )
    subject_hops = reachable.select(
        F.col("node").alias("s"), (F.col("hops") + 1).alias("hops")
    )
    added = lookup(
        blank_node_triples.join(selected, "triple_id", "anti"), subject_hops, "s"
    )
    return selected.select(*SPO, F.lit(0).alias("hops")).union(
        added.select(*SPO, "hops")
    )


def _broadcast_predicates(predicates: DataFrame, hubs: HotKeys) -> DataFrame | None:
    """Broadcast all predicates, falling back to only the hot keys. Return None if neither is possible."""
    if fits_broadcast(predicates):
        return F.broadcast(predicates)
    if (is_hot_key := hubs.heavier_than(0, "p")) is None:
        return None
    hot_predicates = materialize(predicates.filter(is_hot_key))
    return F.broadcast(hot_predicates) if fits_broadcast(hot_predicates) else None
