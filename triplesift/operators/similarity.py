"""Find subjects with nearly identical facts using a set similarity join, without comparing all pairs.

A fact is a ``(p, o)`` pair, and similarity is the Jaccard index of two subjects' fact sets.

1. Subjects with identical fact sets are deduplicated to one representative and expanded at the end.
2. Two similar subjects must share a fact among the rarest few of each, so only those facts are used
   as blocking keys. This prefix filter is lossless and usually excludes high-frequency facts.
3. Each candidate pair is verified exactly, using a join rather than collected sets.

No step produces false negatives, at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplesift.functions.numeric import TIE_TOLERANCE
from triplesift.operators.triples import distinct_triples
from triplesift.plans.lineage import materialize
from triplesift.plans.skew import join_many, lookup


def find_similar_subjects(
    triples: DataFrame, threshold: float, min_facts: int = 1
) -> DataFrame:
    """Return ``(left_s, right_s, similarity)`` at or above ``threshold``, with ``left_s < right_s``."""
    if not 0 < threshold < 1:
        raise ValueError(f"threshold must lie between 0 and 1, not {threshold}")
    facts = materialize(
        distinct_triples(triples).withColumn("fact", F.xxhash64("p", "o"))
    )
    members = materialize(_group_identical_subjects(facts, min_facts))
    representatives = members.filter(F.col("s") == F.col("model"))
    representative_facts = lookup(
        facts.select("s", "fact"), representatives.select("s", "size"), "s"
    )
    # Relax the threshold so that rounding errors cannot prune a pair that is exactly on it.
    candidates = materialize(
        _find_candidate_pairs(representative_facts, threshold - TIE_TOLERANCE)
    )
    similar_pairs = _verify(candidates, facts).filter(F.col("similarity") >= threshold)
    self_pairs = representatives.filter(F.col("copies") > 1).select(
        "s", "s", F.lit(1.0)
    )
    return _expand_to_subject_pairs(
        materialize(similar_pairs.union(self_pairs)), members
    )


def _group_identical_subjects(facts: DataFrame, min_facts: int) -> DataFrame:
    """Return ``(s, size, model, copies)``, where ``model`` represents subjects with identical facts."""
    subjects = facts.groupBy("s").agg(
        F.count("*").alias("size"),
        F.bit_xor("fact").alias("digest"),
        F.bit_xor(F.xxhash64(F.lit(1), "o", "p")).alias("second_digest"),
    )
    subjects = subjects.filter(F.col("size") >= min_facts)
    dedup_keys = ("size", "digest", "second_digest")
    representatives = subjects.groupBy(*dedup_keys).agg(
        F.min("s").alias("model"), F.count("*").alias("copies")
    )
    return lookup(subjects, representatives, *dedup_keys).select(
        "s", "size", "model", "copies"
    )


def _find_candidate_pairs(facts: DataFrame, threshold: float) -> DataFrame:
    """Return ``(small, large, sizes)`` for pairs that share a bucket and could reach the threshold."""
    buckets = _buckets(facts, threshold)
    # Minimum overlap between two subjects, as a fraction of the sum of their sizes.
    min_overlap_ratio = threshold / (1 + threshold)
    small_buckets = buckets.filter(
        F.col("rest") >= 2 * min_overlap_ratio * F.col("size")
    )
    pairs = join_many(
        small_buckets.toDF("bucket", "small", "small_size", "small_rest"),
        buckets.toDF("bucket", "large", "large_size", "large_rest"),
        "bucket",
    )
    total_size = F.col("small_size") + F.col("large_size")
    is_ordered = F.struct("small_size", "small") < F.struct("large_size", "large")
    can_reach_threshold = (
        F.least("small_rest", "large_rest") >= min_overlap_ratio * total_size
    )
    candidates = pairs.filter(is_ordered & can_reach_threshold)
    return candidates.select("small", "large", total_size.alias("sizes")).distinct()


def _buckets(facts: DataFrame, threshold: float) -> DataFrame:
    """Return ``(bucket, s, size, rest)`` for each subject's prefix, i.e. its rarest shared facts.

    ``rest`` counts the subject's facts that are at least as frequent as this one. It is an upper
    bound on the overlap with any subject for which this is the rarest fact in common.
    """
    fact_counts = (
        facts.groupBy("fact")
        .agg(F.count("*").alias("subjects"))
        .filter(F.col("subjects") > 1)
    )
    shared_facts = materialize(lookup(facts, materialize(fact_counts), "fact"))
    # The window has one row per distinct frequency, not per fact, so every partition stays small.
    frequency_window = Window.partitionBy("s").orderBy(F.desc("subjects"))
    histogram = shared_facts.groupBy("s", "size", "subjects").count()
    histogram = histogram.withColumn("rest", F.sum("count").over(frequency_window))
    histogram = histogram.filter(F.col("rest") >= threshold * F.col("size")).select(
        "s", "subjects", "rest"
    )
    prefix_facts = lookup(shared_facts, histogram, "s", "subjects")
    return materialize(
        prefix_facts.select(F.col("fact").alias("bucket"), "s", "size", "rest")
    )


def _verify(candidates: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute exact ``(small, large, similarity)`` rows by comparing terms rather than hashes."""
    small_facts, large_facts = (
        facts.select(F.col("s").alias(side), "p", "o") for side in ("small", "large")
    )
    shared_facts = lookup(
        join_many(small_facts, candidates, "small"), large_facts, "large", "p", "o"
    )
    overlap_counts = shared_facts.groupBy("small", "large", "sizes").count()
    similarity = F.col("count") / (F.col("sizes") - F.col("count"))
    return overlap_counts.select("small", "large", similarity.alias("similarity"))


def _expand_to_subject_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of representatives, including self-pairs, into pairs of their member subjects."""
    for side in ("small", "large"):
        pairs = join_many(
            members.select("model", "s").toDF(side, f"{side}_s"), pairs, side
        )
    is_unique_pair = (F.col("small") != F.col("large")) | (
        F.col("small_s") < F.col("large_s")
    )
    return pairs.filter(is_unique_pair).select(
        F.least("small_s", "large_s").alias("left_s"),
        F.greatest("small_s", "large_s").alias("right_s"),
        "similarity",
    )
