"""Predict a subject's class from the predicates that it uses.

The model is naive Bayes restricted to positive evidence: a predicate contributes to a class only if
the class is more frequent among its subjects than overall. The model is stored as DataFrames, so
neither the predicates nor the classes have to fit on one machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplesift.plans.lineage import checkpoint, materialize, save_with_metrics
from triplesift.plans.sizing import num_partitions_for_rows
from triplesift.plans.skew import join_many, lookup

# Pseudo-count that smooths each predicate's class distribution towards the prior.
SMOOTHING = 30
# Maximum number of classes per array when a predicate's evidence is batched for the shuffle.
VOTES_PER_BALLOT = 64


def get_class_memberships(triples: DataFrame, type_predicate: str) -> DataFrame:
    """Return the distinct ``(s, class_term)`` pairs asserted in the graph."""
    type_triples = triples.filter(F.col("p") == type_predicate)
    return type_triples.select("s", F.col("o").alias("class_term")).distinct()


def get_predicate_usage(triples: DataFrame, type_predicate: str) -> DataFrame:
    """Return the distinct ``(s, p)`` pairs, with ``p`` set to null for the type predicate."""
    return triples.select(
        "s", F.nullif("p", F.lit(type_predicate)).alias("p")
    ).distinct()


@dataclass(frozen=True)
class ClassModel:
    """Naive Bayes classifier over a subject's predicates.

    ``evidence`` has the columns ``(p, class_term, weight, log_prior)``. ``commonest`` is the most
    frequent class, used as the fallback prediction.
    """

    evidence: DataFrame
    commonest: str | None

    @classmethod
    def fit(cls, usage: DataFrame, memberships: DataFrame) -> ClassModel:
        """Fit the model on the predicate usage of the labelled subjects."""
        class_sizes, metrics = save_with_metrics(
            materialize,
            memberships.groupBy("class_term").agg(F.count("*").alias("size")),
            total=F.sum("size"),
            commonest=F.min_by("class_term", F.struct(-F.col("size"), "class_term")),
        )
        labelled_usage = join_many(usage.dropna(), memberships, "s")
        counts = materialize(labelled_usage.groupBy("p", "class_term").count())
        counts = lookup(
            counts, counts.groupBy("p").agg(F.sum("count").alias("users")), "p"
        )
        class_share = F.col("count") / F.col("users")
        prior = F.col("size") / (metrics["total"] or 1)
        smoothed = (F.col("count") + SMOOTHING * prior) / (F.col("users") + SMOOTHING)
        above_prior = lookup(counts, class_sizes, "class_term").filter(
            class_share > prior
        )
        evidence = above_prior.select(
            "p",
            "class_term",
            F.log(smoothed / prior).alias("weight"),
            F.log(prior).alias("log_prior"),
        )
        return cls(materialize(evidence), metrics["commonest"])

    def predict(self, usage: DataFrame) -> DataFrame:
        """Return ``(s, predicted)`` for every subject in ``usage``.

        Subjects with the same predicate set (profile) get the same prediction, so only one
        representative per profile is scored.
        """
        hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "p")) for seed in (0, 1))
        subjects = materialize(
            usage.groupBy("s").agg(F.struct(*hashes).alias("profile"))
        )
        representatives = materialize(
            subjects.groupBy("profile").agg(F.min("s").alias("s"))
        )
        profiles = materialize(lookup(usage.dropna(), representatives, "s").drop("s"))
        grouped = self._votes(profiles).groupBy("profile", "class_term")
        # Round so that floating-point summation order cannot break ties between classes.
        neg_log_scores = grouped.agg(
            F.round(-F.sum("weight") - F.max("log_prior"), 9).alias("doubt")
        )
        best_class = F.min_by("class_term", F.struct("doubt", "class_term")).alias(
            "predicted"
        )
        predictions = lookup(
            subjects,
            neg_log_scores.groupBy("profile").agg(best_class),
            "profile",
            how="left",
        )
        predicted = F.coalesce("predicted", F.lit(self.commonest))
        return predictions.select("s", predicted.alias("predicted"))

    def _votes(self, profiles: DataFrame) -> DataFrame:
        """Join each ``(profile, p)`` to its evidence rows, partitioned by profile.

        The result is far larger than either input. It is shuffled once, as arrays that repeat and
        therefore compress well, and is exploded only in the task that aggregates it.
        """
        row_number = F.row_number().over(Window.partitionBy("p").orderBy("class_term"))
        with_batch_id = self.evidence.withColumn(
            "ballot", F.ceil(row_number / VOTES_PER_BALLOT)
        )
        evidence_array = F.collect_list(
            F.struct("class_term", "weight", "log_prior")
        ).alias("votes")
        batches = checkpoint(with_batch_id.groupBy("p", "ballot").agg(evidence_array))
        profile_counts = profiles.groupBy("p").agg(F.count("*").alias("voters"))
        key_counts = self.evidence.groupBy("p").count().join(profile_counts, "p")
        (num_rows,) = key_counts.agg(
            F.zeroifnull(F.sum(F.col("voters") * F.col("count")))
        ).first()
        joined = join_many(profiles, batches, "p").select("profile", "votes")
        num_partitions = num_partitions_for_rows(profiles.sparkSession, num_rows)
        return joined.repartition(num_partitions, "profile").select(
            "profile", F.inline("votes")
        )
