"""Resample sources to target weights by entropy balancing, using only DataFrame functions.

Each document gets a sampling rate, its expected number of copies. Among all capped rates that meet
every source's target size, those closest to 1 in relative entropy have the form
``min(cap, exp(tilt * size))``. The tilts solve a convex dual problem with a diagonal Hessian, so
the Newton steps for any number of sources run in parallel in a single DataFrame.

Rates are rounded to integer copy counts by Pareto order sampling: within each source, documents
get one extra copy in a random order that favours high fractional rates, as long as that moves the
source closer to its target. The solution is therefore two numbers per source, and is applied with
a lookup that does not shuffle the text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplesift.llm.frames import restore_columns, stash_columns
from triplesift.plans.lineage import (
    materialize,
    save_with_metrics,
    release_scratch_tables,
)
from triplesift.plans.ordering import add_row_numbers, add_running_total
from triplesift.plans.skew import HotKeys, lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Relative tolerance on expected sizes for Newton convergence. Rounding absorbs the residual.
TOLERANCE = 1e-4
MAX_STEPS = 200

WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get a weight of 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = F.when(F.lit(False), 0.0)
        for name, value in weights.items():
            weight = weight.when(F.col("source").eqNullSafe(name), float(value))
        return sources.withColumn("weight", weight.otherwise(0.0))

    return add_weights


def cycled_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(sources, "turn", [F.asc_nulls_last("source")])
        weight = F.lit(list(map(float, weights)))[
            (F.col("turn") % len(weights)).cast("int")
        ]
        return numbered.withColumn("weight", weight).drop("turn")

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """Mixing configuration for documents with ``doc_id``, ``text`` and ``source`` columns.

    A budget of ``share`` times the total size is allocated to sources by weight. Each target is
    capped at ``max_copies`` times the source's size, and the excess is redistributed. ``weights``
    adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``. ``size`` names a
    token count column and defaults to counting words. With ``tilt_by_size``, long documents absorb
    most of the adjustment; without it, entropy is measured per token and all documents in a source
    get the same rate.

    A null source is treated as its own source. Null or empty texts have size 0 and get no copies.
    The result depends only on ``seed`` and the row values, so duplicate rows all count and are
    rounded identically. A source deviates from its target by at most half the size of its largest
    document, including that document's duplicates.
    """

    weights: WeightFunction
    size: str | None = None
    share: float = 1.0
    max_copies: int = 3
    tilt_by_size: bool = True
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_copies < 1 or self.share < 0:
            raise ValueError("max_copies must be at least 1, and share not negative")

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, rate, copies)`` for each row."""
        doc_sizes = self._sized(docs)
        columns = (
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "rate",
            "copies",
        )
        return self._with_copies(doc_sizes, doc_sizes).select(*columns)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, repeating each row by its copy count from :meth:`plan`."""
        planned = self._with_copies(
            stash_columns(docs, **self._measures()), self._sized(docs)
        )
        exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return restore_columns(planned.withColumn("copy", exploded_copies), docs)

    def _measures(self) -> dict[str, Column]:
        size = (
            F.col(self.size)
            if self.size
            else F.regexp_count("text", F.lit(WORD_PATTERN))
        )
        return {
            # Use a non-null join key so that rows with a null source still match.
            "key": F.coalesce(
                F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
            ),
            "size": F.greatest(size.cast("long"), F.lit(0)),
            "draw": F.xxhash64(F.lit(self.seed), "doc_id", "text"),
        }

    def _sized(self, docs: DataFrame) -> DataFrame:
        measures = (value.alias(name) for name, value in self._measures().items())
        return materialize(docs.select("doc_id", "source", *measures))

    def _with_copies(self, df: DataFrame, doc_sizes: DataFrame) -> DataFrame:
        """Solve the mixture on ``doc_sizes`` and add the rates and copy counts to ``df``."""
        histogram = materialize(doc_sizes.groupBy("key", "source", "size").count())
        sources = self._tilts(histogram.drop("source"), self._targets(histogram))
        counts = histogram.groupBy("key").agg(F.sum("count").alias("rows"))
        hot_keys = HotKeys.from_counts(counts, "key", "rows")
        solution = materialize(
            sources.join(self._cutoffs(doc_sizes, sources, hot_keys), "key", "left")
        )
        with_rates = lookup(df, solution, "key", hot=hot_keys).withColumn(
            "rate", self._rate()
        )
        has_extra_copy = F.coalesce(
            _extra_copy_priority() <= F.col("cutoff"), F.lit(False)
        )
        return with_rates.withColumn(
            "copies", F.floor("rate").cast("int") + has_extra_copy.cast("int")
        )

    def _feature(self) -> Column:
        return F.col("size").cast("double") if self.tilt_by_size else F.lit(1.0)

    def _rate(self) -> Column:
        capped_rate = F.least(
            F.exp(F.col("tilt") * self._feature()), F.lit(float(self.max_copies))
        )
        return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)

    def _targets(self, histogram: DataFrame) -> DataFrame:
        """Compute ``(key, source_size, mean_feature, target)`` by water-filling the budget."""
        bin_total = F.col("size") * F.col("count")
        weight = F.col("weight")
        sources = histogram.groupBy("key", "source").agg(
            F.sum(bin_total).alias("source_size"),
            F.try_divide(F.sum(bin_total * self._feature()), F.sum(bin_total)).alias(
                "mean_feature"
            ),
        )
        sources, metrics = save_with_metrics(
            materialize, self.weights(sources), size=F.sum("source_size")
        )
        cap = F.col("source_size") * float(self.max_copies)
        level, prev_level = 0.0, -1.0
        while level > prev_level:
            is_capped = weight * level >= cap
            capped_size = F.sum(F.when(is_capped, cap))
            uncapped_weight = F.sum(F.when(~is_capped, weight))
            remaining = self.share * (metrics["size"] or 0) - F.coalesce(
                capped_size, F.lit(0.0)
            )
            level, prev_level = (
                sources.agg(F.try_divide(remaining, uncapped_weight)).first()[0] or 0.0,
                level,
            )
        target = F.least(cap, weight * prev_level).alias("target")
        return sources.select("key", "source_size", "mean_feature", target)

    def _tilts(self, histogram: DataFrame, sources: DataFrame) -> DataFrame:
        """Compute ``(key, source_size, target, tilt)`` with a bracketed Newton's method.

        Steps are taken on the logit of the expected size as a fraction of the cap, which is nearly
        linear in the tilt. A step that leaves the bracket falls back to bisection.
        """
        tilt = F.col("tilt")
        target = F.col("target")
        expected = F.col("expected")
        cap = F.col("source_size") * float(self.max_copies)
        log_ratio = F.log(F.try_divide(target, "source_size"))
        boundary_tilt = F.when(target <= 0, -math.inf).when(target >= cap, math.inf)
        state = sources.withColumns(
            {
                "tilt": boundary_tilt.otherwise(
                    F.try_divide(log_ratio, "mean_feature")
                ),
                "low": F.least(log_ratio, F.lit(0.0)),
                "high": F.lit(math.log(self.max_copies)),
            }
        ).drop("mean_feature")

        bin_expected = F.col("size") * F.col("count") * self._rate()
        bin_curvature = F.when(
            self._rate() < self.max_copies, bin_expected * self._feature()
        )
        moments = F.sum(bin_expected).alias("expected"), F.sum(bin_curvature).alias(
            "curvature"
        )
        residual = F.log(
            F.try_divide(expected * (cap - target), target * (cap - expected))
        )
        slope = F.try_divide(F.col("curvature") * cap, expected * (cap - expected))
        newton_tilt = tilt - F.try_divide(residual, slope)
        low = F.when(expected < target, tilt).otherwise(F.col("low"))
        high = F.when(expected > target, tilt).otherwise(F.col("high"))
        converged = F.abs(expected - target) <= TOLERANCE * target
        in_bracket = (newton_tilt > low) & (newton_tilt < high)
        next_tilt = (
            F.when(converged, tilt)
            .when(in_bracket, newton_tilt)
            .otherwise((low + high) / 2)
        )
        updates = {"tilt": next_tilt, "low": low, "high": high, "solved": converged}

        checkpoint = state
        for _ in range(MAX_STEPS):
            sums = lookup(histogram, state, "key").groupBy(state.columns).agg(*moments)
            prev_checkpoint = checkpoint
            num_unsolved = F.count_if(~F.col("solved"))
            checkpoint, metrics = save_with_metrics(
                materialize, sums.withColumns(updates), unsolved=num_unsolved
            )
            release_scratch_tables(prev_checkpoint)
            state = checkpoint.select(state.columns)
            if not metrics["unsolved"]:
                return state.drop("low", "high")
        raise RuntimeError(f"the tilts did not converge in {MAX_STEPS} steps")

    def _cutoffs(
        self, doc_sizes: DataFrame, sources: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        """Return ``(key, cutoff)``: each source's largest priority value to get an extra copy."""
        size = F.col("size")
        with_rates = lookup(doc_sizes, sources, "key", hot=hot_keys).withColumn(
            "rate", self._rate()
        )
        base_size = (F.floor("rate") * size).alias("whole")
        candidates = with_rates.select(
            "key",
            "target",
            "draw",
            "size",
            base_size,
            _extra_copy_priority().alias("priority"),
        )
        candidates = candidates.groupBy("key", "target", "priority", "draw").agg(
            F.sum(size).alias("size"), F.sum("whole").alias("whole")
        )
        candidates, _ = add_running_total(
            candidates, "size", ["key", F.asc_nulls_last("priority"), "draw"], "before"
        )
        candidates = materialize(candidates)
        limit = F.min("before") + F.max("target") - F.sum("whole")
        limits = materialize(candidates.groupBy("key").agg(limit.alias("goal")))
        selected = lookup(candidates, limits, "key", hot=hot_keys)
        selected = selected.filter(F.col("before") + size / 2 <= F.col("goal"))
        return selected.groupBy("key").agg(F.max("priority").alias("cutoff"))


def _extra_copy_priority() -> Column:
    """Return the Pareto sampling priority for an extra copy, or null if the rate is an integer."""
    uniform = F.shiftrightunsigned("draw", 11) / 2.0**53
    fraction = F.col("rate") - F.floor("rate")
    return F.try_divide(uniform * (1 - fraction), fraction * (1 - uniform))
