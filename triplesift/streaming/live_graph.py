"""Streaming jobs that merge changes into a stored graph and maintain tables derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplesift.jobs.graph_table import GraphTable
from triplesift.operators.changes import degree_shifts
from triplesift.operators.ranking import rank_terms
from triplesift.operators.triples import term_degrees
from triplesift.operators.walk import DEFAULT_SETTINGS, WalkSettings
from triplesift.plans.concurrency import run_concurrently
from triplesift.sources.versioned import BatchTable, UpsertTable
from triplesift.streaming.runner import for_each_batch


class IncrementalDegrees:
    """Maintains entity degrees. Each micro-batch upserts only the terms of the changed triples.

    The graph table detects duplicate and stale changes, so the streaming query itself is
    stateless.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self.graph = GraphTable(spark, f"{root}/graph")
        self.degrees = UpsertTable(
            spark, f"{root}/degrees", "term string, degree long", ["term"]
        )

    def start_with(self, triples: DataFrame) -> None:
        """Write the initial graph and its degrees, unless they are already written."""
        run_concurrently(
            triples.sparkSession,
            lambda: self.graph.start_with(triples),
            lambda: self.degrees.write(0, term_degrees(triples)),
        )

    def start(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query that applies changes to the graph and updates the degrees."""
        return for_each_batch(changes, self._apply, self.root, every)

    def read(self) -> DataFrame:
        """Return ``(term, degree)`` for the terms currently in the graph."""
        return self.degrees.read().filter(F.col("degree") > 0)

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        self.graph.merge(batch_id, changes)
        deltas = degree_shifts(self.graph.triples.read_batch(batch_id))
        joined = deltas.join(
            self.degrees.read(before=batch_id, matching=deltas), "term", "left"
        )
        new_degree = F.zeroifnull("degree") + F.col("shift")
        self.degrees.write(batch_id, joined.withColumn("degree", new_degree))


class StreamingRanking:
    """Recomputes and publishes all entity scores after each micro-batch of changes."""

    def __init__(
        self, spark: SparkSession, root: str, settings: WalkSettings = DEFAULT_SETTINGS
    ) -> None:
        self.root = root
        self.settings = settings
        self.graph = GraphTable(spark, f"{root}/graph")
        self.scores = BatchTable(spark, f"{root}/scores", "term string, score double")

    def start(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query. The graph is initially empty unless ``graph.start_with`` was called."""
        return for_each_batch(changes, self._apply, self.root, every)

    def read(self) -> DataFrame:
        """Return the latest committed ``(term, score)`` table. Reads never mix two versions."""
        return self.scores.read_last_batch()

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        self.graph.merge(batch_id, changes)
        if not self.scores.has(batch_id):
            self.scores.write(batch_id, rank_terms(self.graph.read(), self.settings))
