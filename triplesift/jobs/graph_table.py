"""A persisted graph that is updated incrementally from batches of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplesift.functions.terms import SPO
from triplesift.operators.changes import invalid_changes, last_changes, supersede
from triplesift.operators.triples import count_triples
from triplesift.plans.concurrency import run_concurrently
from triplesift.sources.tables import SCHEMAS
from triplesift.sources.versioned import BatchTable, UpsertTable

EDITED_TRIPLES_SCHEMA = (
    "s string, p string, o string, copies long, previous_copies long, "
    "last_changed_at timestamp, last_change_id long"
)


class GraphTable:
    """Stores triple counts under ``<root>/triples`` and invalid changes under ``<root>/rejected``.

    Batch 0 is the initial graph. Each later batch writes only the triples that it changes.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.triples = UpsertTable(spark, f"{root}/triples", EDITED_TRIPLES_SCHEMA, SPO)
        self.rejected = BatchTable(spark, f"{root}/rejected", SCHEMAS["triple_changes"])

    def start_with(self, triples_df: DataFrame) -> None:
        """Write the initial graph as batch 0, unless that batch already exists."""
        self.triples.write(0, count_triples(triples_df))

    def merge(self, batch_id: int, changes_df: DataFrame) -> None:
        """Apply a batch of changes. Batch ids start at 1, and replaying a batch is a no-op."""
        existing_df = self.triples.read(before=batch_id, matching=changes_df)
        run_concurrently(
            self.spark,
            lambda: self.triples.write(
                batch_id, supersede(existing_df, last_changes(changes_df))
            ),
            lambda: self.rejected.write(batch_id, invalid_changes(changes_df)),
        )

    def merge_log(self, changes_df: DataFrame, batch_ids: range) -> None:
        """Split a change log into equal ``logged_at`` windows, one per batch, and merge in order.

        The windows are deterministic for a given log, so repeating an interrupted call resumes it.
        """
        logged_micros = F.unix_micros("logged_at")
        min_micros, max_micros = changes_df.agg(
            F.zeroifnull(F.min(logged_micros)), F.zeroifnull(F.max(logged_micros))
        ).first()
        window_micros = (max_micros - min_micros) // len(batch_ids) + 1
        for index, batch_id in enumerate(batch_ids):
            start, end = (
                F.timestamp_micros(F.lit(min_micros + n * window_micros))
                for n in (index, index + 1)
            )
            in_window = (F.col("logged_at") >= start) & (F.col("logged_at") < end)
            self.merge(batch_id, changes_df.filter(in_window))

    def read(self) -> DataFrame:
        """Return ``(s, p, o, copies, last_change_id)`` for the triples currently in the graph."""
        active_df = self.triples.read().filter(F.col("copies") > 0)
        return active_df.select(*SPO, "copies", "last_change_id")
