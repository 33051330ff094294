"""Persisted dictionaries and transition matrices, updated incrementally as the graph changes.

An update writes only the changed triples, their entities and their matrix cells. ``F`` is stored
without degree normalization, so changing one of a hub's triples does not rewrite the hub's other
cells. Triple and entity ids are stable, even after deletion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplesift.functions.terms import SPO
from triplesift.jobs.graph_table import EDITED_TRIPLES_SCHEMA
from triplesift.operators import transitions
from triplesift.operators.changes import degree_shifts, last_changes, supersede
from triplesift.operators.dictionaries import (
    entity_dictionary,
    assign_missing_ids,
    triple_dictionary,
)
from triplesift.plans.concurrency import run_concurrently
from triplesift.plans.sizing import save_compactly
from triplesift.plans.skew import HotKeys, lookup
from triplesift.sources.matrix_text import MATRIX_SCHEMA
from triplesift.sources.run_folder import Stage
from triplesift.sources.versioned import UpsertTable

_TABLE_SPECS = {
    Stage.TRIPLES: (f"triple_id long, {EDITED_TRIPLES_SCHEMA}", SPO, {"grouped": True}),
    Stage.ENTITIES: (Stage.ENTITIES.schema, ["term"], {"grouped": True}),
    Stage.W: (MATRIX_SCHEMA, ["i", "j"], {"bucketed": False}),
    Stage.F: (MATRIX_SCHEMA, ["i", "j"], {"bucketed": False}),
}


class TransitionTables:
    """The four output tables of the generate job, maintained incrementally in batches.

    The triples batch is written first and the other three tables are derived from it, so the next
    update can complete an interrupted one. A null value is a tombstone for a deleted cell.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._triples, self._entities, self._w, self._f = (
            UpsertTable(spark, f"{root}/{stage.folder}", schema, keys, **layout_options)
            for stage, (schema, keys, layout_options) in _TABLE_SPECS.items()
        )

    def start_with(self, triples_df: DataFrame) -> None:
        """Write the initial graph as batch 0, skipping tables that already have it."""
        if not self._triples.has(0):
            self._triples.write(0, triple_dictionary(triples_df, sort=False))
        distinct_triples_df = self._triples.read_batch(0)
        if not self._entities.has(0):
            self._entities.write(0, entity_dictionary(distinct_triples_df, sort=False))
        if self._finished_batches() == 0:
            self._write_matrices(0, distinct_triples_df)

    def merge(self, changes_df: DataFrame) -> None:
        """Apply changes, ignoring any that are stale or already applied."""
        if self._finished_batches() == 0:
            raise FileNotFoundError(
                "store a starting graph before merging edits into it"
            )
        batch_id = self._triples.next_batch()
        if self._finished_batches() < batch_id:
            self._follow_triples(batch_id - 1)
        changed_df = supersede(
            self._triples.read(matching=changes_df), last_changes(changes_df)
        )
        with_ids_df = assign_missing_ids(
            changed_df, "triple_id", self._triples.next_id("triple_id")
        )
        self._triples.write(batch_id, with_ids_df)
        self._follow_triples(batch_id)

    def read(self) -> dict[Stage, DataFrame]:
        """Return the tables as of the last completed update, ready to save as a run or to rank."""
        before = self._finished_batches()
        triples_df = self._triples.read(before, along="triple_id").filter(
            F.col("copies") > 0
        )
        entities_df = self._entities.read(before).filter(F.col("degree") > 0)
        degrees_df = entities_df.select(F.col("entity_id").alias("i"), "degree")
        hot_keys = HotKeys.from_counts(degrees_df, "i", "degree")
        f_df = lookup(self._f.read(before).dropna(), degrees_df, "i", hot=hot_keys)
        return {
            Stage.TRIPLES: triples_df.select("triple_id", *SPO, "copies"),
            Stage.ENTITIES: entities_df,
            Stage.W: self._w.read(before, along="i").dropna(),
            Stage.F: f_df.select(
                "i", "j", (F.col("val") / F.col("degree")).alias("val")
            ),
        }

    def _finished_batches(self) -> int:
        return min(self._w.next_batch(), self._f.next_batch())

    def _follow_triples(self, batch_id: int) -> None:
        changed_df = self._triples.read_batch(batch_id).filter(
            F.col("copies") != F.col("previous_copies")
        )
        if not self._entities.has(batch_id):
            self._entities.write(batch_id, self._shifted_entities(batch_id, changed_df))
        self._write_matrices(batch_id, changed_df)

    def _shifted_entities(self, batch_id: int, changed_df: DataFrame) -> DataFrame:
        deltas_df = degree_shifts(changed_df)
        entities_df = deltas_df.join(
            self._entities.read(batch_id, matching=deltas_df), "term", "left"
        )
        updated_df = entities_df.withColumn(
            "degree", F.zeroifnull("degree") + F.col("shift")
        )
        return assign_missing_ids(
            updated_df, "entity_id", self._entities.next_id("entity_id")
        )

    def _write_matrices(self, batch_id: int, triples_df: DataFrame) -> None:
        incidence_df = save_compactly(
            transitions.build_incidence(triples_df, self._entities.read_batch(batch_id))
        )
        # Cells of deleted triples get null values, which act as tombstones.
        incidence_df = incidence_df.withColumn(
            "positions", F.when(F.col("copies") > 0, F.col("positions"))
        )
        w_df = transitions.triple_to_entity(incidence_df)
        f_df = transitions.entity_to_triple(incidence_df.withColumn("degree", F.lit(1)))
        run_concurrently(
            self.spark,
            lambda: self._w.write(batch_id, w_df),
            lambda: self._f.write(batch_id, f_df),
        )
