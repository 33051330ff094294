"""Streaming jobs that aggregate or filter the change stream. Late changes are never dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplesift.functions.terms import SPO
from triplesift.operators.changes import (
    ADD,
    DELETE,
    invalid_changes,
    last_changes,
    valid_changes,
)
from triplesift.operators.dictionaries import assign_missing_ids
from triplesift.operators.filters import FilterMode, filter_triples_by_terms
from triplesift.operators.triples import term_roles
from triplesift.plans.lineage import materialize
from triplesift.sources.tables import SCHEMAS
from triplesift.sources.versioned import BatchTable, UpsertTable
from triplesift.streaming.runner import (
    deduplicate_changes,
    for_each_batch,
    write_stream_to_table,
)


class TripleStateTracker:
    """Tracks each changed triple's ``present`` flag, latest change and change count."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = (
            "s string, p string, o string, present boolean, "
            "last_change_id long, last_changed_at timestamp, n_changes long"
        )
        self.states = UpsertTable(spark, f"{root}/states", schema, SPO)
        self.rejected = BatchTable(spark, f"{root}/rejected", SCHEMAS["triple_changes"])

    def start(
        self, changes: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start one query that upserts triple states and one that quarantines invalid changes."""
        return [
            write_stream_to_table(
                last_changes(deduplicate_changes(changes)), self.states, every
            ),
            write_stream_to_table(invalid_changes(changes), self.rejected, every),
        ]

    def read(self) -> DataFrame:
        """Return the current state of each triple."""
        return self.states.read()


class PredicateActivity:
    """Counts adds, deletes and late changes per predicate and UTC hour of ``changed_at``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        late_after: timedelta = timedelta(minutes=10),
    ) -> None:
        self.late_after = late_after
        schema = (
            "hour_start timestamp, p string, n_adds long, n_deletes long, n_late long"
        )
        self.hours = UpsertTable(spark, f"{root}/hours", schema, ["hour_start", "p"])

    def start(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query. Windows never expire, so a late change updates its event-time window."""
        deduplicated = deduplicate_changes(valid_changes(changes))
        counts = deduplicated.groupBy(F.window("changed_at", "1 hour"), "p").agg(
            F.count_if(F.col("op") == ADD).alias("n_adds"),
            F.count_if(F.col("op") == DELETE).alias("n_deletes"),
            F.count_if(
                F.col("logged_at") > F.col("changed_at") + self.late_after
            ).alias("n_late"),
        )
        return write_stream_to_table(
            counts.withColumn("hour_start", F.col("window.start")), self.hours, every
        )

    def read(self) -> DataFrame:
        """Return the hourly counts."""
        return self.hours.read()


class ChangeFilter:
    """Filters the stream to valid, deduplicated changes that contain any of the given ``terms``."""

    def __init__(
        self, terms: DataFrame, root: str, mode: FilterMode = FilterMode.NON_PREDICATES
    ) -> None:
        if not mode.positions:
            raise ValueError(
                f"edits have no score of their own, so {mode.name} cannot filter them"
            )
        self.root = root
        self.mode = mode
        self.terms = materialize(terms)
        schema = "change_id long, op string, s string, p string, o string, changed_at timestamp"
        self.passed = BatchTable(terms.sparkSession, f"{root}/passed", schema)

    def start(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query that appends matching changes."""
        deduplicated = deduplicate_changes(valid_changes(changes))
        return for_each_batch(deduplicated, self._append, self.root, every)

    def read(self) -> DataFrame:
        """Return the changes that matched the filter."""
        return self.passed.read()

    def _append(self, changes: DataFrame, batch_id: int) -> None:
        self.passed.write(
            batch_id, filter_triples_by_terms(changes, self.terms, self.mode.positions)
        )


class IncrementalDictionary:
    """An entity dictionary that assigns a stable ID to every term introduced by an add event."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        schema = "term string, entity_id long, first_seen timestamp, n_adds long"
        self.entities = UpsertTable(spark, f"{root}/entities", schema, ["term"])

    def start_with(self, entities: DataFrame) -> None:
        """Seed the dictionary with existing ``(entity_id, term)`` rows, unless already seeded."""
        self.entities.write(0, entities)

    def start(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query that updates the dictionary from add events."""
        adds = deduplicate_changes(valid_changes(changes).filter(F.col("op") == ADD))
        return for_each_batch(adds, self._extend, self.root, every)

    def read_new(self) -> DataFrame:
        """Return the entities added by the stream, with their first-seen time and add count."""
        return self.entities.read().filter(F.col("n_adds").isNotNull())

    def _extend(self, adds: DataFrame, batch_id: int) -> None:
        if self.entities.has(batch_id):
            return
        term_stats = (
            term_roles(adds, keep=["changed_at"])
            .groupBy("term")
            .agg(F.min("changed_at").alias("earliest"), F.count("*").alias("adds"))
        )
        terms = term_stats.join(self.entities.read(matching=term_stats), "term", "left")
        is_from_stream = F.col("entity_id").isNull() | F.col("n_adds").isNotNull()
        updates = terms.filter(is_from_stream).select(
            "term",
            "entity_id",
            F.least("first_seen", "earliest").alias("first_seen"),
            (F.zeroifnull("n_adds") + F.col("adds")).alias("n_adds"),
        )
        updates_with_ids = assign_missing_ids(
            updates, "entity_id", self.entities.next_id("entity_id")
        )
        self.entities.write(batch_id, updates_with_ids)
