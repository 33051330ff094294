"""Streaming queries that replay a table in micro-batches until all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplesift.operators.filters import high_terms
from triplesift.queries import sql
from triplesift.queries.outputs import output_path
from triplesift.sources.tables import read_table, read_tables
from triplesift.streaming import edits, live_graph
from triplesift.streaming.ingest import TripleIngest
from triplesift.streaming.replay import replay_changes, replay_dump

BATCHES = 3


def stream_ntriples_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Count occurrences and distinct source files per triple as dump files arrive."""
    job = TripleIngest(spark, output_path(spark, "ingest"))
    replay_dump(read_table(spark, tables, "dump_lines"), job.start, BATCHES)
    return job.read()


STREAM_NTRIPLES_INGEST_SQL = sql.build_statement(
    sql.STATEMENTS,
    """
    SELECT s, p, o, count(*) AS copies, count(DISTINCT file_name) AS n_files
    FROM statements GROUP BY ALL
    """,
)


def stream_triple_state(spark: SparkSession, tables: str) -> DataFrame:
    """Track the latest state of each changed triple, handling late and duplicate events."""
    job = edits.TripleStateTracker(spark, output_path(spark, "triple-states"))
    replay_changes(read_table(spark, tables, "triple_changes"), job.start, BATCHES)
    return job.read()


STREAM_TRIPLE_STATE_SQL = sql.build_statement(
    sql.EDITS,
    """
    SELECT s, p, o, op = 'add' AS present, change_id AS last_change_id,
      changed_at AS last_changed_at, n_changes
    FROM last_edits
    """,
)


def stream_entity_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update entity degrees as triples are added and deleted."""
    job = live_graph.IncrementalDegrees(spark, output_path(spark, "degrees"))
    job.start_with(read_table(spark, tables, "triples"))
    replay_changes(read_table(spark, tables, "triple_changes"), job.start, BATCHES)
    return job.read()


STREAM_ENTITY_DEGREES_SQL = sql.build_statement(
    sql.EDITED_GRAPH,
    """
    SELECT term, count(*) AS degree
    FROM (SELECT unnest([s, p, o]) AS term FROM edited) GROUP BY term
    """,
)


def stream_filter_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Keep only the changes whose subject or object scored above the mean in the stored run."""
    terms = high_terms(
        *read_tables(spark, tables, "stored_entities", "stored_entity_scores")
    )
    job = edits.ChangeFilter(terms, output_path(spark, "change-filter"))
    replay_changes(read_table(spark, tables, "triple_changes"), job.start, BATCHES)
    return job.read()


STREAM_FILTER_CHANGES_SQL = sql.build_statement(
    sql.EDITS,
    sql.ABOVE_MEAN_TERMS,
    """
    SELECT change_id, op, s, p, o, changed_at FROM edits
    WHERE s IN (FROM high_terms) OR o IN (FROM high_terms)
    """,
)


def stream_predicate_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Count changes per predicate in hourly windows, to show when the graph needs reranking."""
    job = edits.PredicateActivity(spark, output_path(spark, "activity"))
    replay_changes(read_table(spark, tables, "triple_changes"), job.start, BATCHES)
    return job.read()


STREAM_PREDICATE_ACTIVITY_SQL = sql.build_statement(
    sql.EDITS,
    """
    SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, p,
      count(*) FILTER (op = 'add') AS n_adds, count(*) FILTER (op = 'delete') AS n_deletes,
      count(*) FILTER (epoch_us(logged_at) - epoch_us(changed_at) > 600_000_000) AS n_late
    FROM edits GROUP BY ALL
    """,
)


def stream_new_entities(spark: SparkSession, tables: str) -> DataFrame:
    """Assign stable ids to newly added terms that are missing from the stored dictionary."""
    job = edits.IncrementalDictionary(spark, output_path(spark, "dictionary"))
    job.start_with(read_table(spark, tables, "stored_entities"))
    replay_changes(read_table(spark, tables, "triple_changes"), job.start, BATCHES)
    return job.read_new()


# The ids depend on micro-batch boundaries, so the reference SQL covers only the other columns.
NEW_TERMS_SQL = sql.build_statement(
    sql.EDITS,
    """
    SELECT term, min(changed_at) AS first_seen, count(DISTINCT change_id) AS n_adds
    FROM (SELECT *, unnest([s, p, o]) AS term FROM edits WHERE op = 'add')
    ANTI JOIN stored_entities USING (term) GROUP BY term
    """,
)


def stream_rerank(spark: SparkSession, tables: str) -> DataFrame:
    """Build a graph from the change stream alone and publish entity scores after each batch."""
    job = live_graph.StreamingRanking(spark, output_path(spark, "live-ranking"))
    replay_changes(read_table(spark, tables, "triple_changes"), job.start, batches=2)
    return job.read()


STREAM_RERANK_SQL = sql.build_statement(
    sql.EDITS,
    sql.walk_ctes("last_edits WHERE op = 'add'"),
    "SELECT term, score FROM walk_terms",
)
