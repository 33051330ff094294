"""Reports on the stored run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplesift.operators import reports
from triplesift.queries import sql
from triplesift.queries.common import (
    STORED_TABLES,
    read_scored_entities,
    read_scored_triples,
)
from triplesift.sources.tables import LABEL, SUB_CLASS_OF, TYPE, read_table, read_tables


def stored_run_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check referential integrity of dictionaries and scores before filters drop unmatched rows."""
    return reports.audit_scores(*read_tables(spark, tables, *STORED_TABLES.values()))


STORED_RUN_AUDIT_SQL = sql.build_statement(
    "used AS (SELECT triple_id, unnest([s, p, o]) AS term FROM stored_triples)",
    """
    SELECT 'triple_without_score' AS problem, triple_id AS item_id
    FROM stored_triples ANTI JOIN stored_triple_scores USING (triple_id)
    UNION SELECT 'score_without_triple', triple_id
    FROM stored_triple_scores ANTI JOIN stored_triples USING (triple_id)
    UNION SELECT 'triple_with_unknown_term', triple_id
    FROM used ANTI JOIN stored_entities USING (term)
    UNION SELECT 'entity_without_score', entity_id
    FROM stored_entities ANTI JOIN stored_entity_scores USING (entity_id)
    UNION SELECT 'score_without_entity', entity_id
    FROM stored_entity_scores ANTI JOIN stored_entities USING (entity_id)
    UNION SELECT 'unused_entity', entity_id FROM stored_entities ANTI JOIN used USING (term)
    """,
)


def triple_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all scored triples so that consumers can select a top-N subgraph of any size."""
    return reports.build_leaderboard(read_scored_triples(spark, tables))


TRIPLE_LEADERBOARD_SQL = sql.build_statement(
    sql.SCORED_TRIPLES,
    """
    SELECT *, rank() OVER best AS place, cume_dist() OVER best AS top_fraction
    FROM scored_triples WINDOW best AS (ORDER BY score DESC)
    """,
)


def top_entities_per_class(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten highest-scoring direct members of each class."""
    triples = read_table(spark, tables, "stored_triples")
    return reports.top_members_per_class(
        triples, read_scored_entities(spark, tables), TYPE, k=10
    )


TOP_ENTITIES_PER_CLASS_SQL = sql.build_statement(
    sql.SCORED_ENTITIES,
    f"""
    SELECT o AS class_term,
      row_number() OVER (PARTITION BY o ORDER BY score DESC, entity_id)::INTEGER AS place,
      term, score
    FROM stored_triples JOIN scored_entities ON term = s WHERE p = '{TYPE}' QUALIFY place <= 10
    """,
)


def entity_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Return the five highest-scoring triples for each subject."""
    return reports.subject_summaries(read_scored_triples(spark, tables), k=5)


ENTITY_SUMMARIES_SQL = sql.build_statement(
    sql.SCORED_TRIPLES,
    """
    SELECT s, row_number() OVER (PARTITION BY s ORDER BY score DESC, triple_id)::INTEGER AS place,
      p, o, score, count(*) OVER (PARTITION BY s) AS n_facts
    FROM scored_triples QUALIFY place <= 5
    """,
)


def predicate_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate triple scores by predicate and count the triples that pass the mean filter."""
    stored_dfs = read_tables(spark, tables, "stored_triples", "stored_triple_scores")
    return reports.predicate_importance(*stored_dfs)


PREDICATE_IMPORTANCE_SQL = f"""
SELECT p, count(*) AS n_triples, count(DISTINCT s) AS n_subjects, count(DISTINCT o) AS n_objects,
  count(*) FILTER ({sql.above_mean_condition("stored_triple_scores")}) AS n_kept,
  coalesce(sum(score), 0) AS score_sum, avg(score) AS mean_score
FROM stored_triples LEFT JOIN stored_triple_scores USING (triple_id) GROUP BY p
"""


def class_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Roll entity scores up the class hierarchy, counting each entity once per class."""
    triples = read_table(spark, tables, "stored_triples")
    return reports.class_importance(
        triples, read_scored_entities(spark, tables), TYPE, SUB_CLASS_OF
    )


CLASS_IMPORTANCE_SQL = sql.build_statement(
    sql.SCORED_ENTITIES,
    f"""
    members(term, class_term, direct) AS (
      SELECT s, o, true FROM stored_triples WHERE p = '{TYPE}'
      UNION SELECT term, o, false
      FROM members JOIN stored_triples ON s = class_term AND p = '{SUB_CLASS_OF}')
    """,
    """
    SELECT class_term, count(*) FILTER (direct) AS n_direct, count(*) AS n_members,
      coalesce(sum(score), 0) AS score_sum
    FROM (SELECT term, class_term, bool_or(direct) AS direct FROM members GROUP BY ALL)
    LEFT JOIN scored_entities USING (term) GROUP BY class_term
    """,
)


def label_best_entity(spark: SparkSession, tables: str) -> DataFrame:
    """Map each label to its highest-scoring entity, for search and entity linking."""
    triples = read_table(spark, tables, "stored_triples")
    return reports.best_entity_per_label(
        triples, read_scored_entities(spark, tables), LABEL
    )


LABEL_BEST_ENTITY_SQL = sql.build_statement(
    sql.SCORED_ENTITIES,
    f"""
    bearers AS (
      SELECT DISTINCT lower(trim(regexp_extract(o, '(?s)^"(.*)"', 1), ' ')) AS label_text, s AS term
      FROM stored_triples WHERE p = '{LABEL}')
    """,
    """
    SELECT label_text, count(*) AS n_candidates, first(term ORDER BY score DESC, entity_id) AS term,
      max(score) AS score, max(score) / sum(score) AS confidence
    FROM bearers JOIN scored_entities USING (term)
    WHERE label_text <> '' AND score > 0 GROUP BY label_text
    """,
)


def score_degree_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Spearman correlation between stored entity scores and entity degrees."""
    triples = read_table(spark, tables, "stored_triples")
    return reports.score_degree_correlation(
        triples, read_scored_entities(spark, tables)
    )


SCORE_DEGREE_CORRELATION_SQL = sql.build_statement(
    sql.SCORED_ENTITIES,
    f"""
    counted AS (
      SELECT unnest([{sql.TERM_KIND}, 'all']) AS kind, score, coalesce(degree, 0) AS degree
      FROM scored_entities LEFT JOIN (
        SELECT term, count(*) AS degree
        FROM (SELECT unnest([s, p, o]) AS term FROM stored_triples) GROUP BY term) USING (term))
    """,
    """
    ranked AS (
      SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS score_rank,
        (rank() OVER by_degree + count(*) OVER by_degree) / 2 AS degree_rank
      FROM counted
      WINDOW by_score AS (PARTITION BY kind ORDER BY score),
        by_degree AS (PARTITION BY kind ORDER BY degree))
    """,
    """
    SELECT kind, count(*) AS n_entities,
      CASE WHEN min(score) < max(score) AND min(degree) < max(degree)
        THEN corr(score_rank, degree_rank) END AS spearman
    FROM ranked GROUP BY kind
    """,
)


def filter_mode_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compare what each of the four filter modes would retain, to help choose one."""
    return reports.filter_mode_report(
        *read_tables(spark, tables, *STORED_TABLES.values())
    )


FILTER_MODE_REPORT_SQL = sql.build_statement(
    sql.ABOVE_MEAN_TRIPLES,
    sql.ABOVE_MEAN_TERMS,
    """
    by_term AS (
      SELECT 'PREDICATES' AS filter_mode, * FROM stored_triples WHERE p IN (FROM high_terms)
      UNION ALL SELECT 'NON_PREDICATES', * FROM stored_triples
      WHERE s IN (FROM high_terms) OR o IN (FROM high_terms)),
    kept AS (
      FROM by_term UNION SELECT 'NODES', triple_id, s, p, o FROM by_term
      UNION SELECT 'TRIPLES', triple_id, s, p, o FROM high_triples),
    modes AS (SELECT unnest(['TRIPLES', 'NODES', 'PREDICATES', 'NON_PREDICATES']) AS filter_mode)
    """,
    """
    SELECT filter_mode, count(s) AS n_kept,
      (SELECT count(*) FROM stored_triples) - count(s) AS n_dropped,
      list_unique(flatten(list([s, p, o])))::BIGINT AS n_entities,
      coalesce(sum(score), 0) AS kept_score
    FROM modes LEFT JOIN kept USING (filter_mode) LEFT JOIN stored_triple_scores USING (triple_id)
    GROUP BY filter_mode
    """,
)
