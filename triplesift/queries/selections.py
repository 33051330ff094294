"""Subgraph selection by score, random sampling, or traversal from seed terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplesift.functions.terms import SPO
from triplesift.operators import components, filters, traversal
from triplesift.queries import sql
from triplesift.queries.common import export_triples, read_scored_triples
from triplesift.sources.tables import read_table, read_tables


def mean_score(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean stored triple score, which is the triple filter's threshold."""
    return filters.mean_score(read_table(spark, tables, "stored_triple_scores"))


MEAN_SCORE_SQL = "SELECT avg(score) AS mean_score FROM stored_triple_scores"


def above_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stored triple scores that are above the mean."""
    return filters.filter_above_mean(
        read_table(spark, tables, "stored_triple_scores")
    ).drop("mean_score")


ABOVE_MEAN_SQL = f"""
SELECT triple_id, score FROM stored_triple_scores WHERE {sql.above_mean_condition("stored_triple_scores")}
"""


def decode_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Join the stored triple scores to the triple dictionary to decode their ids."""
    return read_scored_triples(spark, tables)


DECODE_SCORES_SQL = sql.build_statement(
    sql.SCORED_TRIPLES, "SELECT * FROM scored_triples"
)


def entities_above_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stored entities that score above the mean, with their terms and the mean."""
    stored_dfs = read_tables(spark, tables, "stored_entities", "stored_entity_scores")
    return filters.filter_entities_above_mean(*stored_dfs)


ENTITIES_ABOVE_MEAN_SQL = sql.build_statement(
    sql.SCORED_ENTITIES,
    f"""
    SELECT *, (SELECT avg(score) FROM stored_entity_scores) AS mean_score
    FROM scored_entities WHERE {sql.above_mean_condition("stored_entity_scores")}
    """,
)


def filter_by_score_mass(spark: SparkSession, tables: str) -> DataFrame:
    """Export the top-scoring stored triples that account for half of the total score."""
    top_triples = filters.filter_top_score_mass(
        read_scored_triples(spark, tables), share=0.5
    )
    return export_triples(
        top_triples.select("triple_id", *SPO, "score", "mass_before"), "score-mass"
    )


FILTER_BY_SCORE_MASS_SQL = sql.build_statement(
    sql.SCORED_TRIPLES,
    """
    SELECT *, coalesce(sum(score) OVER higher, 0) / sum(score) OVER () AS mass_before
    FROM scored_triples WHERE score > 0
    WINDOW higher AS (ORDER BY score DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
    QUALIFY mass_before < 0.5 - 1e-9
    """,
)


def approx_filter_top_tenth(spark: SparkSession, tables: str) -> DataFrame:
    """Export roughly the top 10% of stored triples, using an approximate percentile threshold."""
    return export_triples(
        filters.filter_top_fraction_approx(read_scored_triples(spark, tables), 0.1),
        "top-tenth",
    )


def sample_triples_by_score(spark: SparkSession, tables: str) -> DataFrame:
    """Export a reproducible, score-weighted 10% sample of the stored triples."""
    sample = filters.sample_by_score(read_scored_triples(spark, tables), 0.1)
    return export_triples(sample.drop("score"), "sample")


def filter_with_blank_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Export above-mean triples and their blank node closure, to avoid dangling references."""
    triples, scores = read_tables(
        spark, tables, "stored_triples", "stored_triple_scores"
    )
    expanded_triples = filters.expand_blank_nodes(
        triples, filters.high_triples(triples, scores)
    )
    return export_triples(expanded_triples, "with-blank-nodes")


FILTER_WITH_BLANK_NODES_SQL = sql.build_statement(
    sql.ABOVE_MEAN_TRIPLES,
    """
    reached(triple_id, o, hops) USING KEY (triple_id) AS (
      SELECT triple_id, o, 0 FROM high_triples
      UNION ALL
      SELECT DISTINCT fact.triple_id, fact.o, hops + 1
      FROM reached JOIN stored_triples fact ON fact.s = reached.o AND starts_with(fact.s, '_:')
      WHERE fact.triple_id NOT IN (SELECT triple_id FROM recurring.reached))
    """,
    "SELECT s, p, reached.o, hops FROM reached JOIN stored_triples USING (triple_id)",
)


def filter_connectivity(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components of above-mean triples to show how filtering fragments the graph."""
    stored_dfs = read_tables(spark, tables, "stored_triples", "stored_triple_scores")
    return components.resource_components(filters.high_triples(*stored_dfs))


FILTER_CONNECTIVITY_SQL = sql.build_statement(
    sql.ABOVE_MEAN_TRIPLES,
    """links AS (SELECT s AS a, if(starts_with(o, '"'), s, o) AS b FROM high_triples)""",
    sql.components_ctes("links"),
    "SELECT * FROM components",
)


def triples_touching(spark: SparkSession, tables: str) -> DataFrame:
    """Return the triples that contain any of each topic's terms, flagging the matched positions."""
    return filters.match_triples_to_topics(
        *read_tables(spark, tables, "triples", "topic_terms")
    )


TRIPLES_TOUCHING_SQL = """
SELECT topic, s, p, o, bool_or(term = p) AS by_predicate,
  bool_or(term IN (s, o)) AS by_non_predicate
FROM triples JOIN topic_terms ON term IN (s, p, o) GROUP BY topic, s, p, o
"""


def topic_neighbourhood(spark: SparkSession, tables: str) -> DataFrame:
    """Return the terms reachable within three outgoing hops of each topic's seed terms."""
    triples, topic_terms = read_tables(spark, tables, "triples", "topic_terms")
    return traversal.find_neighbourhoods(
        triples.select("s", "o"), topic_terms, max_hops=3
    )


TOPIC_NEIGHBOURHOOD_SQL = sql.build_statement(
    """
    reached(topic, term, hops) AS (
      SELECT topic, term, 0 FROM topic_terms
      WHERE term IN (SELECT unnest([s, o]) FROM triples)
      UNION SELECT topic, o, hops + 1 FROM reached JOIN triples ON s = term WHERE hops < 3)
    """,
    "SELECT topic, term, min(hops) AS hops FROM reached GROUP BY ALL",
)
