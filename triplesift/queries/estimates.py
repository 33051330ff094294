"""Sketches and similarity search, whose results are approximate within error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplesift.operators import similarity, sketches
from triplesift.queries import sql
from triplesift.sources.tables import read_table


def approx_graph_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct triples and entities of the graph and of each dataset in one scan."""
    return sketches.approx_counts_by_group(
        read_table(spark, tables, "triples"), "dataset"
    )


def approx_hub_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy hitters: terms with at least 0.1% of all occurrences, without counting every term."""
    return sketches.find_hub_terms(read_table(spark, tables, "triples"), share=0.001)


def approx_similar_subjects(spark: SparkSession, tables: str) -> DataFrame:
    """Find likely aliases: subjects with five or more facts and Jaccard similarity of at least 0.6."""
    triples = read_table(spark, tables, "triples")
    return similarity.find_similar_subjects(triples, threshold=0.6, min_facts=5)


APPROX_SIMILAR_SUBJECTS_SQL = sql.build_statement(
    """
    facts AS (
      SELECT *, count(*) OVER (PARTITION BY s) AS size FROM (SELECT DISTINCT s, p, o FROM triples)
      QUALIFY size >= 5)
    """,
    """
    SELECT x.s AS left_s, y.s AS right_s, count(*) / (x.size + y.size - count(*)) AS similarity
    FROM facts x JOIN facts y ON x.p = y.p AND x.o = y.o AND x.s < y.s
    GROUP BY x.s, y.s, x.size, y.size HAVING similarity >= 0.6
    """,
)
