"""Standalone queries for each step in building transition matrices from a table of triples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplesift.functions.terms import SPO
from triplesift.operators import dictionaries, sparse, transitions, triples
from triplesift.operators.filters import FilterMode
from triplesift.operators.graph import Graph
from triplesift.plans.concurrency import run_concurrently
from triplesift.plans.lineage import checkpoint, save_with_metrics, store
from triplesift.queries import sql
from triplesift.queries.common import create_run
from triplesift.queries.outputs import output_path
from triplesift.sources.run_folder import Stage
from triplesift.sources.statistics import write_statistics
from triplesift.sources.tables import read_table


def project_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Return the subject, predicate and object of every row, each labelled with its position."""
    triples_df = read_table(spark, tables, "triples")
    term_dfs = (
        triples.project_terms(triples_df, position).withColumn(
            "position", F.lit(position)
        )
        for position in SPO
    )
    return reduce(DataFrame.union, term_dfs)


PROJECT_TERMS_SQL = """
SELECT unnest([s, p, o]) AS term, unnest(['s', 'p', 'o']) AS position FROM triples
"""


def union_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Return the terms from all positions, including duplicates, in a single scan."""
    return triples.unpivot(read_table(spark, tables, "triples"))


UNION_TERMS_SQL = """
SELECT s AS term FROM triples UNION ALL SELECT p FROM triples UNION ALL SELECT o FROM triples
"""


def unpivot_triples(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot each triple into three rows, one per term."""
    return triples.unpivot(read_table(spark, tables, "triples"), keep=SPO)


UNPIVOT_TRIPLES_SQL = "SELECT s, p, o, unnest([s, p, o]) AS term FROM triples"


def unpivot_roles(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot the stored triples into the terms that each entity filter mode matches on."""
    stored_triples = read_table(spark, tables, "stored_triples")
    term_dfs = (
        triples.unpivot(
            stored_triples, mode.positions, keep=[F.lit(mode.name), "triple_id"]
        )
        for mode in FilterMode
        if mode.positions
    )
    return reduce(DataFrame.union, term_dfs).toDF("filter_mode", "triple_id", "term")


UNPIVOT_ROLES_SQL = """
SELECT 'NODES' AS filter_mode, triple_id, unnest([s, p, o]) AS term FROM stored_triples
UNION ALL SELECT 'PREDICATES', triple_id, p FROM stored_triples
UNION ALL SELECT 'NON_PREDICATES', triple_id, unnest([s, o]) FROM stored_triples
"""


def distinct_triples(spark: SparkSession, tables: str) -> DataFrame:
    """The graph without its repeated triples."""
    return triples.distinct_triples(read_table(spark, tables, "triples"))


DISTINCT_TRIPLES_SQL = "SELECT DISTINCT s, p, o FROM triples"


def distinct_entities(spark: SparkSession, tables: str) -> DataFrame:
    """Return the graph's distinct terms across all positions."""
    return triples.distinct_entities(read_table(spark, tables, "triples"))


DISTINCT_ENTITIES_SQL = sql.build_statement(
    sql.OCCURRENCES, "SELECT DISTINCT term FROM occurrences"
)


def graph_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return exact distinct counts of triples and entities, which are the matrix dimensions."""
    return triples.graph_counts(read_table(spark, tables, "triples"))


GRAPH_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({DISTINCT_TRIPLES_SQL})) AS n_triples,
  (SELECT count(*) FROM ({DISTINCT_ENTITIES_SQL})) AS n_entities
"""


def graph_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact counts per dataset and overall, and write the totals to a text report."""
    total_exprs = {
        name: F.max(F.when(F.col("whole_graph"), F.col(name)))
        for name in ("n_triples", "n_entities")
    }
    counts = triples.counts_by_group(read_table(spark, tables, "triples"), "dataset")
    counts, metrics = save_with_metrics(checkpoint, counts, **total_exprs)
    write_statistics(spark, output_path(spark, "statistics"), **metrics)
    return counts


GRAPH_STATISTICS_SQL = sql.build_statement(
    sql.OCCURRENCES,
    """
    SELECT grouping(dataset) = 1 AS whole_graph, dataset, count(*) // 3 AS n_rows,
      count(DISTINCT (s, p, o)) AS n_triples, count(DISTINCT term) AS n_entities
    FROM occurrences GROUP BY ROLLUP (dataset)
    """,
)


def entity_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Count each term's occurrences by position, to identify hubs before ranking."""
    return triples.degrees_by_position(read_table(spark, tables, "triples"))


ENTITY_DEGREES_SQL = f"""
SELECT term, {sql.TERM_KIND} AS kind,
  count(*) FILTER (place = 's') AS as_subject, count(*) FILTER (place = 'p') AS as_predicate,
  count(*) FILTER (place = 'o') AS as_object, count(*) AS degree,
  count(DISTINCT (s, p, o)) AS n_triples
FROM (SELECT *, unnest([s, p, o]) AS term, unnest(['s', 'p', 'o']) AS place FROM triples)
GROUP BY term
"""


def triple_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Assign zero-based ids to the distinct triples in sorted order."""
    return dictionaries.triple_dictionary(read_table(spark, tables, "triples")).drop(
        "copies"
    )


TRIPLE_DICTIONARY_SQL = sql.build_statement(
    sql.DICTIONARIES, "SELECT triple_id, s, p, o FROM triple_ids"
)


def entity_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Assign zero-based ids to the distinct terms in sorted order."""
    return dictionaries.entity_dictionary(read_table(spark, tables, "triples")).drop(
        "degree"
    )


ENTITY_DICTIONARY_SQL = sql.build_statement(
    sql.DICTIONARIES, "SELECT entity_id, term FROM entity_ids"
)


def dictionary_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Dictionary-encode and store the graph, using deterministic, order-preserving integer ids."""
    triples_df = read_table(spark, tables, "triples")
    run = create_run(spark)
    entities = run.build(
        Stage.ENTITIES, lambda: dictionaries.entity_dictionary(triples_df)
    )
    return store(
        dictionaries.encode_triples(triples_df, entities), run.path("entities/encoded")
    )


DICTIONARY_ENCODE_SQL = sql.build_statement(
    sql.DICTIONARIES,
    """
    SELECT triple_id, es.entity_id AS s_id, ep.entity_id AS p_id, eo.entity_id AS o_id, copies
    FROM triple_ids JOIN entity_ids es ON es.term = s JOIN entity_ids ep ON ep.term = p
    JOIN entity_ids eo ON eo.term = o
    """,
)


def triple_degree(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each distinct triple's degree: three edges per occurrence."""
    triple_counts = triples.count_triples(read_table(spark, tables, "triples"))
    return triple_counts.select(*SPO, (F.col("copies") * len(SPO)).alias("degree"))


TRIPLE_DEGREE_SQL = sql.build_statement(
    sql.OCCURRENCES, "SELECT s, p, o, count(*) AS degree FROM occurrences GROUP BY ALL"
)


def entity_degree(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each term's degree (occurrence count), by which the random walk divides its score."""
    return triples.term_degrees(read_table(spark, tables, "triples"))


ENTITY_DEGREE_SQL = sql.build_statement(
    sql.OCCURRENCES, "SELECT term, count(*) AS degree FROM occurrences GROUP BY term"
)


def encode_incidence(spark: SparkSession, tables: str) -> DataFrame:
    """Build the triple-entity incidence table by sorted id, with the counts used for weighting."""
    triples_df = read_table(spark, tables, "triples")
    dictionary_dfs = run_concurrently(
        spark,
        lambda: dictionaries.triple_dictionary(triples_df),
        lambda: dictionaries.entity_dictionary(triples_df),
    )
    return transitions.build_incidence(*dictionary_dfs)


ENCODE_INCIDENCE_SQL = sql.build_statement(sql.DICTIONARIES, "SELECT * FROM incidence")


def transition_w(spark: SparkSession, tables: str) -> DataFrame:
    """Build the triple-to-entity transition matrix W."""
    return transitions.triple_to_entity(encode_incidence(spark, tables))


TRANSITION_W_SQL = sql.build_statement(
    sql.DICTIONARIES,
    "SELECT triple_id AS i, entity_id AS j, positions / 3 AS val FROM incidence",
)


def transition_f(spark: SparkSession, tables: str) -> DataFrame:
    """Build the entity-to-triple transition matrix F."""
    return transitions.entity_to_triple(encode_incidence(spark, tables))


TRANSITION_F_SQL = sql.build_statement(
    sql.DICTIONARIES,
    "SELECT entity_id AS i, triple_id AS j, copies * positions / degree AS val FROM incidence",
)


def transition_p(spark: SparkSession, tables: str) -> DataFrame:
    """Build the entity-to-entity transition matrix P = F * W, indexed by entity id."""
    incidence = checkpoint(encode_incidence(spark, tables))
    f = transitions.entity_to_triple(incidence)
    w = transitions.triple_to_entity(incidence)
    return sparse.sum_duplicate_cells(transitions.entity_paths(f, w))


TRANSITION_P_SQL = f"""
SELECT f.i, w.j, sum(f.val * w.val) AS val
FROM ({TRANSITION_F_SQL}) f JOIN ({TRANSITION_W_SQL}) w ON f.j = w.i GROUP BY ALL
"""


def entity_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Return term-to-term transition probabilities for use by other graph tools."""
    return Graph.of(read_table(spark, tables, "triples")).entity_transitions()


ENTITY_TRANSITIONS_SQL = sql.build_statement(
    sql.OCCURRENCES,
    """
    SELECT from_term, to_term, count(*) / sum(count(*)) OVER (PARTITION BY from_term) AS probability
    FROM (SELECT term AS from_term, unnest([s, p, o]) AS to_term FROM occurrences)
    GROUP BY from_term, to_term
    """,
)
