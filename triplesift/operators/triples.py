"""Projections and counts over a table of ``(s, p, o)`` rows.

An entity is a term in any position, so predicates and literals are entities too.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplesift.functions.terms import SPO, is_iri, term_kind
from triplesift.plans.sizing import num_partitions_for_rows
from triplesift.plans.skew import HotKeys


def project_terms(triples: DataFrame, position: str) -> DataFrame:
    """Select one position of every row as ``term``, keeping duplicates."""
    return triples.select(F.col(position).alias("term"))


def unpivot(
    triples: DataFrame,
    positions: Sequence[str] = SPO,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Return one row per input row and position, with the ``keep`` columns and the ``term``."""
    return triples.select(*keep, F.explode(F.array(*positions)).alias("term"))


def count_triples(triples: DataFrame) -> DataFrame:
    """Return each distinct triple with its number of ``copies``.

    An existing ``copies`` column is used as the row weight, here and in all graph builders.
    """
    return triples.groupBy(*SPO).agg(F.sum(copies_column(triples)).alias("copies"))


def copies_column(triples: DataFrame) -> Column:
    """Return the ``copies`` column, or a literal 1 if it is missing."""
    return F.col("copies") if "copies" in triples.columns else F.lit(1).alias("copies")


def distinct_triples(triples: DataFrame) -> DataFrame:
    """Return the deduplicated ``(s, p, o)`` rows."""
    return triples.select(*SPO).distinct()


def distinct_entities(triples: DataFrame) -> DataFrame:
    """Return the distinct ``term`` values across all positions."""
    return unpivot(triples).distinct()


def term_degrees(triples: DataFrame, positions: Sequence[str] = SPO) -> DataFrame:
    """Return each ``term`` with its ``degree``: its occurrence count, weighted by ``copies``."""
    occurrences = unpivot(triples, positions, keep=[copies_column(triples)])
    return occurrences.groupBy("term").agg(F.sum("copies").alias("degree"))


def term_roles(triples: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Explode each row into its distinct terms, with ``is_s``, ``is_p`` and ``is_o`` flags."""
    s, p, o = (F.col(position) for position in SPO)
    distinct_terms = F.array(s, F.when(p != s, p), F.when((o != s) & (o != p), o))
    terms = triples.withColumn("term", F.explode(distinct_terms)).filter(
        F.col("term").isNotNull()
    )
    flags = (
        (F.col("term") == F.col(position)).alias(f"is_{position}") for position in SPO
    )
    return terms.select(*keep, "term", *flags)


def degrees_by_position(triples: DataFrame) -> DataFrame:
    """Return each term's kind, row count per position, degree and distinct triple count."""
    aliases = {"s": "as_subject", "p": "as_predicate", "o": "as_object"}
    per_position = (
        F.sum(F.when(F.col(f"is_{position}"), F.col("copies")).otherwise(0)).alias(name)
        for position, name in aliases.items()
    )
    roles = term_roles(count_triples(triples), keep=["copies"])
    counts = roles.groupBy("term").agg(*per_position, F.count("*").alias("n_triples"))
    degree = sum(F.col(name) for name in aliases.values()).alias("degree")
    kind = term_kind("term").alias("kind")
    return counts.select("term", kind, *aliases.values(), degree, "n_triples")


def graph_counts(triples: DataFrame) -> DataFrame:
    """Return a single row with the exact distinct counts ``n_triples`` and ``n_entities``."""
    count_tables = [
        distinct_triples(triples).agg(F.count("*").alias("n_triples")),
        distinct_entities(triples).agg(F.count("*").alias("n_entities")),
    ]
    return _merge_count_tables(count_tables, keys=[])


def counts_by_group(triples: DataFrame, group_col: str) -> DataFrame:
    """Return exact ``n_rows``, ``n_triples`` and ``n_entities`` per group and in total.

    The total row is flagged ``whole_graph``. Deduplication is partitioned by triple or term, so a
    large group is spread over all tasks.
    """
    whole_graph = (F.grouping(group_col) == 1).alias("whole_graph")

    def rollup_counts(
        df: DataFrame, row_count: int, item_cols: Sequence[str], alias: str
    ) -> DataFrame:
        is_first = (
            F.row_number().over(Window.partitionBy(*item_cols).orderBy(group_col)) == 1
        )
        per_item = _count_rows(df, row_count, item_cols, group_col).withColumn(
            "is_first", is_first
        )
        n_distinct = F.when(
            F.grouping(group_col) == 1, F.count_if("is_first")
        ).otherwise(F.count("*"))
        n_rows = F.sum("n_rows").alias("n_rows")
        return per_item.rollup(group_col).agg(
            whole_graph, n_rows, n_distinct.alias(alias)
        )

    row_count = triples.count()
    terms = unpivot(triples, keep=[group_col])
    count_tables = [
        rollup_counts(triples, row_count, SPO, "n_triples"),
        rollup_counts(terms, row_count * len(SPO), ["term"], "n_entities").drop(
            "n_rows"
        ),
        # Ensure an empty graph still produces a total row of zeros.
        triples.sparkSession.range(1, numPartitions=1).select(
            F.lit(True).alias("whole_graph")
        ),
    ]
    return _merge_count_tables(count_tables, keys=["whole_graph", group_col])


def resource_links(triples: DataFrame, type_predicate: str) -> DataFrame:
    """Return the distinct ``(s, o)`` pairs of IRIs, excluding self-loops and type triples."""
    is_link = is_iri("s") & is_iri("o") & (F.col("s") != F.col("o"))
    return (
        triples.filter(is_link & (F.col("p") != type_predicate))
        .select("s", "o")
        .distinct()
    )


def _count_rows(
    df: DataFrame, row_count: int, item_cols: Sequence[str], group_col: str
) -> DataFrame:
    """Compute ``n_rows`` per item and group, keeping partition sizes bounded.

    Map-side aggregation would hold all items of an input file in memory, however well the file was
    compressed. So only the hot keys, which would overload a post-shuffle task, are pre-aggregated.
    """
    keys = list(dict.fromkeys([*item_cols, group_col]))
    n_partitions = num_partitions_for_rows(df.sparkSession, row_count)
    counts = df.select(*keys, F.lit(1).alias("n_rows"))
    total = F.sum("n_rows").alias("n_rows")
    is_hot = HotKeys.from_sample(df, *item_cols).heavier_than(
        row_count / n_partitions / 10, *item_cols
    )
    if is_hot is not None:
        counts = (
            counts.filter(is_hot).groupBy(keys).agg(total).union(counts.filter(~is_hot))
        )
    return counts.repartition(n_partitions, *item_cols).groupBy(keys).agg(total)


def _merge_count_tables(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge tables that share ``keys`` but have different count columns."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    count_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    )
