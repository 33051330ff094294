"""Dictionary encoding of triples and terms as dense integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplesift.functions.terms import SPO
from triplesift.operators.triples import count_triples, term_degrees
from triplesift.plans.lineage import checkpoint
from triplesift.plans.ordering import add_row_numbers
from triplesift.plans.sizing import save_compactly
from triplesift.plans.skew import HotKeys, lookup_columns


def triple_dictionary(triples: DataFrame, *, sort: bool = True) -> DataFrame:
    """Return ``(triple_id, s, p, o, copies)`` with zero-based ids.

    Sorting makes the ids deterministic. Skipping it avoids a shuffle of the whole graph.
    """
    sort_cols = SPO if sort else ()
    numbered = add_row_numbers(
        count_triples(triples), "triple_id", sort_cols, save=save_compactly
    )
    return numbered.select("triple_id", *SPO, "copies")


def entity_dictionary(triples: DataFrame, *, sort: bool = True) -> DataFrame:
    """Return ``(entity_id, term, degree)`` with zero-based ids, in UTF-8 byte order if sorted."""
    sort_cols = ["term"] if sort else ()
    numbered = add_row_numbers(
        term_degrees(triples), "entity_id", sort_cols, save=save_compactly
    )
    return numbered.select("entity_id", "term", "degree")


def encode_triples(triples: DataFrame, entities: DataFrame) -> DataFrame:
    """Return ``(triple_id, s_id, p_id, o_id, copies)``, numbered in order of the three term ids.

    With a sorted entity dictionary, this matches term order while only sorting integers.
    """
    hot_keys = HotKeys.from_counts(entities, "term", "degree")
    term_ids = entities.select("term", F.col("entity_id").alias("id"))
    # Sorting samples its input first, which would run the joins twice without this checkpoint.
    encoded = checkpoint(
        lookup_columns(count_triples(triples), term_ids, SPO, hot=hot_keys).drop(*SPO)
    )
    id_cols = [f"{position}_id" for position in SPO]
    return add_row_numbers(encoded, "triple_id", id_cols).select(
        "triple_id", *id_cols, "copies"
    )


def decode_scores(scores: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join each score to its triple or term. Ids missing from either table are dropped."""
    (id_column,) = set(scores.columns) & set(dictionary.columns)
    return dictionary.join(scores, id_column)


def assign_missing_ids(df: DataFrame, id_column: str, start: int) -> DataFrame:
    """Fill null ids with sequential values from ``start``, leaving existing ids unchanged."""
    saved_df = checkpoint(df)
    is_missing = F.col(id_column).isNull()
    return saved_df.filter(~is_missing).union(
        add_row_numbers(saved_df.filter(is_missing), id_column, start=start)
    )
