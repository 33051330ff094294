"""Column expressions for RDF terms, which are stored as strings in canonical N-Triples form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The columns of a triple: subject, predicate and object.
SPO = ("s", "p", "o")


def is_iri(term: str) -> Column:
    """Return whether the column holds an IRI."""
    return F.col(term).startswith("<")


def is_blank_node(term: str) -> Column:
    """Return whether the column holds a blank node."""
    return F.col(term).startswith("_:")


def is_literal(term: str) -> Column:
    """Return whether the column holds a literal."""
    return F.col(term).startswith('"')


def term_kind(term: str) -> Column:
    """Classify a term as ``'iri'``, ``'blank'`` or ``'literal'``."""
    return (
        F.when(is_iri(term), "iri")
        .when(is_blank_node(term), "blank")
        .otherwise("literal")
    )


def literal_text(term: str) -> Column:
    """Extract a literal's text, still escaped, without outer quotes, language tag or datatype."""
    return F.regexp_extract(term, r'(?s)\A"(.*)"', 1)
