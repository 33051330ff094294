"""Encode terms as unique 64-bit ids without joining to a full dictionary table.

Iterative jobs need compact keys, but not contiguous ones. A term's id is its hash, which each task
computes locally, so encoding needs no shuffle and is unaffected by skew. With billions of terms a
few hash collisions do occur. The index detects the colliding terms and assigns them negative ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplesift.operators.triples import term_degrees
from triplesift.plans.lineage import counted, materialize
from triplesift.plans.ordering import add_row_numbers
from triplesift.plans.skew import HotKeys, lookup_columns

HASH_BITS = 63


@dataclass(frozen=True)
class TermIndex:
    """A term-to-id mapping. ``terms`` has ``(id, term, degree)``; ``clashes`` lists collisions."""

    terms: DataFrame
    size: int
    clashes: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> TermIndex:
        """Build an index of the terms in the given columns."""
        hashed = term_degrees(rows, columns).withColumn("id", _hash("term"))
        terms, size = counted(materialize, hashed)
        duplicate_ids = terms.groupBy("id").count().filter(F.col("count") > 1)
        if duplicate_ids.isEmpty():
            return cls(terms, size)
        numbered = add_row_numbers(
            terms.join(duplicate_ids, "id", "semi"), "number", ["term"]
        )
        collisions = materialize(
            numbered.select("term", "degree", (-1 - F.col("number")).alias("id"))
        )
        terms = materialize(
            terms.join(collisions, "term", "anti").unionByName(collisions)
        )
        return cls(terms, size, collisions.drop("degree"))

    def encode(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_id`` for each of the given columns, whose terms must be indexed."""
        if self.clashes is None:
            return rows.withColumns({f"{name}_id": _hash(name) for name in columns})
        rows = lookup_columns(rows, self.clashes, columns, how="left")
        ids = {f"{name}_id": F.coalesce(f"{name}_id", _hash(name)) for name in columns}
        return rows.withColumns(ids)

    def decode(self, rows: DataFrame) -> DataFrame:
        """Replace ``id`` with ``term``. Assumes at most a few rows per id (no skew handling)."""
        return self.terms.select("id", "term").join(rows, "id").drop("id")

    def decode_columns(self, rows: DataFrame, **names: str) -> DataFrame:
        """Replace potentially skewed id columns with term columns, given as ``old='new'``."""
        hot_keys = HotKeys.from_counts(self.terms, "id", "degree")
        rows = lookup_columns(
            rows, self.terms.select("id", "term"), list(names), hot=hot_keys
        )
        renames = {f"{old}_term": new for old, new in names.items()}
        return rows.drop(*names).withColumnsRenamed(renames)


def _hash(column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - HASH_BITS)
