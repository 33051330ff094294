"""Persisted dictionaries that append new terms and triples while keeping existing ids stable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from triplesift.functions.terms import SPO
from triplesift.operators.triples import count_triples
from triplesift.plans.concurrency import run_concurrently
from triplesift.plans.lineage import materialize, release_scratch_tables
from triplesift.plans.ordering import add_row_numbers
from triplesift.plans.skew import lookup
from triplesift.sources import files
from triplesift.sources.ntriples import file_versions, listing_digest, parsed_dump
from triplesift.sources.versioned import UpsertTable


class DictionaryTable:
    """An append-only dictionary that maps the natural key columns ``keys`` to surrogate ids."""

    def __init__(
        self, spark: SparkSession, path: str, id_column: str, keys: Sequence[str]
    ) -> None:
        self.spark = spark
        self.id_column = id_column
        self.keys = keys
        schema = ", ".join([f"{id_column} long", *(f"{key} string" for key in keys)])
        self._table = UpsertTable(spark, path, schema, keys)

    @classmethod
    def of_entities(cls, spark: SparkSession, path: str) -> DictionaryTable:
        """Return a dictionary table with columns ``(entity_id, term)``."""
        return cls(spark, path, "entity_id", ["term"])

    @classmethod
    def of_triples(cls, spark: SparkSession, path: str) -> DictionaryTable:
        """Return a dictionary table with columns ``(triple_id, s, p, o)``."""
        return cls(spark, path, "triple_id", SPO)

    def start_with(self, dictionary_df: DataFrame) -> None:
        """Write an existing dictionary as batch 0, unless that batch already exists."""
        self._table.write(0, dictionary_df)

    def upsert(self, keys_df: DataFrame) -> None:
        """Append new keys with the next consecutive ids. The input keys must be distinct."""
        keys_df = keys_df.select(*self.keys)
        new_keys_df = keys_df.join(
            self._table.read(matching=keys_df), list(self.keys), "anti"
        )
        entries_df = add_row_numbers(
            new_keys_df, self.id_column, start=self._table.next_id(self.id_column)
        )
        self._table.write(self._table.next_batch(), entries_df)

    def read(self) -> DataFrame:
        """Return all dictionary entries."""
        return self._table.history()


def load_dump(
    dictionary: DictionaryTable, source: str, quarantine_path: str
) -> DataFrame:
    """Upsert the triples from N-Triples files into a triple dictionary.

    Malformed lines are written to ``quarantine_path`` once per file version, even if the source
    is reloaded or files are added to it. Returns the dump's ``(s, p, o, copies)`` rows.
    """
    spark = dictionary.spark
    with parsed_dump(spark, source) as (triples_df, malformed_df):
        triple_counts_df, _ = run_concurrently(
            spark,
            lambda: materialize(count_triples(triples_df)),
            lambda: _write_quarantine(malformed_df, source, quarantine_path),
        )
    dictionary.upsert(triple_counts_df)
    return triple_counts_df


def _write_quarantine(malformed_df: DataFrame, source: str, table_path: str) -> None:
    """Write a partition for the current file listing, skipping file versions already quarantined."""
    spark = malformed_df.sparkSession

    def write_partition(partition_path: str) -> None:
        existing_paths = (
            f"{table_path}/{name}" for name in files.children(spark, table_path)
        )
        committed_paths = [
            path for path in existing_paths if files.is_write_complete(spark, path)
        ]
        seen_versions_df = (
            spark.read.schema("file_version long").parquet(*committed_paths).distinct()
        )
        new_versions_df = materialize(
            file_versions(spark, source).join(seen_versions_df, "file_version", "anti")
        )
        lookup(malformed_df, new_versions_df, "file_name").write.parquet(partition_path)
        release_scratch_tables(new_versions_df)

    files.write_once(
        spark, f"{table_path}/dump={listing_digest(spark, source)}", write_partition
    )
