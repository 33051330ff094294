"""Schemas and readers for the Parquet input tables of the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "dump_lines": "file_name string, line_no long, line_text string",
    "triples": "s string, p string, o string, dataset string",
    "triple_changes": (
        "change_id long, logged_at timestamp, changed_at timestamp, op string, "
        "s string, p string, o string, dataset string"
    ),
    "stored_triples": "triple_id long, s string, p string, o string",
    "stored_entities": "entity_id long, term string",
    "stored_triple_scores": "triple_id long, score double",
    "stored_entity_scores": "entity_id long, score double",
    "topic_terms": "topic string, term string",
    "matrix_cells": "i long, j long, val double, matrix_name string",
    "vector_cells": "i long, vector_no int, val double",
    "dense_rows": "i long, matrix_id long, vals array<double>",
}

# Predicate IRIs with special semantics in these tables.
TYPE = "<http://vocab.example/type>"
LABEL = "<http://vocab.example/label>"
SAME_AS = "<http://vocab.example/sameAs>"
SUB_CLASS_OF = "<http://vocab.example/subClassOf>"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of part files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``folder``, in the order given."""
    return [read_table(spark, folder, name) for name in names]
