"""Queries that read and write N-Triples and matrix text files."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplesift.jobs import load
from triplesift.plans.concurrency import run_concurrently
from triplesift.queries import sql
from triplesift.queries.common import write_dump_files, read_named_matrix
from triplesift.queries.outputs import output_path
from triplesift.sources.matrix_text import read_matrix_text, write_matrix_text
from triplesift.sources.ntriples import read_lines, write_ntriples
from triplesift.sources.tables import read_table


def ntriples_read(spark: SparkSession, tables: str) -> DataFrame:
    """Load the dump files into a table of canonical triples, quarantining malformed lines."""
    return load.load_files(
        spark, write_dump_files(spark, tables), output_path(spark, "load")
    )


NTRIPLES_READ_SQL = sql.build_statement(
    sql.STATEMENTS, "SELECT s, p, o FROM statements"
)


def ntriples_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Count the valid and malformed lines in each dump file, and quarantine the malformed ones."""
    lines = read_table(spark, tables, "dump_lines")
    return load.validate_lines(lines, output_path(spark, "quarantine"))


NTRIPLES_VALIDATE_SQL = sql.build_statement(
    sql.STATEMENTS,
    """
    SELECT file_name, count(*) AS n_lines,
      count(*) FILTER (kind = 'statement') AS n_statements,
      count(*) FILTER (kind = 'skipped') AS n_skipped,
      count(*) FILTER (kind = 'malformed') AS n_malformed,
      min(line_no) FILTER (kind = 'malformed') AS first_malformed
    FROM lines GROUP BY file_name
    """,
)


def ntriples_write(spark: SparkSession, tables: str) -> DataFrame:
    """Export the graph as N-Triples files, and return the lines that were written."""
    output_dir = output_path(spark, "export")
    write_ntriples(read_table(spark, tables, "triples"), output_dir)
    return read_lines(spark.read, output_dir).select("line_text")


NTRIPLES_WRITE_SQL = (
    "SELECT s || ' ' || p || ' ' || o || ' .' AS line_text FROM triples"
)


def matrix_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write matrices ``a`` and ``b`` to separate folders as ``i,j,value`` text, and read them back."""
    output_dir = output_path(spark, "matrices")

    def round_trip(name: str) -> DataFrame:
        write_matrix_text(
            read_named_matrix(spark, tables, name), f"{output_dir}/{name}"
        )
        cells = read_matrix_text(spark, f"{output_dir}/{name}")
        return cells.select(F.lit(name).alias("matrix_name"), *cells.columns)

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(round_trip, name) for name in "ab")),
    )


MATRIX_EXPORT_SQL = sql.build_statement(
    sql.MATRICES, "SELECT * FROM cells WHERE matrix_name IN ('a', 'b')"
)
