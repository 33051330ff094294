"""Shared query helpers for staging tables as text files or run folders, and exporting results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplesift.operators.dictionaries import decode_scores
from triplesift.operators.sparse import sum_duplicate_cells
from triplesift.plans.lineage import checkpoint, new_scratch_path
from triplesift.queries.outputs import output_path
from triplesift.sources.ntriples import write_dump, write_ntriples
from triplesift.sources.run_folder import RunFolder, Stage
from triplesift.sources.tables import read_table, read_tables

STORED_TABLES = {
    Stage.TRIPLES: "stored_triples",
    Stage.ENTITIES: "stored_entities",
    Stage.TRIPLE_SCORES: "stored_triple_scores",
    Stage.ENTITY_SCORES: "stored_entity_scores",
}


def create_run(spark: SparkSession) -> RunFolder:
    """Create an empty run in the shared folder."""
    return RunFolder(spark, output_path(spark, "run"))


def create_stored_run(
    spark: SparkSession, tables_dir: str, *stages: Stage
) -> RunFolder:
    """Create a run populated with the stored tables of the given stages."""
    run = create_run(spark)
    run.save(
        {stage: read_table(spark, tables_dir, STORED_TABLES[stage]) for stage in stages}
    )
    return run


def write_dump_files(
    spark: SparkSession, tables_dir: str, compression: str | None = None
) -> str:
    """Write ``dump_lines`` as N-Triples files to a new folder and return its path."""
    dump_dir = new_scratch_path(spark, "dump")
    write_dump(
        read_table(spark, tables_dir, "dump_lines"), dump_dir, compression=compression
    )
    return dump_dir


def read_scored_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``(triple_id, s, p, o, score)`` from the stored run."""
    return decode_scores(
        *read_tables(spark, tables_dir, "stored_triple_scores", "stored_triples")
    )


def read_scored_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``(entity_id, term, score)`` from the stored run."""
    return decode_scores(
        *read_tables(spark, tables_dir, "stored_entity_scores", "stored_entities")
    )


def read_named_matrix(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the ``(i, j, val)`` cells of one matrix from ``matrix_cells``, summing duplicates."""
    entries = read_table(spark, tables_dir, "matrix_cells").filter(
        F.col("matrix_name") == name
    )
    return sum_duplicate_cells(entries.drop("matrix_name"))


def export_triples(triples: DataFrame, label: str) -> DataFrame:
    """Write triples to a new folder of N-Triples files, and return them without recomputation."""
    triples = checkpoint(triples)
    write_ntriples(triples, output_path(triples.sparkSession, label))
    return triples
