"""Validate an N-Triples dump or load it into a table, without running the generate job."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from triplesift.functions.terms import SPO
from triplesift.plans.concurrency import run_concurrently
from triplesift.plans.lineage import checkpoint
from triplesift.sources import ntriples
from triplesift.sources.run_folder import RunFolder, Stage


def load_files(
    spark: SparkSession, source: str, root: str, *, strict: bool = False
) -> DataFrame:
    """Load the statements under ``source`` into the Parquet table ``<root>/triples``.

    Malformed lines are written unchanged to ``<root>/malformed``, or fail the job if ``strict``.
    """
    run = RunFolder(spark, root)
    ingest_source(
        run, source, Stage.STATEMENTS, lambda triples_df: triples_df, strict=strict
    )
    return run.read(Stage.STATEMENTS)


def ingest_source(
    run: RunFolder,
    source: str,
    stage: Stage,
    transform: Callable[[DataFrame], DataFrame],
    *,
    strict: bool,
    **options: bool,
) -> None:
    """Parse ``source`` once, then write its malformed lines and build ``stage`` from its triples.

    The run is pinned to the current source files and options. Resuming with different ones is
    rejected, because the completed stages would be inconsistent with them.
    """
    run.pin("source", source.rstrip("/"))
    run.pin("options", json.dumps(options | {"strict": strict}, sort_keys=True))
    run.pin("files", ntriples.listing_digest(run.spark, source))
    if run.has(stage) and run.has(Stage.MALFORMED):
        return
    with ntriples.parsed_dump(run.spark, source, strict=strict) as (
        triples_df,
        malformed_df,
    ):
        run_concurrently(
            run.spark,
            lambda: run.build(stage, lambda: transform(triples_df)),
            lambda: run.build(Stage.MALFORMED, lambda: malformed_df),
        )


def validate_lines(lines_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Write malformed lines to a new quarantine table and return line counts per file.

    ``lines_df`` has ``file_name``, ``line_no`` and ``line_text``. Each line is parsed only once.
    """
    parsed_df = checkpoint(
        ntriples.clear_valid_line_text(ntriples.parse_lines(lines_df)).drop(*SPO)
    )
    ntriples.filter_malformed_lines(parsed_df).write.parquet(quarantine_path)
    return ntriples.build_line_report(parsed_df)
