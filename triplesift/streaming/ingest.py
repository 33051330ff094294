"""Incrementally ingest N-Triples files into a table of triple counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplesift.functions.terms import SPO
from triplesift.plans.concurrency import run_concurrently
from triplesift.sources import ntriples
from triplesift.sources.run_folder import Stage
from triplesift.sources.versioned import BatchTable, UpsertTable
from triplesift.streaming.runner import for_each_batch


class TripleIngest:
    """Maintains running ``(s, p, o, copies, n_files)`` totals, usable as generate job input."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        schema = "s string, p string, o string, copies long, n_files long"
        self.triples = UpsertTable(spark, f"{root}/triples", schema, SPO)
        self.malformed = BatchTable(spark, f"{root}/malformed", Stage.MALFORMED.schema)

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start ingesting ``(file_name, line_text)`` rows. A file must not span micro-batches."""
        parsed = ntriples.clear_valid_line_text(ntriples.parse_lines(lines))
        return for_each_batch(parsed, self._add, self.root, every)

    def read(self) -> DataFrame:
        """Return the triples with their current counts."""
        return self.triples.read()

    def _add(self, parsed: DataFrame, batch_id: int) -> None:
        statements = ntriples.filter_statements(parsed)
        counts_per_file = (
            statements.groupBy(*SPO, "file_name")
            .count()
            .select(*SPO, "count", F.lit(1))
        )
        totals = (
            self.triples.read(before=batch_id, matching=statements)
            .union(counts_per_file)
            .groupBy(*SPO)
            .agg(F.sum("copies").alias("copies"), F.sum("n_files").alias("n_files"))
        )
        run_concurrently(
            parsed.sparkSession,
            lambda: self.triples.write(batch_id, totals),
            lambda: self.malformed.write(
                batch_id, ntriples.filter_malformed_lines(parsed)
            ),
        )
