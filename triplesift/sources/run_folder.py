"""Storage for the stage outputs shared by the generate, rank and filter jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from triplesift.plans.concurrency import run_concurrently
from triplesift.plans.lineage import COMPACT_CODEC
from triplesift.sources import files
from triplesift.sources.matrix_text import MATRIX_SCHEMA


class Stage(Enum):
    """A Parquet output of a run, defined by its folder under the run root and its schema."""

    STATEMENTS = ("triples", "s string, p string, o string")
    TRIPLES = (
        "entities/triples",
        "triple_id long, s string, p string, o string, copies long",
    )
    ENTITIES = ("entities/nodes", "entity_id long, term string, degree long")
    W = ("matrices/w", MATRIX_SCHEMA)
    F = ("matrices/f", MATRIX_SCHEMA)
    ENTITY_SCORES = ("dist/s_n", "entity_id long, score double")
    TRIPLE_SCORES = ("dist/s_t", "triple_id long, score double")
    RANK_SUMMARY = ("dist/summary", "iterations int, converged boolean")
    MALFORMED = ("malformed", "file_name string, line_text string")

    def __init__(self, folder: str, schema: str) -> None:
        self.folder = folder
        self.schema = schema


@dataclass(frozen=True)
class RunFolder:
    """The stage outputs of one run. Each stage is written once, so restarts are idempotent."""

    spark: SparkSession
    root: str

    def path(self, folder: str) -> str:
        """Return the full path of ``folder`` under the run root."""
        return f"{self.root.rstrip('/')}/{folder}"

    def has(self, stage: Stage) -> bool:
        """Return whether the stage output is complete."""
        return files.is_write_complete(self.spark, self.path(stage.folder))

    def require(self, *stages: Stage) -> None:
        """Raise ``FileNotFoundError`` unless all the given stages are complete."""
        missing = [stage.folder for stage in stages if not self.has(stage)]
        if missing:
            raise FileNotFoundError(f"{self.root} has no finished {', '.join(missing)}")

    def read(self, stage: Stage) -> DataFrame:
        """Read a completed stage with its declared schema."""
        self.require(stage)
        return self.spark.read.schema(stage.schema).parquet(self.path(stage.folder))

    def build(self, stage: Stage, compute: Callable[[], DataFrame]) -> DataFrame:
        """Compute and write a stage unless it is already complete, then read it back."""
        self.write(stage.folder, lambda path: _write_table(compute(), path))
        return self.read(stage)

    def save(self, tables: Mapping[Stage, DataFrame]) -> None:
        """Write the given stages concurrently, skipping any that are already complete."""
        write_tasks = (
            partial(self.write, stage.folder, partial(_write_table, rows))
            for stage, rows in tables.items()
        )
        run_concurrently(self.spark, *write_tasks)

    def write(self, folder: str, write: Callable[[str], None]) -> str:
        """Call ``write`` on the folder's full path unless it is complete, and return that path."""
        path = self.path(folder)
        files.write_once(self.spark, path, write)
        return path

    def pin(self, name: str, value: str) -> None:
        """Persist a run argument, raising ``ValueError`` if it differs from the stored value."""
        path = self.path(f"arguments/{name}")
        if not files.exists(self.spark, path):
            files.write_text_atomic(self.spark, path, value)
        elif (stored_value := files.read_text_file(self.spark, path)) != value:
            raise ValueError(
                f"{self.root} was started with {name} {stored_value}, not {value}"
            )


def _write_table(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path, compression=COMPACT_CODEC)
