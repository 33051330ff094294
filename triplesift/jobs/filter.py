"""The third pipeline job: filter the graph by its stored scores and write it as N-Triples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplesift.functions.terms import SPO
from triplesift.operators import filters
from triplesift.operators.filters import FilterMode
from triplesift.sources.ntriples import write_ntriples
from triplesift.sources.run_folder import RunFolder, Stage


def filter_run(spark: SparkSession, root: str, mode: FilterMode | str) -> str:
    """Write the triples selected by ``mode`` under ``<root>/filter`` and return the output path."""
    mode = FilterMode.parse(mode)
    run = RunFolder(spark, root)
    folder = "filter/" + mode.name.lower().replace("_", "-")
    return run.write(
        folder, lambda path: write_ntriples(select_triples_by_mode(run, mode), path)
    )


def select_triples_by_mode(run: RunFolder, mode: FilterMode) -> DataFrame:
    """Return the ``(s, p, o)`` rows selected by ``mode``, reading only the tables it needs."""
    triples_df = run.read(Stage.TRIPLES)
    if mode is FilterMode.TRIPLES:
        return filters.high_triples(triples_df, run.read(Stage.TRIPLE_SCORES)).select(
            *SPO
        )
    terms_df = filters.high_terms(
        run.read(Stage.ENTITIES), run.read(Stage.ENTITY_SCORES)
    )
    return filters.filter_triples_by_terms(
        triples_df.select(*SPO), terms_df, mode.positions
    )
