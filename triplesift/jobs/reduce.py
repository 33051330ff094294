"""End-to-end pipeline from N-Triples files to reduced N-Triples graphs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession

from triplesift.jobs.filter import filter_run
from triplesift.jobs.generate import generate
from triplesift.jobs.rank import rank
from triplesift.operators.filters import FilterMode
from triplesift.operators.walk import DEFAULT_SETTINGS, WalkSettings
from triplesift.plans.concurrency import run_concurrently


def reduce_files(
    spark: SparkSession,
    source: str,
    root: str,
    modes: Iterable[FilterMode | str] = FilterMode,
    settings: WalkSettings = DEFAULT_SETTINGS,
    readable_codec: str | None = None,
) -> dict[FilterMode, str]:
    """Run the generate, rank and filter jobs, and return the output path for each mode.

    Each job reads only the persisted output of upstream jobs. Rerunning on the same root after an
    interruption reuses completed stages and rebuilds partially written ones. ``readable_codec``
    compresses the text copies of the matrices, which are otherwise larger than the source.
    """
    modes = list(dict.fromkeys(map(FilterMode.parse, modes)))
    generate(spark, source, root, readable_codec=readable_codec)
    rank(spark, root, settings)
    output_paths = run_concurrently(
        spark, *(partial(filter_run, spark, root, mode) for mode in modes)
    )
    return dict(zip(modes, output_paths))
