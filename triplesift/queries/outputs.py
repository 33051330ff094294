"""Output paths for the named queries: runs, exports, quarantined records and models."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from triplesift.plans.lineage import new_scratch_path
from triplesift.sources import files

_log = logging.getLogger(__name__)
_output_root: ContextVar[str | None] = ContextVar("output_root", default=None)


@contextmanager
def outputs_under(root: str | None) -> Iterator[None]:
    """Set the output root so that queries in this context write to ``<root>/<name>``."""
    token = _output_root.set(root)
    try:
        yield
    finally:
        _output_root.reset(token)


def output_path(spark: SparkSession, name: str) -> str:
    """Return a new output path: ``<root>/<name>``, or a scratch path if no root is set."""
    root = _output_root.get()
    path = f"{root.rstrip('/')}/{name}" if root else new_scratch_path(spark, name)
    if files.exists(spark, path):
        raise FileExistsError(f"{path} holds an earlier output")
    _log.info("writing %s to %s", name, path)
    return path
