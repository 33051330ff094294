"""Registry of queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from triplesift.queries import (
    estimates,
    formats,
    matrices,
    models,
    rankings,
    reports,
    runs,
    selections,
    streams,
    structure,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    runs,
    formats,
    structure,
    matrices,
    rankings,
    selections,
    reports,
    updates,
    streams,
    estimates,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB statement for a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)


def get_query_summary(name: str) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
