"""Shared test helpers for building small graphs, running DuckDB queries and comparing tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triplesift.plans import skew
from triplesift.queries import catalog
from triplesift.sources.tables import SCHEMAS

TRIPLES = "s string, p string, o string"
CHANGES_SCHEMA = SCHEMAS["triple_changes"]
BASE_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


@contextmanager
def plans_for_huge_tables(spark: SparkSession) -> Iterator[None]:
    """Force large-table plans on small inputs: many partitions, salting and no broadcast joins."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        patch.multiple(skew, MIN_HOT_ROWS=3, SAMPLE_FRACTION=1.0),
    ):
        yield


def run_selected_queries(
    request, spark: SparkSession, tables_dir: str
) -> dict[str, Future]:
    """Concurrently run the query named by each selected test that uses the calling fixture."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in tests]

    def run_query(name: str) -> pa.Table:
        return catalog.QUERIES[name](spark, tables_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TRIPLES
) -> DataFrame:
    """Create a small DataFrame, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def iri(name: object) -> str:
    return f"<urn:{name}>"


def parse_triples(shorthand: str) -> list[tuple[str, ...]]:
    """``'apb bqc'`` stands for ``<urn:a> <urn:p> <urn:b>`` and ``<urn:b> <urn:q> <urn:c>``."""
    return [tuple(map(iri, token)) for token in shorthand.split()]


def make_change(
    change_id: int, minute: int | None, op: str | None, shorthand: str, delay: int = 0
) -> tuple:
    """Build a ``triple_changes`` row at ``BASE_TIME`` + ``minute``, logged ``delay`` minutes later."""
    changed_at = BASE_TIME + timedelta(minutes=minute or 0)
    logged_at = changed_at + timedelta(minutes=delay)
    terms = (None if letter == "?" else iri(letter) for letter in shorthand)
    return (
        change_id,
        logged_at,
        None if minute is None else changed_at,
        op,
        *terms,
        None,
    )


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return _sorted(zip(*(column.to_pylist() for column in _as_arrow(table).columns)))


def run_sql(tables_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual_rows = sorted_rows(actual)
    expected_rows = _sorted(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right), f"{left} instead of {right}"


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the column names, column types and rows match."""
    actual_table = _as_arrow(actual)
    assert _columns(actual_table) == _columns(
        expected
    ), f"{_columns(actual_table)} != {_columns(expected)}"
    assert_rows_equal(actual_table, sorted_rows(expected))


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _columns(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sorted(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float, non-list values first so that rounding errors cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            _normalize_value(value)
            for value in row
            if not isinstance(value, (float, list))
        ]
        return [
            (value is not None, str(type(value)), value) for value in exact_values
        ], repr(row)

    return sorted(map(tuple, rows), key=sort_key)


def _normalize_value(value: object) -> object:
    return value.timestamp() if isinstance(value, datetime) else value


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (float, int)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-13)
    return left == right
