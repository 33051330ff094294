"""Tests that each query with reference SQL returns the same result as that SQL."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_tables_equal,
    plans_for_huge_tables,
    sorted_rows,
    run_selected_queries,
    run_sql,
)
from triplesift.queries import catalog, streams

QUERIES_WITH_SQL = [name for name in catalog.QUERIES if catalog.get_reference_sql(name)]


@pytest.fixture(scope="module")
def plain_results(request, spark, small_tables):
    return run_selected_queries(request, spark, small_tables)


@pytest.fixture(scope="module")
def salted_results(request, spark, small_tables):
    with plans_for_huge_tables(spark):
        return run_selected_queries(request, spark, small_tables)


def assert_query_matches_sql(results, tables_dir: str, name: str) -> None:
    expected = run_sql(tables_dir, catalog.get_reference_sql(name))
    assert expected.num_rows > 0
    assert_tables_equal(results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(plain_results, small_tables, name):
    assert_query_matches_sql(plain_results, small_tables, name)


def test_streamed_terms_get_unique_ids_above_max_stored_id(spark, small_tables):
    new_entities = streams.stream_new_entities(spark, small_tables)
    assert_tables_equal(
        new_entities.drop("entity_id"), run_sql(small_tables, streams.NEW_TERMS_SQL)
    )
    ids = sorted_rows(new_entities.select("entity_id"))
    (max_stored_id,) = sorted_rows(
        run_sql(small_tables, "SELECT max(entity_id) FROM stored_entities")
    )
    assert len(set(ids)) == len(ids)
    assert min(ids) > max_stored_id


def test_every_query_has_a_summary():
    assert all(
        catalog.get_query_summary(name).endswith(".") for name in catalog.QUERIES
    )
