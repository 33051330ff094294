"""Tests for queries on edge cases: nulls, duplicates, ties, negative scores, large IDs and empty tables."""

from __future__ import annotations

import pytest

from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import (
    assert_tables_equal,
    create_df,
    sorted_rows,
    run_selected_queries,
    run_sql,
)
from triplesift.operators import filters
from triplesift.queries import catalog, formats, matrices, reports, selections

_SHORT_JOBS = {module.__name__ for module in (formats, matrices, reports, selections)}


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def odd_results(request, spark, odd):
    return run_selected_queries(request, spark, odd)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty):
    return run_selected_queries(request, spark, empty)


@pytest.mark.parametrize("name", catalog.QUERIES)
def test_query_handles_empty_tables(empty_results, empty, name):
    result = empty_results[name].result()
    if catalog.get_reference_sql(name):
        assert_tables_equal(result, run_sql(empty, catalog.get_reference_sql(name)))
    else:
        assert sorted_rows(result) == (
            [(True, None, 0, 0, 0)] if name == "approx_graph_counts" else []
        )


@pytest.mark.parametrize("score", [0.1, -0.7, 0.0])
def test_filter_above_mean_is_empty_when_all_scores_are_equal(spark, score):
    assert filters.filter_above_mean(
        create_df(spark, [(score,)] * 10, "score double").coalesce(1)
    ).isEmpty()
