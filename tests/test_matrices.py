"""Tests for sparse and dense matrix algebra."""

from __future__ import annotations

from math import inf, nan, sqrt

import numpy as np
import pytest

from tests.support import assert_rows_equal, create_df, sorted_rows
from triplesift.operators import sparse
from triplesift.operators.sparse import Shape
from triplesift.sources.matrix_text import (
    MATRIX_SCHEMA,
    read_matrix_text,
    write_matrix_text,
)

A = [(0, 0, 1.0), (0, 1, 2.0), (1, 1, 3.0)]
B = [(0, 0, 4.0), (1, 0, 5.0), (1, 1, 8.0)]
VECTOR_SCHEMA = "i long, val double"
ROW_MATRIX_SCHEMA = "i long, vals array<double>"


@pytest.fixture
def matrix(spark):
    return lambda cells: create_df(spark, cells, MATRIX_SCHEMA)


def nonzero_entries(array: np.ndarray) -> list[tuple]:
    return [(int(i), int(j), float(array[i, j])) for i, j in zip(*np.nonzero(array))]


def test_sums_duplicate_cells_and_drops_nulls(matrix):
    entries = [
        (0, 0, 1.0),
        (0, 0, 1.0),
        (0, 1, 2.0),
        (0, 1, -2.0),
        (1, 1, None),
        (0, 0, None),
    ]
    assert_rows_equal(
        sparse.sum_duplicate_cells(matrix(entries)), [(0, 0, 2.0), (0, 1, 0.0)]
    )


def test_multiply(matrix):
    expected = [(0, 0, 14.0), (0, 1, 16.0), (1, 0, 15.0), (1, 1, 24.0)]
    assert_rows_equal(sparse.multiply(matrix(A), matrix(B)), expected)


def test_multiply_keeps_cells_that_sum_to_zero(matrix):
    left = matrix([(0, 0, 1.0), (0, 1, 1.0)])
    right = matrix([(0, 0, 2.0), (1, 0, -2.0)])
    assert_rows_equal(sparse.multiply(left, right), [(0, 0, 0.0)])


@pytest.mark.usefixtures("as_if_huge")
def test_multiply_with_skewed_rows_and_columns_matches_numpy(matrix):
    rng = np.random.default_rng(1)
    a, b = (rng.random((30, 30)) * (rng.random((30, 30)) < 0.05) for _ in range(2))
    a[:, 3], b[4, :] = 1.5, 2.5
    left = matrix(nonzero_entries(a))
    right = matrix(nonzero_entries(b))
    assert_rows_equal(sparse.multiply(left, right), nonzero_entries(a @ b))
    transposed_product = sparse.multiply(
        sparse.transpose(right), sparse.transpose(left)
    )
    assert_rows_equal(transposed_product, nonzero_entries((a @ b).T))


def test_add_with_inner_and_outer_join(matrix):
    assert_rows_equal(sparse.add(matrix(A), matrix(B)), [(0, 0, 5.0), (1, 1, 11.0)])
    expected_outer = [(0, 0, 5.0), (0, 1, 2.0), (1, 0, 5.0), (1, 1, 11.0)]
    assert_rows_equal(sparse.add(matrix(A), matrix(B), "outer"), expected_outer)


@pytest.mark.parametrize("extra", [(2, 0, 1.0), (0, 2, 1.0)])
def test_add_requires_equal_shapes(matrix, extra):
    larger = matrix([*B, extra])
    with pytest.raises(ValueError, match="different shapes"):
        sparse.add(matrix(A), larger)
    assert sparse.add(matrix(A), larger, "outer", Shape(3, 3), Shape(3, 3)).count() == 5


def test_multiply_by_reciprocal(matrix):
    expected = [(0, 0, 0.65), (0, 1, 0.25), (1, 0, 0.6), (1, 1, 0.375)]
    assert_rows_equal(sparse.multiply_by_reciprocal(matrix(A), matrix(B)), expected)


def test_division_by_zero_returns_inf_or_nan(matrix):
    column = matrix([(0, 0, 2.0), (1, 0, -2.0), (2, 0, 0.0)])
    expected = [(0, 0, inf), (1, 0, -inf), (2, 0, nan)]
    assert_rows_equal(sparse.divide_by_scalar(column, 0), expected)
    assert_rows_equal(
        sparse.multiply_by_reciprocal(column, matrix([(0, 0, -0.0)])), expected
    )


def test_row_normalize_uses_absolute_values(matrix):
    cells = matrix([(0, 0, -1.0), (0, 1, 3.0), (0, 2, 0.0), (1, 1, 0.0)])
    assert_rows_equal(sparse.row_normalize(cells), [(0, 0, 0.25), (0, 1, 0.75)])


def test_cosine_similarity_is_null_for_zero_column(matrix):
    cells = matrix([(0, 0, 3.0), (1, 0, 4.0), (0, 1, 0.0)])
    expected = [(0, 0, 2, 25.0, 1.0), (0, 1, 1, 0.0, None), (1, 1, 1, 0.0, None)]
    assert_rows_equal(sparse.gram_matrix(cells), expected)


def test_euclidean_distance_joins_on_index_not_row_order(spark):
    left = create_df(spark, [(0, 4.0), (1, -8.0), (2, -9.0), (3, 100.0)], VECTOR_SCHEMA)
    right = create_df(spark, [(2, -5.0), (0, 2.0), (1, -3.0)], VECTOR_SCHEMA)
    assert sparse.euclidean_distance(left, right) == pytest.approx(sqrt(45))


def test_empty_matrix_has_zero_shape(matrix):
    assert sparse.infer_shape(matrix([])) == Shape(0, 0)


def test_text_round_trip_is_lossless(spark, matrix, tmp_path):
    values = [0.0, -1 / 3, 5e-324, 1.7976931348623157e308, 0.1 + 0.2, 2e23, inf, -inf]
    cells = [(2**62 + n, n, value) for n, value in enumerate(values)]
    write_matrix_text(matrix(cells), str(tmp_path / "text"))
    assert sorted_rows(read_matrix_text(spark, str(tmp_path / "text"))) == cells
