"""Sparse matrices in coordinate (COO) format as ``(i, j, val)``, and vectors as ``(i, val)``.

Indices are zero-based. Explicit zeros are treated like any other cell and are kept in results.
The operators expect one row per coordinate, which :func:`sum_duplicate_cells` ensures.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplesift.functions.numeric import float_divide
from triplesift.plans.sizing import with_accurate_size_stats
from triplesift.plans.skew import join_many, lookup


class Shape(NamedTuple):
    """The dimensions of a matrix."""

    n_rows: int
    n_cols: int


def sum_duplicate_cells(entries: DataFrame) -> DataFrame:
    """Drop null values and sum ``val``, grouping by all other columns."""
    keys = [name for name in entries.columns if name != "val"]
    return (
        entries.filter(F.col("val").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("val").alias("val"))
    )


def infer_shape(matrix: DataFrame) -> Shape:
    """Return the smallest shape that contains all cells."""
    return Shape(
        *matrix.agg(*(F.zeroifnull(F.max(index) + 1) for index in "ij")).first()
    )


def describe_matrix(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the dimensions and sparsity statistics of a matrix, or of one per ``by`` group."""
    return cells.groupBy(*by).agg(
        (F.max("i") + 1).alias("n_rows"),
        (F.max("j") + 1).alias("n_cols"),
        F.count("*").alias("n_cells"),
        F.count_distinct("i").alias("used_rows"),
        F.count_distinct("j").alias("used_cols"),
    )


def with_row_counts(entries: DataFrame, by: str) -> DataFrame:
    """Sum duplicate cells and add the ``n_rows`` of each cell's matrix, identified by ``by``."""
    non_null = entries.filter(F.col("val").isNotNull())
    row_counts = non_null.groupBy(by).agg((F.max("i") + 1).alias("n_rows"))
    return lookup(
        sum_duplicate_cells(entries), with_accurate_size_stats(row_counts), by
    )


def transpose(matrix: DataFrame) -> DataFrame:
    """Swap the row and column indices."""
    return matrix.withColumns({"i": F.col("j"), "j": F.col("i")})


def scale(matrix: DataFrame, factor: Column | float, into: str = "val") -> DataFrame:
    """Multiply every stored cell by a scalar."""
    return matrix.withColumn(into, F.col("val") * factor)


def divide_by_scalar(
    matrix: DataFrame, divisor: Column | float, into: str = "val"
) -> DataFrame:
    """Divide every stored cell by a scalar. Dividing by 0 gives infinity or NaN."""
    return matrix.withColumn(into, float_divide(F.col("val"), F.lit(divisor)))


def add(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    left_shape: Shape | None = None,
    right_shape: Shape | None = None,
) -> DataFrame:
    """Add two matrices of the same shape. Shapes are inferred if not provided.

    ``'inner'`` keeps only the cells stored in both matrices. ``'outer'`` gives the standard sum.
    """
    if how not in ("inner", "outer"):
        raise ValueError(f"how must be 'inner' or 'outer', not {how!r}")
    left_shape = left_shape or infer_shape(left)
    right_shape = right_shape or infer_shape(right)
    if left_shape != right_shape:
        raise ValueError(
            f"cannot add matrices of different shapes: {left_shape}, {right_shape}"
        )
    joined = left.join(right.withColumnRenamed("val", "other"), ["i", "j"], how)
    return joined.select(
        "i", "j", (F.zeroifnull("val") + F.zeroifnull("other")).alias("val")
    )


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the matrix product, salting skewed columns of ``left`` and rows of ``right``."""
    terms = join_many(
        left.select("i", F.col("j").alias("k"), "val"),
        right.select(F.col("i").alias("k"), "j", F.col("val").alias("other")),
        "k",
    )
    return terms.groupBy("i", "j").agg(
        F.sum(F.col("val") * F.col("other")).alias("val")
    )


def multiply_by_reciprocal(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply ``left`` by the element-wise reciprocal of the stored cells of ``right``."""
    return multiply(
        left, right.withColumn("val", float_divide(F.lit(1.0), F.col("val")))
    )


def multiply_vector(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """Multiply a matrix by a column vector."""
    terms = lookup(matrix, vector.select("i", "val").toDF("j", "other"), "j")
    return terms.groupBy("i").agg(F.sum(F.col("val") * F.col("other")).alias("val"))


def row_normalize(matrix: DataFrame) -> DataFrame:
    """Divide the absolute value of each non-zero cell by the L1 norm of its row."""
    weights = matrix.filter(F.col("val") != 0).select(
        "i", "j", F.abs("val").alias("val")
    )
    totals = weights.groupBy("i").agg(F.sum("val").alias("total"))
    normalized = (F.col("val") / F.col("total")).alias("val")
    return lookup(weights, totals, "i").select("i", "j", normalized)


def gram_matrix(matrix: DataFrame) -> DataFrame:
    """Return the upper triangle of ``A^T A``, with overlap counts and cosine similarities.

    Column norms are joined before the multiplication, while the table is still small.
    """
    norms = matrix.groupBy("j").agg(
        F.sqrt(F.sum(F.col("val") * F.col("val"))).alias("length")
    )
    terms = _transpose_product_terms(lookup(matrix, norms, "j"))
    products = terms.groupBy("left_j", "right_j").agg(
        F.count("*").alias("n_common"),
        F.sum(F.col("left_val") * F.col("right_val")).alias("product"),
        F.max(F.col("left_length") * F.col("right_length")).alias("lengths"),
    )
    return products.withColumn("cosine", F.try_divide("product", "lengths")).drop(
        "lengths"
    )


def column_distances(matrix: DataFrame) -> DataFrame:
    """Return the Euclidean distance between overlapping columns, over their common rows."""
    terms = _transpose_product_terms(matrix).filter(F.col("left_j") != F.col("right_j"))
    return terms.groupBy("left_j", "right_j").agg(
        F.count("*").alias("n_common"),
        _euclidean_distance_expr("left_val", "right_val"),
    )


def euclidean_distance(left: DataFrame, right: DataFrame) -> float:
    """Return the Euclidean distance between two vectors, over the indices stored in both."""
    joined = left.join(right.withColumnRenamed("val", "other"), "i")
    return joined.agg(_euclidean_distance_expr("val", "other")).first()[0] or 0.0


def constant_vector(spark: SparkSession, length: int, value: float) -> DataFrame:
    """Create a vector with the same value at every index."""
    return spark.range(length).select(
        F.col("id").alias("i"), F.lit(float(value)).alias("val")
    )


def vector_scores(vector: DataFrame) -> DataFrame:
    """Convert a vector or single-column matrix to ``(id, score)`` rows."""
    return vector.drop("j").withColumnsRenamed({"i": "id", "val": "score"})


def _transpose_product_terms(matrix: DataFrame) -> DataFrame:
    """Self-join on the row index to get the terms of ``A^T A`` on and above the diagonal."""
    left, right = (
        matrix.toDF(
            *(name if name == "i" else f"{side}_{name}" for name in matrix.columns)
        )
        for side in ("left", "right")
    )
    return join_many(left, right, "i").filter(F.col("left_j") <= F.col("right_j"))


def _euclidean_distance_expr(left: str, right: str) -> Column:
    difference = F.col(left) - F.col(right)
    return F.sqrt(F.sum(difference * difference)).alias("distance")
