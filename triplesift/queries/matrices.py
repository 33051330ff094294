"""Sparse and dense matrix algebra on ``matrix_cells``, ``vector_cells`` and ``dense_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplesift.operators import dense, sparse
from triplesift.operators.ranking import rank_matrix
from triplesift.operators.sparse import Shape
from triplesift.operators.triples import distinct_entities
from triplesift.operators.walk import DEFAULT_SETTINGS
from triplesift.queries import sql
from triplesift.queries.common import read_named_matrix
from triplesift.sources.tables import read_table

DENSE_WIDTH = 16
N_VECTORS = 6

_COMPLETE_ROWS = f"""
complete AS (
  SELECT matrix_id, i, generate_subscripts(vals, 1) - 1 AS j, unnest(vals) AS val FROM dense_rows
  WHERE len(vals) = {DENSE_WIDTH} AND list_count(vals) = {DENSE_WIDTH})
"""


def matrix_multiply(spark: SparkSession, tables: str) -> DataFrame:
    """Multiply the sparse matrices ``a`` and ``b``."""
    return sparse.multiply(
        read_named_matrix(spark, tables, "a"), read_named_matrix(spark, tables, "b")
    )


MATRIX_MULTIPLY_SQL = sql.build_statement(
    sql.MATRICES,
    "SELECT a.i, b.j, sum(a.val * b.val) AS val FROM a JOIN b ON a.j = b.i GROUP BY ALL",
)


def matrix_vector(spark: SparkSession, tables: str) -> DataFrame:
    """Multiply matrix ``a`` by vector 0."""
    entries = read_table(spark, tables, "vector_cells").filter(F.col("vector_no") == 0)
    vector = sparse.sum_duplicate_cells(entries.drop("vector_no"))
    return sparse.multiply_vector(read_named_matrix(spark, tables, "a"), vector)


MATRIX_VECTOR_SQL = sql.build_statement(
    sql.MATRICES,
    sql.VECTORS,
    """
    SELECT a.i, sum(a.val * x.val) AS val
    FROM a JOIN vectors x ON a.j = x.i AND x.vector_no = 0 GROUP BY ALL
    """,
)


def matrix_add(spark: SparkSession, tables: str) -> DataFrame:
    """Add ``a`` and ``b``, keeping only cells present in both (inner join)."""
    return _add(spark, tables, "inner")


MATRIX_ADD_SQL = sql.build_statement(
    sql.MATRICES, "SELECT i, j, a.val + b.val AS val FROM a JOIN b USING (i, j)"
)


def matrix_add_outer(spark: SparkSession, tables: str) -> DataFrame:
    """Add ``a`` and ``b``, treating missing cells as zero (full outer join)."""
    return _add(spark, tables, "outer")


MATRIX_ADD_OUTER_SQL = sql.build_statement(
    sql.MATRICES,
    "SELECT i, j, sum(val) AS val FROM (FROM a UNION ALL FROM b) GROUP BY ALL",
)


def matrix_divide(spark: SparkSession, tables: str) -> DataFrame:
    """Multiply ``a`` by the element-wise reciprocal of ``b``."""
    a, b = (read_named_matrix(spark, tables, name) for name in "ab")
    return sparse.multiply_by_reciprocal(a, b)


MATRIX_DIVIDE_SQL = sql.build_statement(
    sql.MATRICES,
    """
    SELECT a.i, b.j, sum(a.val * if(b.val = 0, 'inf'::DOUBLE, 1 / b.val)) AS val
    FROM a JOIN b ON a.j = b.i GROUP BY ALL
    """,
)


def matrix_scale(spark: SparkSession, tables: str) -> DataFrame:
    """Multiply each matrix by the damping factor and, separately, divide it by its row count."""
    cells = sparse.with_row_counts(
        read_table(spark, tables, "matrix_cells"), by="matrix_name"
    )
    cells = sparse.scale(cells, DEFAULT_SETTINGS.damping, into="multiplied")
    cells = sparse.divide_by_scalar(cells, F.col("n_rows"), into="divided")
    return cells.select("matrix_name", "i", "j", "multiplied", "divided")


MATRIX_SCALE_SQL = sql.build_statement(
    sql.MATRICES,
    """
    SELECT matrix_name, i, j, val * 0.85 AS multiplied,
      val / (max(i) OVER (PARTITION BY matrix_name) + 1) AS divided
    FROM cells
    """,
)


def matrix_divide_scalar(spark: SparkSession, tables: str) -> DataFrame:
    """Divide every matrix by the maximum column count across all matrices."""
    entries = read_table(spark, tables, "matrix_cells")
    cells = sparse.sum_duplicate_cells(entries).select("matrix_name", "i", "j", "val")
    return sparse.divide_by_scalar(
        cells, sparse.infer_shape(entries.dropna(subset="val")).n_cols
    )


MATRIX_DIVIDE_SCALAR_SQL = sql.build_statement(
    sql.MATRICES,
    "SELECT matrix_name, i, j, val / (SELECT max(j) + 1 FROM cells) AS val FROM cells",
)


def matrix_transpose(spark: SparkSession, tables: str) -> DataFrame:
    """Transpose each sparse matrix."""
    cells = sparse.sum_duplicate_cells(read_table(spark, tables, "matrix_cells"))
    return sparse.transpose(cells).select("matrix_name", "i", "j", "val")


MATRIX_TRANSPOSE_SQL = sql.build_statement(
    sql.MATRICES, "SELECT matrix_name, cells.j AS i, cells.i AS j, val FROM cells"
)


def matrix_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Return each matrix's shape and sparsity statistics, for validating operands before use."""
    cells = sparse.sum_duplicate_cells(read_table(spark, tables, "matrix_cells"))
    return sparse.describe_matrix(cells, by=["matrix_name"])


MATRIX_SHAPE_SQL = sql.build_statement(
    sql.MATRICES,
    """
    SELECT matrix_name, max(i) + 1 AS n_rows, max(j) + 1 AS n_cols, count(*) AS n_cells,
      count(DISTINCT i) AS used_rows, count(DISTINCT j) AS used_cols
    FROM cells GROUP BY matrix_name
    """,
)


def row_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Convert ``a`` to a transition matrix by L1-normalizing the absolute values in each row."""
    return sparse.row_normalize(read_named_matrix(spark, tables, "a"))


ROW_NORMALIZE_SQL = sql.build_statement(
    sql.MATRICES,
    "SELECT i, j, abs(val) / sum(abs(val)) OVER (PARTITION BY i) AS val FROM a WHERE a.val <> 0",
)


def matrix_gram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute overlap, dot product and cosine similarity for columns of ``a`` that share a row."""
    return sparse.gram_matrix(read_named_matrix(spark, tables, "a"))


MATRIX_GRAM_SQL = sql.build_statement(
    sql.MATRICES,
    "measured AS (SELECT *, sqrt(sum(val * val) OVER (PARTITION BY j)) AS length FROM a)",
    """
    SELECT x.j AS left_j, y.j AS right_j, count(*) AS n_common, sum(x.val * y.val) AS product,
      sum(x.val * y.val) / nullif(max(x.length * y.length), 0) AS cosine
    FROM measured x JOIN measured y ON x.i = y.i AND x.j <= y.j GROUP BY x.j, y.j
    """,
)


def matrix_damped_walk(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the indices of matrix ``a`` with a damped random walk (PageRank)."""
    ranking = rank_matrix(read_named_matrix(spark, tables, "a"))
    return ranking.scores.toDF("i", "score").withColumn(
        "iterations", F.lit(ranking.iterations)
    )


MATRIX_DAMPED_WALK_SQL = sql.build_statement(
    sql.MATRICES,
    f"moves AS MATERIALIZED ({ROW_NORMALIZE_SQL})",
    """
    nodes AS (
      SELECT i, i NOT IN (SELECT i FROM moves) AS dead_end, count(*) OVER () AS n
      FROM (SELECT i FROM a UNION SELECT j FROM a))
    """,
    """
    steps(step, i, dead_end, n, score, distance) AS (
      SELECT 0, i, dead_end, n, 1 / n, 'inf'::DOUBLE FROM nodes
      UNION ALL
      SELECT step + 1, i, dead_end, n, stepped, sqrt(sum((stepped - score) ** 2) OVER ())
      FROM (
        SELECT *, 0.85 * (coalesce(moved, 0) + sum(if(dead_end, score, 0)) OVER () / n) + 0.15 / n
          AS stepped
        FROM steps LEFT JOIN (
          SELECT j AS i, sum(score * val) AS moved FROM steps JOIN moves USING (i) GROUP BY j
        ) USING (i)
        WHERE distance > 0.001 AND step < 1000))
    """,
    "SELECT i, score, step AS iterations FROM steps QUALIFY step = max(step) OVER ()",
)


def euclidean_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise Euclidean distances, using only the indices present in both vectors."""
    cells = sparse.sum_duplicate_cells(_read_vectors_as_columns(spark, tables))
    return sparse.column_distances(cells).toDF(
        "left_no", "right_no", "n_common", "distance"
    )


EUCLIDEAN_DISTANCE_SQL = sql.build_statement(
    sql.VECTORS,
    """
    SELECT x.vector_no AS left_no, y.vector_no AS right_no, count(*) AS n_common,
      sqrt(sum((x.val - y.val) ** 2)) AS distance
    FROM vectors x JOIN vectors y ON x.i = y.i AND x.vector_no < y.vector_no GROUP BY ALL
    """,
)


def vector_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each vector to the ``(id, score)`` schema expected by the filters."""
    return sparse.vector_scores(
        sparse.sum_duplicate_cells(read_table(spark, tables, "vector_cells"))
    )


VECTOR_SCORES_SQL = sql.build_statement(
    sql.VECTORS, "SELECT i AS id, vector_no, val AS score FROM vectors"
)


def constant_vector(spark: SparkSession, tables: str) -> DataFrame:
    """Return the uniform distribution over entities, which is the walk's teleport vector."""
    n_entities = distinct_entities(read_table(spark, tables, "triples")).count()
    return sparse.constant_vector(spark, n_entities, 1 / max(n_entities, 1))


CONSTANT_VECTOR_SQL = sql.build_statement(
    sql.OCCURRENCES,
    "size AS (SELECT count(DISTINCT term) AS n FROM occurrences)",
    "SELECT unnest(range(n)) AS i, 1 / n AS val FROM size",
)


def dense_scale(spark: SparkSession, tables: str) -> DataFrame:
    """Multiply every dense row by the damping factor."""
    dense_rows = read_table(spark, tables, "dense_rows").select("i", "vals")
    return dense.scale(dense_rows, DEFAULT_SETTINGS.damping)


DENSE_SCALE_SQL = (
    "SELECT i, list_transform(vals, lambda val: val * 0.85) AS vals FROM dense_rows"
)


def dense_to_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Explode dense rows into ``(i, j, val)`` cells for the sparse operators."""
    return dense.to_cells(read_table(spark, tables, "dense_rows"))


DENSE_TO_CELLS_SQL = """
SELECT i, generate_subscripts(vals, 1) - 1 AS j, unnest(vals) AS val FROM dense_rows
"""


def cells_to_dense(spark: SparkSession, tables: str) -> DataFrame:
    """Build a dense matrix with the six sparse vectors as columns, filling missing cells with 0."""
    return dense.from_cells(_read_vectors_as_columns(spark, tables), N_VECTORS)


CELLS_TO_DENSE_SQL = sql.build_statement(
    sql.VECTORS,
    f"""
    SELECT i, list_transform(range({N_VECTORS}), lambda k: coalesce(stored[k], 0)) AS vals
    FROM (SELECT i, map(list(vector_no), list(val)) AS stored FROM vectors
          WHERE vector_no >= 0 AND vector_no < {N_VECTORS} GROUP BY i)
    """,
)


def dense_transpose(spark: SparkSession, tables: str) -> DataFrame:
    """Transpose each dense matrix, dropping rows that have nulls or the wrong length."""
    complete_rows = dense.complete_rows(
        read_table(spark, tables, "dense_rows"), DENSE_WIDTH
    )
    return dense.transpose(complete_rows, by=["matrix_id"])


DENSE_TRANSPOSE_SQL = sql.build_statement(
    _COMPLETE_ROWS,
    "SELECT matrix_id, j, list(val ORDER BY i) AS vals FROM complete GROUP BY ALL",
)


def sparse_dense_multiply(spark: SparkSession, tables: str) -> DataFrame:
    """Multiply matrix ``a`` by the complete dense rows, batching 16 matrix-vector products."""
    complete_rows = dense.complete_rows(
        read_table(spark, tables, "dense_rows"), DENSE_WIDTH
    )
    return dense.multiply_sparse(
        read_named_matrix(spark, tables, "a"), complete_rows, DENSE_WIDTH
    )


SPARSE_DENSE_MULTIPLY_SQL = sql.build_statement(
    sql.MATRICES,
    _COMPLETE_ROWS,
    """
    SELECT i, list(val ORDER BY j) AS vals
    FROM (SELECT a.i, x.j, sum(a.val * x.val) AS val
          FROM a JOIN complete x ON a.j = x.i GROUP BY ALL)
    GROUP BY i
    """,
)


def _add(spark: SparkSession, tables: str, how: str) -> DataFrame:
    # Treat both matrices as square, sized to fit the largest index in the table.
    size = max(sparse.infer_shape(read_table(spark, tables, "matrix_cells")))
    a, b = (read_named_matrix(spark, tables, name) for name in "ab")
    return sparse.add(
        a, b, how, left_shape=Shape(size, size), right_shape=Shape(size, size)
    )


def _read_vectors_as_columns(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "vector_cells").withColumnRenamed("vector_no", "j")
