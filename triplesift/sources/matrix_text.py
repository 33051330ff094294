"""Read and write sparse matrices as headerless ``i,j,value`` text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MATRIX_SCHEMA = "i long, j long, val double"


def write_matrix_text(
    matrix: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write one line per matrix entry, with enough precision to round-trip each double."""
    matrix.select(F.concat_ws(",", "i", "j", "val")).write.text(
        path, compression=compression
    )


def read_matrix_text(spark: SparkSession, path: str) -> DataFrame:
    """Read matrix entries, failing on any line that is not three numbers."""
    return spark.read.csv(path, schema=MATRIX_SCHEMA, mode="FAILFAST")
