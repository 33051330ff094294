"""Helpers for running this package's NumPy code inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from triplesift.llm.words import TokenizedTexts, iter_text_chunks
from triplesift.plans.lineage import new_scratch_path
from triplesift.sources import files

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Target size of the Arrow batches sent to Python. The last text in a batch may overshoot it.
BATCH_BYTES = 1 << 20


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors, unless it was loaded from an archive they already have."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    files.write_text_atomic(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
    fs, hadoop_path = files.resolve_hadoop_path(spark, archive_path)
    fs.deleteOnExit(hadoop_path)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default of 10,000 rows can be tens of megabytes of text, and the executor and its Python
    worker each hold several off-heap copies. The config is not restored afterwards, because Spark
    only reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def words_udf(
    spark: SparkSession, return_type: str, func: Callable[..., pa.Array | list]
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a tokenized text column and any extra columns.

    ``func`` receives a :class:`TokenizedTexts` for each chunk and returns one value per text.
    """
    ship_library(spark)
    limit_arrow_batch_size(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for row_slice, chunk in iter_text_chunks(texts):
            values = func(
                TokenizedTexts(chunk), *(column[row_slice] for column in extra_columns)
            )
            results.append(pa.array(values, arrow_type))
        return pa.concat_arrays(results)

    return F.arrow_udf(process_batch, spark_type)
