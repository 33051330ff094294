"""Read and write the plain-text statistics report of a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Report label for each metric, in output order.
LABELS = {
    "n_triples": "Number of Triples",
    "n_entities": "Number of Entities",
    "parse_seconds": "Parsing File Time",
    "matrix_seconds": "Matrix Generation Time",
}


def write_statistics(spark: SparkSession, path: str, **metrics: int) -> None:
    """Write a folder containing a single text file with one ``label: value`` line per metric."""
    lines = [
        f"{label}: {metrics[name]}" for name, label in LABELS.items() if name in metrics
    ]
    spark.range(1, numPartitions=1).select(F.explode(F.lit(lines))).write.text(path)


def read_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Read the report as a single row, with null for any missing metric."""
    lines = spark.read.csv(path, schema="label string, figure long", sep=": ")
    label_col = F.col("label")
    value_col = F.col("figure")
    return lines.agg(
        *(
            F.max(F.when(label_col == label, value_col)).alias(name)
            for name, label in LABELS.items()
        )
    )
