"""Test that random and order-dependent results are stable when their final stages are recomputed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import sorted_rows
from triplesift.llm.packing import pack_pieces
from triplesift.llm.sharding import shuffle_into_shards


@pytest.mark.parametrize(
    "place",
    [lambda df: pack_pieces(df, 100), lambda df: shuffle_into_shards(df, 3)],
    ids=["packing", "sharding"],
)
def test_assignments_are_stable_when_recomputed_in_different_order(
    spark, configure, place
):
    df = spark.range(600).withColumn("length", 30 + F.col("id") % 60)
    # Sort by a random UUID so the row order changes on every recomputation.
    nondeterministic_df = df.sortWithinPartitions(
        F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
    )
    result_df = place(nondeterministic_df)
    first_run = sorted_rows(result_df)
    configure("spark.sql.shuffle.partitions", 5)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert sorted_rows(result_df.select("*")) == first_run
