"""Row numbers, running totals and top-k without a single-partition window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplesift.plans.lineage import SaveFn, checkpoint

# ``monotonically_increasing_id`` has the row index in its low 33 bits and the partition id above.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str] = (),
    start: int = 0,
    save: SaveFn = checkpoint,
) -> DataFrame:
    """Add a column of consecutive row numbers from ``start``, ordered by ``order_by`` if given.

    Each partition numbers its own rows, offset by the sizes of the preceding partitions. The rows
    are saved first, so the numbers are stable across recomputation.
    """
    sorted_df = df.orderBy(*order_by) if order_by else df
    indexed_df = save(sorted_df.withColumn(output_col, F.monotonically_increasing_id()))
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    row_index = F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    return indexed_df.withColumn(
        output_col, row_index + _partition_offset(partition_id, partition_sizes) + start
    )


def add_running_total(
    df: DataFrame, value_col: str, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, float]:
    """Add the sum of ``value_col`` over all preceding rows, and also return the grand total.

    Aggregate rows that tie on ``order_by`` first, which also keeps the range partitions balanced.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = checkpoint(partitioned_df)
    totals = dict(partitioned_df.groupBy("_range").sum(value_col).collect())
    window = Window.partitionBy("_range").orderBy(*order_by)
    local_sum = F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    running_total = F.coalesce(local_sum, F.lit(0)) + _partition_offset(
        F.col("_range"), totals
    )
    return partitioned_df.withColumn(output_col, running_total).drop("_range"), sum(
        totals.values()
    )


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    For ``k`` up to ``windowGroupLimitThreshold``, Spark also applies the limit map-side, so a
    skewed group shuffles at most ``k`` rows per map task.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def _partition_offset(partition_id: Column, totals: Mapping[int, float]) -> Column:
    """Return the sum of the per-partition ``totals`` over all preceding partitions."""
    ordered_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    prefix_sums = list(accumulate(ordered_totals, initial=0))
    # One string reaches the JVM in a single call, and Catalyst folds it into a constant array.
    element_type = "double" if isinstance(prefix_sums[-1], float) else "long"
    return F.split(F.lit(",".join(map(str, prefix_sums))), ",").cast(
        f"array<{element_type}>"
    )[partition_id]
