"""Size checks that choose between join strategies and set partition counts."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplesift.plans.lineage import COMPACT_CODEC, checkpoint, materialize

# Text is broadcast without being measured only if it would fit even at this compression ratio.
UNMEASURED_MARGIN = 32
# Approximate row limit for a task that sorts or hashes all of its rows.
ROWS_PER_TASK = 500_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate for ``rows`` without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    The planner knows only the compressed size of files, and terms compress very well. So text that
    comes anywhere near the limit is measured.
    """
    estimate = estimate_size_bytes(rows)
    threshold = get_broadcast_threshold(rows.sparkSession)
    text_columns = [
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    if (
        estimate > threshold
        or estimate * UNMEASURED_MARGIN <= threshold
        or not text_columns
    ):
        return estimate <= threshold
    column_bytes = (F.zeroifnull(F.sum(F.octet_length(name))) for name in text_columns)
    return rows.agg(sum(column_bytes)).first()[0] <= threshold


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Prevent broadcasting a table that is under the threshold only when compressed."""
    within_threshold = estimate_size_bytes(df) <= get_broadcast_threshold(
        df.sparkSession
    )
    return df.hint("merge") if within_threshold else df


def with_accurate_size_stats(rows: DataFrame) -> DataFrame:
    """Give the planner accurate statistics for a result that is likely far smaller than its input.

    The planner assumes that filters and aggregates don't reduce size. Materializing the result
    shows whether it can be broadcast, before the other side of a join is shuffled unnecessarily.
    """
    within_threshold = estimate_size_bytes(rows) <= get_broadcast_threshold(
        rows.sparkSession
    )
    return rows if within_threshold else materialize(rows)


def save_compactly(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` if their estimated size is small, otherwise write a compressed table."""
    within_threshold = estimate_size_bytes(rows) <= get_broadcast_threshold(
        rows.sparkSession
    )
    return (
        checkpoint(rows) if within_threshold else materialize(rows, codec=COMPACT_CODEC)
    )


def make_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a much larger table to ``keys``.

    Long terms exceed the broadcast threshold well before their hashes do. Broadcasting the hashes
    still prefilters the large table map-side, so only the remaining rows are shuffled for the join.
    """
    keys, hashes_df = keys.distinct(), None
    key_hash = F.xxhash64(*keys.columns)
    if not fits_broadcast(keys):
        keys = materialize(keys)
        hashes_df = materialize(keys.select(key_hash.alias("_hash")))

    def filter_by_keys(rows: DataFrame) -> DataFrame:
        if hashes_df is not None and fits_broadcast(hashes_df):
            rows = rows.join(F.broadcast(hashes_df), key_hash == F.col("_hash"), "semi")
        return rows.join(keys, keys.columns, "semi")

    return filter_by_keys


def num_partitions_for_bytes(
    spark: SparkSession, size: int, smallest: int, largest: int
) -> int:
    """Return the partition count closest to one per core that respects the given size bounds."""
    parallelism = min(spark.sparkContext.defaultParallelism, size // smallest)
    return max(1, parallelism, math.ceil(size / largest))


def num_partitions_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that keeps per-task memory bounded as the row count grows."""
    return num_partitions_for_bytes(
        spark, n_rows, 1 + ROWS_PER_TASK // 20, ROWS_PER_TASK
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative if auto-broadcast is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
