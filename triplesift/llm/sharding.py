"""Shuffle rows uniformly into shards of exact sizes using a single exchange.

Under a uniform permutation, the row counts sent from each source partition to each target follow a
hypergeometric distribution. This transfer matrix is sampled first. Each source then randomly
assigns its rows to targets according to its matrix row, and each target permutes what it receives.

Targets are blocks of consecutive slots, so a shard is not processed by a single task. The full
matrix is never materialized: each task samples only its own row, using seeds shared by all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplesift.llm.frames import restore_columns, stash_columns
from triplesift.llm.tasks import ship_library
from triplesift.plans.lineage import materialize
from triplesift.plans.sizing import get_shuffle_partitions

# A source is a contiguous range of at most 2**SOURCE_BITS rows within one input partition.
SOURCE_BITS = 20
BLOCK_ROWS = 1 << 16
BLOCKS_PER_PARTITION = 8


def shuffle_into_shards(rows: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` column and a contiguous, zero-based ``slot`` within each shard.

    Shard sizes differ by at most one row, with extra rows going to the lower-numbered shards. Column
    values are never read, so null and duplicate rows are distributed like any others. The result is
    deterministic for a given seed, input and partitioning.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = rows.sparkSession
    ship_library(spark)
    staged_df = materialize(stash_columns(rows, place=F.monotonically_increasing_id()))
    source_counts = (
        staged_df.groupBy(F.shiftright("place", SOURCE_BITS)).count().collect()
    )
    source_ids, source_sizes = (
        np.array(sorted(source_counts), np.int64).reshape(-1, 2).T
    )
    min_blocks = BLOCKS_PER_PARTITION * get_shuffle_partitions(spark)
    block_shards, block_starts, block_sizes = _plan_blocks(
        int(source_sizes.sum()), num_shards, min_blocks
    )

    @F.arrow_udf("struct<shard: int, start: long>")
    def assign_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def sample_assignments(source: int) -> np.ndarray:
            rows_per_block = sample_transfer_matrix_row(
                source_sizes, block_sizes, source, seed
            )
            block_ids = np.repeat(np.arange(len(rows_per_block)), rows_per_block)
            return _create_rng(seed, source, source + 1).permutation(block_ids)

        for batch in batches:
            source, offsets = np.divmod(batch.to_numpy(), 1 << SOURCE_BITS)
            block_ids = np.empty(len(offsets), np.int64)
            for src in np.unique(source):
                block_ids[source == src] = sample_assignments(
                    np.searchsorted(source_ids, src)
                )[offsets[source == src]]
            fields = [block_shards[block_ids], block_starts[block_ids]]
            yield pa.StructArray.from_arrays(fields, ["shard", "start"])

    staged_df = staged_df.withColumn("block", assign_blocks("place")).select(
        *staged_df.columns, "block.*"
    )
    window = Window.partitionBy("shard", "start").orderBy(
        F.xxhash64(F.lit(seed), "place"), "place"
    )
    return restore_columns(
        staged_df,
        rows,
        shard="shard",
        slot=F.col("start") + F.row_number().over(window) - 1,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard, with file name order matching slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def sample_transfer_matrix_row(
    row_sums: np.ndarray, col_sums: np.ndarray, source: int, seed: int
) -> np.ndarray:
    """Sample row ``source`` of a random matrix with the given row and column sums.

    The source range is bisected until one source remains. Each step splits the column sums using a
    sample that is seeded per range, so rows sampled by different tasks belong to the same matrix.
    """
    low, high = 0, len(row_sums)
    while high - low > 1:
        mid = (low + high) // 2
        lower_sums = sample_hypergeometric(
            _create_rng(seed, low, high), col_sums, row_sums[low:mid].sum()
        )
        if source < mid:
            high, col_sums = mid, lower_sums
        else:
            low, col_sums = mid, col_sums - lower_sums
    return col_sums


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample per-category counts without replacement from a population of any size.

    Bernoulli sampling gives a uniform subset of approximately the right size. Further rounds add or
    remove items to correct the difference, which preserves uniformity. NumPy's built-in
    hypergeometric sampler is limited to populations below 1e9.
    """
    sampled = np.zeros_like(population)
    while deficit := sample_size - sampled.sum():
        pool = population - sampled if deficit > 0 else sampled
        sampled = sampled + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sampled


def _plan_blocks(
    rows: int, num_shards: int, min_blocks: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard, first slot and size of each block."""
    blocks_per_shard = math.ceil(max(min_blocks, rows / BLOCK_ROWS) / num_shards)
    shard_sizes = rows // num_shards + (np.arange(num_shards) < rows % num_shards)
    boundaries = (
        shard_sizes[:, None] * np.arange(blocks_per_shard + 1) // blocks_per_shard
    )
    block_shards = np.repeat(np.arange(num_shards, dtype=np.int32), blocks_per_shard)
    return block_shards, boundaries[:, :-1].ravel(), np.diff(boundaries).ravel()


def _create_rng(seed: int, low: int, high: int) -> np.random.Generator:
    return np.random.default_rng([low, high, seed % 2**64])
