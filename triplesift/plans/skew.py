"""Joins that stay balanced when one key holds a large share of the rows.

Skew is common in RDF: a few predicates, classes and literals dominate most graphs. Adaptive query
execution splits a skewed join only when both sides come straight from a shuffle, so these joins
salt hot keys explicitly. Salting only moves rows between tasks. The result does not depend on which
keys are treated as hot, so a sample is enough to detect them.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplesift.plans.sizing import (
    fits_broadcast,
    disable_broadcast,
    get_shuffle_partitions,
)

SALT = "_salt"

# A key with fewer rows than this is small enough for a single task.
MIN_HOT_ROWS = 1_000
# At most this many hashes are collected. Any other key then has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
SAMPLE_FRACTION = 0.01
SALTS_PER_PARTITION = 4

# Types whose hash may change between task attempts, or that Spark cannot hash.
_UNFIT_FOR_SALT = re.compile("double|float|map<|variant")


class HotKeys:
    """Skewed join keys to salt. They are detected lazily on first use and cached."""

    def __init__(self, spark: SparkSession, sizes: Callable[[], DataFrame]) -> None:
        self._spark = spark
        self._sizes = sizes

    @classmethod
    def from_counts(cls, counts_df: DataFrame, key: str, size: Column | str) -> HotKeys:
        """Detect hot keys from a table with one row per key and that key's row count."""
        return cls(
            counts_df.sparkSession, lambda: counts_df.select(F.xxhash64(key), size)
        )

    @classmethod
    def from_sample(cls, rows: DataFrame, *keys: str) -> HotKeys:
        """Detect hot keys from a sample of ``rows``."""

        def estimate_key_counts() -> DataFrame:
            sample_df = rows.select(F.xxhash64(*keys).alias("hash")).sample(
                SAMPLE_FRACTION, seed=0
            )
            return sample_df.groupBy("hash").agg(F.count("*") / SAMPLE_FRACTION)

        return cls(rows.sparkSession, estimate_key_counts)

    @cached_property
    def salts(self) -> int:
        """The maximum number of salt buckets per hot key."""
        return SALTS_PER_PARTITION * get_shuffle_partitions(self._spark)

    @cached_property
    def hashes(self) -> frozenset[int]:
        """The hashes of the hot keys."""
        # A key far below the average partition size doesn't justify replicating the other side.
        min_rows = sum(self._largest.values()) / self.salts
        return frozenset(key for key, size in self._largest.items() if size >= min_rows)

    def heavier_than(self, size: float, *keys: str) -> Column | None:
        """Return a predicate for hot keys with more than ``size`` rows, or None if none exist."""
        hash_literals = [
            f"{key}L" for key, n_rows in sorted(self._largest.items()) if n_rows > size
        ]
        return (
            F.expr(f"{_hash_expr(keys)} IN ({', '.join(hash_literals)})")
            if hash_literals
            else None
        )

    def join_keys(self, *keys: str, salt: str = SALT) -> list[str]:
        """Return the columns for joining a salted side to a replicated side."""
        return [*keys, salt] if self.hashes else list(keys)

    def spread(self, rows: DataFrame, *keys: str, salt: str = SALT) -> DataFrame:
        """Assign each row of a hot key to one of its salt buckets.

        The salt is a hash of the row, so it is deterministic across task retries. Floats are
        excluded from the hash, as a sum may differ in its last bit. Duplicate rows get the same
        salt, so aggregate them into counts before joining.
        """
        if not self.hashes:
            return rows
        hash_columns = [
            name for name, dtype in rows.dtypes if not _UNFIT_FOR_SALT.search(dtype)
        ]
        salt_expr = self._by_pieces(
            keys,
            lambda n_buckets: f"pmod({_hash_expr(hash_columns or keys)}, {n_buckets})",
        )
        return rows.selectExpr("*", f"CAST({salt_expr} AS INT) AS {salt}")

    def replicate(self, rows: DataFrame, *keys: str, salt: str = SALT) -> DataFrame:
        """Replicate each row of a hot key to all of its salt buckets."""
        if not self.hashes:
            return rows
        max_salt_expr = self._by_pieces(keys, lambda n_buckets: str(n_buckets - 1))
        return rows.selectExpr("*", f"explode(sequence(0, {max_salt_expr})) AS {salt}")

    @cached_property
    def _largest(self) -> dict[int, float]:
        candidates_df = (
            self._sizes().toDF("hash", "size").filter(F.col("size") >= MIN_HOT_ROWS)
        )
        return dict(candidates_df.orderBy(F.desc("size")).limit(MAX_HOT_KEYS).collect())

    def _by_pieces(self, keys: Sequence[str], build_expr: Callable[[int], str]) -> str:
        """Build a SQL CASE expression on each hot key's salt bucket count, with 0 for other keys.

        The bucket count grows with the key's row count in powers of eight, so replicas never
        outnumber its rows.
        """
        hashes_by_bucket_count = defaultdict(list)
        for key in sorted(self.hashes):
            exponent = math.ceil(math.log(2 * self._largest[key] / MIN_HOT_ROWS, 8))
            hashes_by_bucket_count[min(self.salts, 8**exponent)].append(f"{key}L")
        # One SQL string reaches the JVM in a single call; ``isin`` takes several per value.
        cases = (
            f"WHEN {_hash_expr(keys)} IN ({', '.join(hashes)}) THEN {build_expr(n_buckets)}"
            for n_buckets, hashes in hashes_by_bucket_count.items()
        )
        return f"CASE {' '.join(cases)} ELSE 0 END"


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table with few rows per key.

    The lookup table is broadcast if it fits. Otherwise the hot keys are salted. Detecting them
    costs a scan of ``rows``, so pass ``hot`` if they can be obtained more cheaply.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return _salted_lookup(rows, lookup_df, keys, how, hot)


def lookup_columns(
    rows: DataFrame,
    lookup_df: DataFrame,
    columns: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Look up several columns in one ``(key, value)`` table, adding ``<column>_<value>`` for each."""
    joined_df = rows
    value_col = lookup_df.columns[1]
    can_broadcast = fits_broadcast(lookup_df)
    for name in columns:
        renamed_df = lookup_df.toDF(name, f"{name}_{value_col}")
        if can_broadcast:
            joined_df = joined_df.join(F.broadcast(renamed_df), name, how)
        else:
            # Sample the original input to avoid recomputing the earlier joins.
            hot_keys = hot or HotKeys.from_sample(rows, name)
            joined_df = _salted_lookup(joined_df, renamed_df, [name], how, hot_keys)
    return joined_df


def lookup_distinct(rows: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Run a :func:`lookup` for callers that deduplicate the result afterwards.

    Salting cannot separate identical rows, so they are deduplicated first if the join must shuffle.
    """
    return lookup(
        rows if fits_broadcast(lookup_df) else rows.distinct(), lookup_df, *keys
    )


def join_many(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Run a many-to-many inner join. Pass the more skewed side as ``left``."""
    hot_right = HotKeys.from_sample(right, *keys)
    if fits_broadcast(right) and (fits_broadcast(left) or not hot_right.hashes):
        return left.join(F.broadcast(right), list(keys))
    left, right = _align_key_types(left, right, keys)
    hot_left = HotKeys.from_sample(left, *keys)
    hot_right.hashes -= hot_left.hashes
    if not hot_left.hashes and not hot_right.hashes:
        return left.join(right, list(keys))

    right_salt = f"{SALT}_right"
    left = hot_right.replicate(hot_left.spread(left, *keys), *keys, salt=right_salt)
    right = hot_left.replicate(hot_right.spread(right, *keys, salt=right_salt), *keys)
    salted_keys = hot_right.join_keys(*hot_left.join_keys(*keys), salt=right_salt)
    # Broadcasting the side with a hot key would put all its matches back in a single task.
    return left.join(right.hint("merge"), salted_keys).drop(SALT, right_salt)


def _salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: HotKeys | None,
) -> DataFrame:
    rows, lookup_df = _align_key_types(rows, lookup_df, keys)
    hot = hot or HotKeys.from_sample(rows, *keys)
    lookup_df = disable_broadcast(hot.replicate(lookup_df, *keys))
    return hot.spread(rows, *keys).join(lookup_df, hot.join_keys(*keys), how).drop(SALT)


def _align_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Widen the join keys to common types as a join would, so both sides hash them identically."""
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    casts = {
        field.name: F.col(field.name).cast(field.dataType) for field in common_schema
    }
    return left.withColumns(casts), right.withColumns(casts)


def _hash_expr(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in columns)})"
