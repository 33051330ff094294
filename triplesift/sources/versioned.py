"""Append-only and upsert Parquet tables, versioned by batch ID.

Each batch writes only its own rows, to ``batch-<batch_id>``. A batch is committed once its folder
is complete and is never rewritten, so replaying it after a restart is idempotent. Each table
supports a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from triplesift.plans.lineage import COMPACT_CODEC
from triplesift.plans.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    make_key_filter,
    get_shuffle_partitions,
)
from triplesift.sources import files

BUCKET_BYTES = 2**25

_BATCH = "batch"
_BUCKET = "bucket_of_"
_SNAPSHOT = "snapshot"


class BatchTable:
    """An append-only table written in numbered batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self._empty = spark.createDataFrame([], schema).limit(0)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._finished(_BATCH)

    def next_batch(self) -> int:
        """Return the latest committed batch ID plus one, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return files.is_write_complete(self.spark, self._folder(_BATCH, batch_id))

    def write(self, batch_id: int, rows: DataFrame) -> bool:
        """Write a batch unless it is already committed. Return whether it was written.

        Columns outside the table schema are dropped, and missing columns are filled with null.
        """
        return self._store(self._folder(_BATCH, batch_id), rows.to(self._empty.schema))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._load(self._folder(_BATCH, batch_id))

    def read_last_batch(self) -> DataFrame:
        """Read the latest batch, for tables where each batch is a full refresh."""
        return self._load(
            *(self._folder(_BATCH, batch_id) for batch_id in self.batches()[-1:])
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._load(
            *(self._folder(_BATCH, batch_id) for batch_id in self.batches())
        )

    def _store(self, folder: str, rows: DataFrame) -> bool:
        return files.write_once(self.spark, folder, _writer(rows).parquet)

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}-{batch_id}"

    def _finished(
        self, kind: str, after: int = -1, before: int | None = None
    ) -> list[int]:
        name_parts = (
            name.partition("-") for name in files.children(self.spark, self.path)
        )
        return [
            batch_id
            for batch_id in sorted(
                int(suffix) for prefix, _, suffix in name_parts if prefix == kind
            )
            if batch_id > after
            and (before is None or batch_id < before)
            and files.is_write_complete(self.spark, self._folder(kind, batch_id))
        ]

    def _load(self, *folders: str) -> DataFrame:
        if not folders:
            return self._empty
        reader = self.spark.read.schema(self._empty.schema)
        return reader.parquet(*folders, recursiveFileLookup=True)


class UpsertTable(BatchTable):
    """A merge-on-read table in which each batch upserts rows by their non-null keys.

    A full snapshot is written every ``snapshot_every`` batches, which bounds the number of batches
    a read has to merge. Folders older than the latest snapshot are no longer read.

    The base data (the first batch or a snapshot) is hash-bucketed by key, so key lookups scan only
    the matching buckets. Tables that are always read in full can set ``bucketed=False`` to avoid
    that shuffle. Set ``grouped`` to skip it for a first batch that is already grouped by the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
        *,
        bucketed: bool = True,
        grouped: bool = False,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.bucketed = bucketed
        self.grouped = grouped

    def write(self, batch_id: int, rows: DataFrame) -> bool:
        """Upsert a batch with one row per key. Batches must be written in ascending ID order."""
        if self.has(batch_id):
            return False
        if self._finished(_BATCH, after=batch_id):
            raise ValueError(f"{self.path} already holds a batch later than {batch_id}")
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            self._store(
                self._folder(_SNAPSHOT, batch_id - 1), self.read(before=batch_id)
            )
        return super().write(batch_id, rows)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        along: str | None = None,
    ) -> DataFrame:
        """Return the latest row per key, optionally using only batches earlier than ``before``.

        ``matching`` restricts the result to the keys in that DataFrame. The base data, which holds
        most of the rows, is filtered but never aggregated.

        ``along`` names a column that updates never change. If the updates are too large to
        broadcast, rows are repartitioned by it, so a downstream join on it avoids another shuffle.
        """
        folders = self._current(before)
        if not folders:
            return self._empty
        dfs = map(self._load, folders)
        if matching is not None:
            keys = matching.select(self.keys).to(self._empty.select(self.keys).schema)
            dfs = (self._load(*self._buckets(folder, keys)) for folder in folders)
            dfs = map(make_key_filter(keys), dfs)
        base, *deltas = (df.select(self._empty.columns) for df in dfs)
        if not deltas:
            return base
        versioned_deltas = [
            df.withColumn("_part", F.lit(index)) for index, df in enumerate(deltas)
        ]
        updates = reduce(DataFrame.union, versioned_deltas)
        if along is not None and not fits_broadcast(updates.select(self.keys)):
            versions = (
                base.withColumn("_part", F.lit(-1)).union(updates).repartition(along)
            )
            version_window = Window.partitionBy(
                *dict.fromkeys([along, *self.keys])
            ).orderBy("_part")
            versions = versions.withColumn(
                "_next", F.lead("_part").over(version_window)
            )
            return versions.filter(F.col("_next").isNull()).select(base.columns)
        value_cols = (name for name in base.columns if name not in self.keys)
        latest = updates.groupBy(self.keys).agg(
            *(F.max_by(c, "_part").alias(c) for c in value_cols)
        )
        return (
            base.join(updates, self.keys, "anti")
            .unionByName(latest)
            .select(base.columns)
        )

    def history(self) -> DataFrame:
        """Return all rows that a read would merge, including superseded ones, without a join."""
        return self._load(*self._current(None))

    def next_id(self, column: str) -> int:
        """Return the maximum of ``column`` plus one, or 0 if empty. Each folder caches its max."""

        def get_cached_max(folder: str) -> str:
            cache_path = f"{folder}/_largest-{column}"
            if not files.exists(self.spark, cache_path):
                max_value = (
                    self._load(folder).agg(F.max(column).cast("string")).first()[0]
                )
                files.write_text_atomic(self.spark, cache_path, max_value or "")
            return files.read_text_file(self.spark, cache_path)

        return (
            max(
                map(int, filter(None, map(get_cached_max, self._current(None)))),
                default=-1,
            )
            + 1
        )

    def _current(self, before: int | None) -> list[str]:
        snapshot_ids = self._finished(_SNAPSHOT, before=before)[-1:]
        batch_ids = self._finished(
            _BATCH, after=max(snapshot_ids, default=-1), before=before
        )
        folders = [self._folder(_SNAPSHOT, snapshot_id) for snapshot_id in snapshot_ids]
        return folders + [self._folder(_BATCH, batch_id) for batch_id in batch_ids]

    def _store(self, folder: str, rows: DataFrame) -> bool:
        is_first_batch = not self.batches()
        should_bucket = self.bucketed and (
            is_first_batch or folder.startswith(f"{self.path}/{_SNAPSHOT}")
        )
        target_buckets = (
            1 + estimate_size_bytes(rows) // BUCKET_BYTES if should_bucket else 1
        )
        num_partitions = get_shuffle_partitions(self.spark)
        num_buckets = min(target_buckets, num_partitions)
        if num_buckets == 1:
            return super()._store(folder, rows)
        if is_first_batch and self.grouped:
            # Use a divisor of the partition count so each shuffle partition maps to one bucket.
            num_buckets = next(
                n
                for n in range(num_buckets, num_partitions + 1)
                if num_partitions % n == 0
            )
        else:
            rows = rows.repartition(num_buckets, *self.keys)
        bucket_col = f"{_BUCKET}{num_buckets}"
        bucketed_df = rows.withColumn(bucket_col, self._bucket(num_buckets))
        return files.write_once(
            self.spark, folder, _writer(bucketed_df).partitionBy(bucket_col).parquet
        )

    def _buckets(self, folder: str, keys: DataFrame) -> list[str]:
        """Return the bucket paths that may contain ``keys``, or ``folder`` if it is unbucketed."""
        existing_buckets = {
            name
            for name in files.children(self.spark, folder)
            if name.startswith(_BUCKET)
        }
        if not existing_buckets:
            return [folder]
        bucket_col = min(existing_buckets).partition("=")[0]
        bucket_ids = (
            keys.select(self._bucket(int(bucket_col.removeprefix(_BUCKET))))
            .distinct()
            .collect()
        )
        key_buckets = {f"{bucket_col}={bucket_id}" for (bucket_id,) in bucket_ids}
        return [
            f"{folder}/{bucket}" for bucket in sorted(existing_buckets & key_buckets)
        ]

    def _bucket(self, num_buckets: int) -> Column:
        # Matches Spark's hash partitioning, so each task writes a single bucket.
        return F.pmod(F.hash(*self.keys), num_buckets)


def _writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.option("compression", COMPACT_CODEC)
