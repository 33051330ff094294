"""Read directories as streams and write streams to tables with exactly-once semantics.

Spark replays an interrupted micro-batch with the same batch ID, and the tables skip batches that
they already contain. Together, these guarantees make every job here safe to stop and restart.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from triplesift.plans.lineage import materialize, scratch_scope
from triplesift.sources.ntriples import read_lines
from triplesift.sources.tables import SCHEMAS
from triplesift.sources.versioned import BatchTable

BatchHandler = Callable[[DataFrame, int], None]

# State is never evicted, so store it on disk instead of the heap unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SETTING_LOCK = threading.RLock()


def read_change_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream change records from the Parquet files that arrive in ``input_dir``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS["triple_changes"])
        .parquet(input_dir)
    )


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name`` and ``line_text`` rows from text files arriving under ``input_dir``."""
    return read_lines(_create_stream_reader(spark, files_per_batch), input_dir)


def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    """Deduplicate change records by ``change_id``.

    A change can be redelivered after any delay, so there is no watermark and the RocksDB state
    store retains one ID per change.
    """
    return changes_df.dropDuplicates(["change_id"])


def write_stream_to_table(
    stream_df: DataFrame, table: BatchTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Write the new and updated rows of each micro-batch to ``table``.

    If ``trigger_interval`` is set (e.g. ``'1 minute'``), the query keeps running. Otherwise, it
    stops after processing all available input.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.write(batch_id, batch_df):
            # Force evaluation: state stores commit a batch only if all of its rows are computed.
            batch_df.write.format("noop").mode("append").save()

    return _start_query(stream_df, write_batch, table.path, trigger_interval)


def for_each_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    root_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch.

    Batch IDs start at 1, reserving 0 for the initial state. Each batch is materialized first, so
    the handler can read it multiple times without re-running the stream's stateful operators, and
    its joins are planned with accurate size statistics.
    """

    def materialize_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(materialize(batch_df, reader=stream_df.sparkSession), batch_id + 1)

    return _start_query(stream_df, materialize_and_handle, root_dir, trigger_interval)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Set the number of state partitions for queries first started within this context.

    The partition count is fixed at a query's first start, and every partition commits files in
    every batch, so size it for the stream's volume rather than for the session's batch jobs.
    """
    with _override_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        yield


def await_queries(started_queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for a job's queries to terminate, stopping all of them if one fails."""
    queries = (
        started_queries if isinstance(started_queries, list) else [started_queries]
    )
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _start_query(
    stream_df: DataFrame,
    handler: BatchHandler,
    root_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(handler)
    )
    spark = stream_df.sparkSession
    effective_settings = {
        key: spark.conf.get(key, default) for key, default in STATE_SETTINGS.items()
    }
    with _override_settings(spark, effective_settings):
        return writer.option("checkpointLocation", f"{root_dir}/_progress").start()


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Queries started in this context keep their own copy."""
    with _SETTING_LOCK, ExitStack() as restore_stack:
        for key, value in settings.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                restore_stack.callback(spark.conf.unset, key)
            else:
                restore_stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield
