"""Backfill a streaming job by replaying a stored table in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplesift.plans.lineage import new_scratch_path
from triplesift.plans.sizing import estimate_size_bytes, num_partitions_for_bytes
from triplesift.sources import files
from triplesift.sources.ntriples import write_dump
from triplesift.streaming import runner

StreamStarter = Callable[[DataFrame], StreamingQuery | list[StreamingQuery]]

_MIN_PARTITION_BYTES = 2**18
_MAX_PARTITION_BYTES = 2**26


def replay_changes(
    change_log: DataFrame, start_stream: StreamStarter, batches: int
) -> None:
    """Replay a change log through a streaming job as files range-partitioned by ``logged_at``."""
    spark = change_log.sparkSession
    input_dir = new_scratch_path(change_log.sparkSession, "inbox")
    size_bytes = estimate_size_bytes(change_log)
    num_partitions = num_partitions_for_bytes(
        spark, size_bytes, _MIN_PARTITION_BYTES, _MAX_PARTITION_BYTES
    )
    change_log.repartitionByRange(
        batches * num_partitions, "logged_at", "change_id"
    ).write.parquet(input_dir)
    with runner.state_partitions(spark, num_partitions):
        queries = start_stream(
            runner.read_change_stream(spark, input_dir, files_per_batch=num_partitions)
        )
    runner.await_queries(queries)


def replay_dump(lines: DataFrame, start_stream: StreamStarter, batches: int) -> None:
    """Replay lines through a streaming job, with one folder of part files per ``file_name``.

    Folders are staged first and then moved whole into the input folder, so no file spans batches.
    """
    spark = lines.sparkSession
    staging_dir = new_scratch_path(spark, "staged")
    input_dir = new_scratch_path(spark, "inbox")
    batch_index = F.pmod(F.xxhash64("file_name"), batches)
    write_dump(lines.withColumn("delivery", batch_index), staging_dir, by=["delivery"])
    for name in files.children(spark, staging_dir):
        files.move(spark, f"{staging_dir}/{name}", f"{input_dir}/{name}")
        line_stream = runner.read_line_stream(spark, input_dir)
        parent_dir = F.regexp_replace("file_name", "/[^/]*$", "")
        runner.await_queries(
            start_stream(line_stream.withColumn("file_name", parent_dir))
        )
