"""Tests for streaming jobs, including recovery from a failure between a write and its commit."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import (
    CHANGES_SCHEMA,
    BASE_TIME,
    create_arrow_table,
    assert_rows_equal,
    make_change,
    create_df,
    iri,
    sorted_rows,
    parse_triples,
)
from triplesift.operators.filters import FilterMode
from triplesift.operators.walk import WalkSettings
from triplesift.sources.tables import SCHEMAS
from triplesift.streaming import edits, live_graph
from triplesift.streaming.ingest import TripleIngest
from triplesift.streaming.replay import replay_dump
from triplesift.streaming.runner import (
    STATE_SETTINGS,
    read_change_stream,
    read_line_stream,
    state_partitions,
    await_queries,
)

FIRST_BATCH = [
    make_change(1, 70, "add", "apb"),
    make_change(2, 50, "delete", "bqc"),
    make_change(4, 60, "add", "xpx"),
]
SECOND_BATCH = [
    make_change(1, 70, "add", "apb"),
    make_change(5, 40, "add", "bqc", delay=4000),
    make_change(3, 60, "delete", "xpx", delay=10),
    make_change(6, 59, "add", "xpy", delay=11),
    make_change(7, 80, "touch", "apb"),
]


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def survive(monkeypatch, configure):
    """Return a helper that fails a job after it writes to ``table``, before Spark commits, then restarts it."""
    configure("spark.sql.shuffle.partitions", 2)

    def run_with_restart(start_job, table) -> None:
        original_write = table.write

        def write_and_fail(batch_id, df):
            original_write(batch_id, df)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(table, "write", write_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                await_queries(start_job())
        await_queries(start_job())

    return run_with_restart


@pytest.fixture
def follow(spark, inbox, survive):
    """Return a helper that runs a job over two batches, with a failure and restart in the second.

    The helper calls ``read_snapshot()`` between the batches and returns its result.
    """

    def run_batches(job, table, read_snapshot=lambda: None):
        pq.write_table(
            create_arrow_table(FIRST_BATCH, CHANGES_SCHEMA), inbox / "first.parquet"
        )
        await_queries(job.start(read_change_stream(spark, str(inbox))))
        after_first_batch = read_snapshot()
        pq.write_table(
            create_arrow_table(SECOND_BATCH, CHANGES_SCHEMA), inbox / "second.parquet"
        )
        survive(lambda: job.start(read_change_stream(spark, str(inbox))), table)
        return after_first_batch

    return run_batches


def timestamp_at(minute: int):
    return BASE_TIME + timedelta(minutes=minute)


def test_tracks_latest_state_per_triple(spark, root, follow):
    job = edits.TripleStateTracker(spark, root)
    follow(job, job.states)
    apb, bqc, xpx, xpy = parse_triples("apb bqc xpx xpy")
    expected = [
        (*apb, True, 1, timestamp_at(70), 1),
        (*bqc, False, 2, timestamp_at(50), 2),
        (*xpx, True, 4, timestamp_at(60), 2),
        (*xpy, True, 6, timestamp_at(59), 1),
    ]
    assert_rows_equal(job.read(), expected)
    assert_rows_equal(job.rejected.read().select("change_id"), [(7,)])


def test_late_changes_update_their_utc_event_hour(spark, root, follow, configure):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    job = edits.PredicateActivity(spark, root)
    follow(job, job.hours)
    p, q = iri("p"), iri("q")
    assert_rows_equal(
        job.read(),
        [
            (timestamp_at(0), q, 1, 1, 1),
            (timestamp_at(0), p, 1, 0, 1),
            (timestamp_at(60), p, 2, 1, 0),
        ],
    )


def test_change_filter_emits_each_match_exactly_once(spark, root, follow):
    terms = create_df(spark, zip(map(iri, "abp")), "term string")
    job = edits.ChangeFilter(terms, root)
    follow(job, job.passed)
    assert_rows_equal(job.read().select("change_id"), [(1,), (2,), (5,)])
    with pytest.raises(ValueError, match="TRIPLES"):
        edits.ChangeFilter(terms, root, FilterMode.TRIPLES)


def test_entity_ids_are_stable_across_batches_and_restarts(spark, root, follow):
    job = edits.IncrementalDictionary(spark, root)
    initial_entities = [(iri(letter), 10 * n) for n, letter in enumerate("abpqc")]
    job.start_with(create_df(spark, initial_entities, "term string, entity_id long"))
    after_first_batch = follow(job, job.entities, lambda: sorted_rows(job.read_new()))
    assert after_first_batch == [(iri("x"), 41, timestamp_at(60), 1)]
    assert_rows_equal(
        job.read_new(),
        [(iri("x"), 41, timestamp_at(59), 2), (iri("y"), 42, timestamp_at(59), 1)],
    )


def test_degrees_recover_from_failure_between_table_writes(spark, root, follow):
    initial_triples = parse_triples("apb apb bqc dpd dpd")
    job = live_graph.IncrementalDegrees(spark, root)
    job.start_with(create_df(spark, initial_triples))
    follow(job, job.graph.triples)
    final_triples = brute_force.apply_changes(
        initial_triples, FIRST_BATCH + SECOND_BATCH
    )
    assert_rows_equal(
        job.read(),
        Counter(term for triple in final_triples.elements() for term in triple).items(),
    )


def test_scores_are_published_as_complete_snapshots(spark, root, follow):
    job = live_graph.StreamingRanking(spark, root, WalkSettings(max_steps=2))
    after_first_batch = follow(job, job.scores, job.read)
    for published, changes in (
        (after_first_batch, FIRST_BATCH),
        (job.read(), FIRST_BATCH + SECOND_BATCH),
    ):
        reference_graph = brute_force.DenseGraph(brute_force.apply_changes([], changes))
        assert_rows_equal(published, reference_graph.rank(max_steps=2)[0].items())


def test_each_file_is_ingested_exactly_once(spark, root, inbox, survive):
    job = TripleIngest(spark, root)
    (inbox / "one.nt").write_text(
        "<urn:a> <urn:p> <urn:b> .\n<urn:a><urn:p><urn:b>.\nbroken\n"
    )
    (inbox / "two.nt").write_text(
        "<urn:a> <urn:p> <urn:b> . # again\n<urn:b> <urn:q> <urn:c> .\n"
    )
    survive(lambda: job.start(read_line_stream(spark, str(inbox), 1)), job.triples)
    apb, bqc = parse_triples("apb bqc")
    assert_rows_equal(job.read(), [(*apb, 3, 2), (*bqc, 1, 1)])
    assert_rows_equal(job.malformed.read().select("line_text"), [("broken",)])


def test_running_stream_processes_new_files_with_its_own_partition_count(
    spark, root, inbox
):
    job = edits.PredicateActivity(spark, root)
    with state_partitions(spark, 3):
        query = job.start(
            read_change_stream(spark, str(inbox)), every="100 milliseconds"
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    try:
        # Write to a hidden file and then rename it, so the stream never reads a partial file.
        pq.write_table(
            create_arrow_table(FIRST_BATCH, CHANGES_SCHEMA), inbox / ".first.parquet"
        )
        (inbox / ".first.parquet").rename(inbox / "first.parquet")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert job.read().count() == 2
    operators = [
        state for progress in query.recentProgress for state in progress.stateOperators
    ]
    assert {state.numShufflePartitions for state in operators} == {3}
    assert all("rocksdbGetCount" in state.customMetrics for state in operators)
    assert not any(spark.conf.get(name, None) for name in STATE_SETTINGS)


def test_replayed_file_is_staged_in_parts_but_counted_once(spark, root):
    lines = [
        (f"dir/{n % 5 and 1}.nt", n, "<urn:a> <urn:p> <urn:b> .") for n in range(40)
    ]
    lines = create_df(spark, lines, SCHEMAS["dump_lines"]).repartition(4)
    job, part_files = TripleIngest(spark, root), set()
    replay_dump(lines, job.start, batches=3)
    assert_rows_equal(job.read(), [(*parse_triples("apb")[0], 40, 2)])
    for source_log in Path(root, "_progress/sources/0").glob("[0-9]*"):
        part_files.update(source_log.read_text().splitlines()[1:])
    assert len(part_files) > 4
