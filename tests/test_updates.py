"""Test persisted tables with replayed, late-arriving and interrupted updates."""

from __future__ import annotations

import pytest

from tests import brute_force
from tests.support import (
    CHANGES_SCHEMA,
    assert_rows_equal,
    make_change,
    create_df,
    iri,
    sorted_rows,
    parse_triples,
)
from triplesift.jobs.dictionary_tables import DictionaryTable, load_dump
from triplesift.jobs.graph_table import GraphTable
from triplesift.jobs.transition_tables import TransitionTables
from triplesift.operators.ranking import rank_transitions
from triplesift.operators.transitions import decode_matrices
from triplesift.operators.walk import WalkSettings
from triplesift.sources import versioned
from triplesift.sources.run_folder import Stage
from triplesift.sources.versioned import UpsertTable

INITIAL_TRIPLES = parse_triples("apb apb apc apc bqc cra")
EARLY_CHANGES = [
    make_change(1, 50, "delete", "bqc"),
    make_change(2, 10, "add", "apb"),
    make_change(4, 20, "add", "xpx"),
    make_change(5, 60, "delete", "zzz"),
    make_change(6, 10, "ADD", "bad"),
]
LATE_CHANGES = [
    make_change(7, 40, "add", "bqc", delay=500),
    make_change(3, 20, "delete", "xpx", delay=500),
    make_change(8, 30, "add", "zzz", delay=500),
    make_change(9, 70, "add", "bqa"),
    make_change(2, 10, "add", "apb"),
    make_change(10, None, "delete", "cra"),
    make_change(11, 80, None, "cra"),
    make_change(12, 80, "add", "a?b"),
]
EXPECTED_GRAPH = brute_force.apply_changes(
    INITIAL_TRIPLES, EARLY_CHANGES + LATE_CHANGES
)


def to_counted_rows(graph) -> list[tuple]:
    return [(*triple, copies) for triple, copies in graph.items()]


def test_upserts_keep_latest_row_across_snapshots(spark, tmp_path):
    schema = "key long, value string"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], snapshot_every=3)
    assert table.read().isEmpty()
    history = [{}]
    for batch_id in range(5):
        rows = {
            batch_id: "new",
            batch_id // 2: None if batch_id == 4 else f"set by {batch_id}",
        }
        assert table.write(batch_id, create_df(spark, rows.items(), schema))
        history.append(history[-1] | rows)
    assert not table.write(4, create_df(spark, [(0, "repeated")], schema))
    (tmp_path / "batch-5").mkdir()

    assert (tmp_path / "snapshot-2").exists()
    assert_rows_equal(table.read(), history[5].items())
    for before in (2, 3, 4):
        assert_rows_equal(table.read(before), history[before].items())
    assert_rows_equal(
        table.read(matching=create_df(spark, [(2,), (2,), (9,)], "key long")),
        [(2, None)],
    )


def test_key_lookup_prunes_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "BUCKET_BYTES", 100)
    table = UpsertTable(
        spark, str(tmp_path), "id long, value long", ["id"], snapshot_every=2
    )
    table.write(0, spark.range(1000).selectExpr("id", "-id AS value"))
    for batch_id in (1, 2):
        table.write(
            batch_id,
            create_df(spark, [(7, batch_id), (2000, batch_id)], "id long, value long"),
        )
        result_df = table.read(matching=create_df(spark, [(7,), (8,)], "id int"))
        assert_rows_equal(result_df, [(7, batch_id), (8, -8)])
        assert 1 <= sum("/bucket_of_" in name for name in result_df.inputFiles()) <= 2
    assert len(list(tmp_path.glob("snapshot-1/*/*.parquet"))) == 8
    assert table.read().count() == 1001
    assert table.next_id("id") == 2001
    monkeypatch.setattr(table, "_load", None)
    assert table.next_id("id") == 2001


def test_write_rejects_out_of_order_batch(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id long, value long", ["id"])
    table.write(3, spark.range(1))
    with pytest.raises(ValueError, match="later than 2"):
        table.write(2, spark.range(1))


@pytest.mark.parametrize(
    "batches",
    [(EARLY_CHANGES, LATE_CHANGES), (LATE_CHANGES, EARLY_CHANGES)],
    ids=["in order", "reversed"],
)
def test_merge_keeps_latest_change_regardless_of_arrival_order(
    spark, tmp_path, batches
):
    graph = GraphTable(spark, str(tmp_path))
    graph.start_with(create_df(spark, INITIAL_TRIPLES))
    first_df, second_df = (create_df(spark, batch, CHANGES_SCHEMA) for batch in batches)
    for batch_id, changes_df in ((1, first_df), (2, second_df), (2, second_df)):
        graph.merge(batch_id, changes_df)
    assert_rows_equal(
        graph.read().drop("last_change_id"), to_counted_rows(EXPECTED_GRAPH)
    )
    assert_rows_equal(
        graph.rejected.read().select("change_id"), [(6,), (10,), (11,), (12,)]
    )

    graph.merge(3, first_df)
    assert graph.triples.read_batch(3).isEmpty()


def test_merge_log_resumes_after_failure(spark, tmp_path, monkeypatch):
    graph = GraphTable(spark, str(tmp_path))
    change_log_df = create_df(spark, EARLY_CHANGES + LATE_CHANGES, CHANGES_SCHEMA)
    graph.start_with(create_df(spark, INITIAL_TRIPLES))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(graph.triples, "write", lambda *args: 1 / 0)
        graph.merge_log(change_log_df, range(1, 3))
    graph.merge_log(change_log_df, range(1, 3))
    assert_rows_equal(
        graph.read().drop("last_change_id"), to_counted_rows(EXPECTED_GRAPH)
    )
    assert graph.rejected.read().count() == 4


def test_dictionary_upsert_assigns_ids_from_zero_and_is_idempotent(spark, tmp_path):
    dictionary = DictionaryTable.of_entities(spark, str(tmp_path))
    terms_df = create_df(spark, zip("aAb"), "term string")
    dictionary.upsert(terms_df)
    initial_rows = sorted_rows(dictionary.read())
    dictionary.upsert(terms_df)
    assert sorted_rows(dictionary.read()) == initial_rows
    assert [entity_id for entity_id, _ in initial_rows] == [0, 1, 2]


def test_load_dump_deduplicates_on_canonical_terms(spark, tmp_path):
    existing_triple = (iri("a"), iri("p"), '"x\ty"')
    source = tmp_path / "dump.nt"
    source.write_text('<urn:a> <urn:p> "x\\ty" .\n<urn:a> <urn:p> <urn:b> .\nbroken\n')
    dictionary = DictionaryTable.of_triples(spark, str(tmp_path / "triples"))
    dictionary.start_with(
        create_df(spark, [(2**40, *existing_triple)], Stage.TRIPLES.schema)
    )
    for _ in range(2):
        load_dump(dictionary, str(source), str(tmp_path / "malformed"))
        assert_rows_equal(
            dictionary.read(),
            [(2**40, *existing_triple), (2**40 + 1, *parse_triples("apb")[0])],
        )
    assert spark.read.parquet(str(tmp_path / "malformed")).count() == 1


def test_malformed_lines_are_quarantined_once_per_file(spark, tmp_path):
    source = tmp_path / "a dump"
    quarantine_path = str(tmp_path / "malformed")
    source.mkdir()
    dictionary = DictionaryTable.of_triples(spark, str(tmp_path / "triples"))
    for name in ("first", "second"):
        (source / name).write_text(
            f"<urn:a> <urn:p> <urn:{name}> .\n{name} is broken\n"
        )
        load_dump(dictionary, str(source), quarantine_path)
    quarantined_df = spark.read.parquet(quarantine_path).select("line_text")
    assert_rows_equal(quarantined_df, [("first is broken",), ("second is broken",)])
    assert dictionary.read().count() == 2


def assert_matches_full_rebuild(tables: TransitionTables, graph) -> None:
    reference = brute_force.DenseGraph(graph.elements())
    expected = [
        (
            *triple,
            term,
            float(reference.w[row, column]),
            float(reference.f[column, row]),
        )
        for row, triple in enumerate(reference.copies)
        for column, term in enumerate(reference.terms)
        if term in triple
    ]
    stage_dfs = tables.read()
    assert_rows_equal(
        decode_matrices(*stage_dfs.values()).drop("triple_id", "entity_id"), expected
    )
    expected_counts = [
        len(reference.copies),
        len(reference.terms),
        len(expected),
        len(expected),
    ]
    assert [df.count() for df in stage_dfs.values()] == expected_counts


def get_dictionary_ids(tables: TransitionTables) -> dict:
    stage_dfs = tables.read()
    entries = sorted_rows(stage_dfs[Stage.TRIPLES]) + sorted_rows(
        stage_dfs[Stage.ENTITIES]
    )
    return {entry[1:-1]: entry[0] for entry in entries}


def test_matrix_updates_recover_from_failure_and_preserve_ids(
    spark, tmp_path, monkeypatch
):
    tables = TransitionTables(spark, str(tmp_path))
    tables.start_with(create_df(spark, INITIAL_TRIPLES))
    initial_ids = get_dictionary_ids(tables)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TransitionTables, "_write_matrices", lambda *args: 1 / 0)
        tables.merge(create_df(spark, EARLY_CHANGES, CHANGES_SCHEMA))
    assert get_dictionary_ids(tables) == initial_ids

    tables.merge(create_df(spark, LATE_CHANGES, CHANGES_SCHEMA))
    final_ids = get_dictionary_ids(tables)
    assert all(
        initial_ids.get(key, entry_id) == entry_id
        for key, entry_id in final_ids.items()
    )
    tables.merge(create_df(spark, EARLY_CHANGES + LATE_CHANGES, CHANGES_SCHEMA))
    assert get_dictionary_ids(tables) == final_ids
    assert_matches_full_rebuild(tables, EXPECTED_GRAPH)

    stage_dfs = tables.read()
    ranking = rank_transitions(
        stage_dfs[Stage.W], stage_dfs[Stage.F], WalkSettings(max_steps=1)
    )
    expected_scores, _ = brute_force.DenseGraph(EXPECTED_GRAPH.elements()).rank(
        max_steps=1
    )
    assert_rows_equal(
        ranking.scores,
        [(final_ids[term,], score) for term, score in expected_scores.items()],
    )


def test_hub_update_writes_only_cells_of_changed_triples(spark, tmp_path):
    initial_triples = [(iri(n), iri("p"), iri("b")) for n in range(50)]
    changes = [
        make_change(1, 10, "add", "apb"),
        make_change(2, 10, "delete", "7pb"),
        make_change(3, 10, "add", "cpb"),
    ]
    tables = TransitionTables(spark, str(tmp_path))
    tables.start_with(create_df(spark, initial_triples))
    tables.merge(create_df(spark, changes, CHANGES_SCHEMA))
    assert spark.read.parquet(str(tmp_path / Stage.F.folder / "batch-1")).count() == 9
    assert_matches_full_rebuild(
        tables, brute_force.apply_changes(initial_triples, changes)
    )
