"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.support import assert_rows_equal, parse_triples
from triplesift.cli import main
from triplesift.sources.ntriples import read_ntriples


@pytest.fixture
def source(tmp_path) -> str:
    lines = [" ".join(triple) + " ." for triple in parse_triples("bqc apb apb")]
    path = tmp_path / "graph.nt"
    path.write_text("\n".join([*lines, "broken"]))
    return str(path)


def test_generate_rank_and_filter_run_in_sequence(spark, source, tmp_path, capsys):
    root = str(tmp_path / "run")
    main(["generate", source, root, "--sort-ids", "--distinct"])
    main(["rank", root, "--max-steps", "2"])
    main(["filter", root, "NON_PREDICATES"])
    summary, output_dir = capsys.readouterr().out.splitlines()
    assert summary == "stopped without converging after 2 steps"
    assert_rows_equal(read_ntriples(spark, output_dir), parse_triples("apb bqc"))
    expected_dictionary = [
        (triple_id, *triple, 1)
        for triple_id, triple in enumerate(parse_triples("apb bqc"))
    ]
    assert_rows_equal(
        spark.read.parquet(f"{root}/entities/triples"), expected_dictionary
    )


def test_validate_quarantines_malformed_lines(spark, source, tmp_path, capsys):
    main(["validate", source, str(tmp_path / "bad")])
    assert "graph.nt" in capsys.readouterr().out
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "bad")).drop("file_name"), [(4, "broken")]
    )


def test_lists_and_runs_queries(spark, small_tables, tmp_path, capsys):
    main(["queries"])
    assert "graph_counts" in capsys.readouterr().out
    main(["query", "graph_counts", small_tables, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "n_triples",
        "n_entities",
    ]


def test_unknown_mode_exits_with_usage_error():
    with pytest.raises(SystemExit, match="2"):
        main(["filter", "anywhere", "EDGES"])
