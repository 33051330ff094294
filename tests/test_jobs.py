"""End-to-end tests for the generate, rank and filter jobs, including crash recovery."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.brute_force import DenseGraph
from tests.support import assert_rows_equal, sorted_rows, parse_triples
from triplesift.jobs.filter import filter_run, select_triples_by_mode
from triplesift.jobs.reduce import reduce_files
from triplesift.operators.dictionaries import decode_scores
from triplesift.operators.filters import FilterMode
from triplesift.operators.walk import WalkSettings
from triplesift.sources import files
from triplesift.sources.matrix_text import read_matrix_text
from triplesift.sources.ntriples import read_ntriples
from triplesift.sources.run_folder import RunFolder, Stage

# Each filter mode selects a different subset of this graph.
GRAPH = parse_triples("apb apc aqd bpg brh epf grh")
EXPECTED_BY_MODE = {
    "triples": "apc aqd epf",
    "nodes": "apb apc aqd bpg brh epf",
    "predicates": "apb apc bpg epf",
    "non-predicates": "apb apc aqd bpg brh",
}
SHORT_WALK_SETTINGS = WalkSettings(max_steps=4)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("source")
    lines = [" ".join(triple) + " ." for triple in GRAPH]
    (source_dir / "graph.nt").write_text("\n".join([*lines, "not a statement"]))
    return str(source_dir)


@pytest.fixture(scope="module")
def run(spark, source, tmp_path_factory) -> RunFolder:
    root = str(tmp_path_factory.mktemp("run"))
    reduce_files(spark, source, root)
    return RunFolder(spark, root)


def read_entity_scores(run: RunFolder):
    scored_df = decode_scores(run.read(Stage.ENTITY_SCORES), run.read(Stage.ENTITIES))
    return scored_df.select("term", "score")


def snapshot_mtimes(root: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize("folder", EXPECTED_BY_MODE)
def test_each_filter_mode_writes_expected_triples(spark, run, folder):
    assert_rows_equal(
        read_ntriples(spark, run.path(f"filter/{folder}")),
        parse_triples(EXPECTED_BY_MODE[folder]),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_entity_filter_scans_triples_once(run):
    filtered_df = select_triples_by_mode(run, FilterMode.NODES)
    plan = filtered_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("struct<s:string,p:string,o:string>") == 1
    assert plan.count("Join") == 3
    assert_rows_equal(filtered_df, parse_triples(EXPECTED_BY_MODE["nodes"]))


def test_stored_scores_match_dense_reference(run):
    reference = DenseGraph(GRAPH)
    assert_rows_equal(read_entity_scores(run), reference.rank()[0].items())
    assert_rows_equal(run.read(Stage.RANK_SUMMARY), [(23, True)])
    triples_df = decode_scores(run.read(Stage.TRIPLE_SCORES), run.read(Stage.TRIPLES))
    expected = [(*triple, score) for triple, score in reference.triple_scores().items()]
    assert_rows_equal(triples_df.select("s", "p", "o", "score"), expected)


@pytest.mark.parametrize("matrix", [Stage.W, Stage.F])
def test_matrices_are_stochastic_and_have_readable_copies(spark, run, matrix):
    cells_df = run.read(matrix)
    assert_rows_equal(
        read_matrix_text(spark, run.path(f"{matrix.folder}_readable")),
        sorted_rows(cells_df),
    )
    assert all(
        total == pytest.approx(1)
        for _, total in sorted_rows(cells_df.groupBy("i").sum("val"))
    )


def test_statistics_report_is_single_file_with_four_lines(run):
    (report_file,) = Path(run.path("statistics")).glob("part-*")
    lines = report_file.read_text().splitlines()
    assert lines[:2] == ["Number of Triples: 7", "Number of Entities: 11"]
    assert [line.rstrip("0123456789") for line in lines[2:]] == [
        "Parsing File Time: ",
        "Matrix Generation Time: ",
    ]
    assert_rows_equal(
        run.read(Stage.MALFORMED).select("line_text"), [("not a statement",)]
    )


def test_rerun_does_not_modify_files(spark, source, run):
    mtimes_before = snapshot_mtimes(run.root)
    reduce_files(spark, source, run.root)
    assert snapshot_mtimes(run.root) == mtimes_before


def test_unknown_mode_is_rejected_before_writing_output(spark, source, tmp_path):
    with pytest.raises(ValueError, match="NON_PREDICATES"):
        filter_run(spark, str(tmp_path), "nodes")
    with pytest.raises(ValueError, match="unknown filter mode"):
        reduce_files(spark, source, str(tmp_path), ["TRIPLES", "EDGES"])
    assert not snapshot_mtimes(str(tmp_path))


def test_restart_skips_completed_stages_and_reruns_incomplete_ones(
    spark, source, tmp_path, monkeypatch
):
    root, write_once = str(tmp_path), files.write_once

    def make_crashing_writer(folder: str):
        def write_or_crash(session, path, write):
            if not path.endswith(folder):
                return write_once(session, path, write)
            Path(path).mkdir(parents=True)
            # Simulate a partially written file.
            Path(path, "part-0.parquet").write_text("half")
            raise SimulatedCrash

        return write_or_crash

    for folder in ("matrices/f", "dist/s_t"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(files, "write_once", make_crashing_writer(folder))
            reduce_files(spark, source, root, ["PREDICATES"], SHORT_WALK_SETTINGS)
    completed_mtimes = snapshot_mtimes(f"{root}/entities") | snapshot_mtimes(
        f"{root}/dist/s_n"
    )

    output_dirs = reduce_files(spark, source, root, ["PREDICATES"], SHORT_WALK_SETTINGS)
    assert completed_mtimes.items() <= snapshot_mtimes(root).items()
    scores, _ = DenseGraph(GRAPH).rank(max_steps=4)
    assert_rows_equal(read_entity_scores(RunFolder(spark, root)), scores.items())
    filtered_df = read_ntriples(spark, output_dirs[FilterMode.PREDICATES])
    assert_rows_equal(filtered_df, parse_triples(EXPECTED_BY_MODE["predicates"]))
    assert len(list(tmp_path.rglob("*unfinished*/part-0.parquet"))) == 2
