"""Command-line interface. Run with ``python -m triplesift <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from triplesift.jobs import load
from triplesift.jobs.filter import filter_run
from triplesift.jobs.generate import generate
from triplesift.jobs.rank import rank, rank_resumably
from triplesift.jobs.reduce import reduce_files
from triplesift.operators.filters import FilterMode
from triplesift.operators.walk import DEFAULT_SETTINGS, WalkSettings
from triplesift.queries import catalog
from triplesift.queries.outputs import outputs_under
from triplesift.session import build_session
from triplesift.sources.ntriples import read_numbered_lines
from triplesift.sources.run_folder import RunFolder, Stage

MODES = list(FilterMode.__members__)

_ARGUMENTS = {
    "source": {"help": "a file or folder of N-Triples, perhaps compressed"},
    "root": {"help": "the folder that holds the run"},
    "mode": {"choices": MODES, "help": "what must score above the mean"},
    "quarantine": {"help": "a new Parquet table for the malformed lines"},
    "name": {
        "choices": catalog.QUERIES,
        "metavar": "name",
        "help": "see the queries command",
    },
    "tables": {"help": "the folder of Parquet tables that the query reads"},
    "output": {"help": "a new Parquet table for the result"},
    "--files": {
        "help": "a folder for the runs, exports and models that the query writes"
    },
    "--modes": {
        "choices": MODES,
        "nargs": "+",
        "default": MODES,
        "help": "default: all four",
    },
    "--strict": {"action": "store_true", "help": "fail on a malformed line"},
    "--sort-ids": {
        "action": "store_true",
        "help": "number triples and terms in sorted order",
    },
    "--distinct": {
        "action": "store_true",
        "help": "give a repeated triple no extra weight",
    },
    "--resumable": {
        "action": "store_true",
        "help": "save every step and continue from the last",
    },
    "--damping": {"type": float, "default": DEFAULT_SETTINGS.damping},
    "--tolerance": {"type": float, "default": DEFAULT_SETTINGS.tolerance},
    "--max-steps": {"type": int, "default": DEFAULT_SETTINGS.max_steps},
}
_WALK_ARGUMENTS = ("--damping", "--tolerance", "--max-steps")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        print(
            "\n".join(
                f"{name:26} {catalog.get_query_summary(name)}"
                for name in catalog.QUERIES
            )
        )
        return
    spark_conf = dict(entry.split("=", 1) for entry in options.conf)
    options.run(
        build_session(f"triplesift-{options.command}", options.master, spark_conf),
        options,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "triplesift", description="Rank and reduce RDF graphs."
    )
    parser.add_argument("--master", help="such as local[8]; spark-submit sets its own")
    parser.add_argument("--conf", action="append", default=[], metavar="NAME=VALUE")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *arguments: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    add_command(
        "generate", _generate, "source", "root", "--strict", "--sort-ids", "--distinct"
    )
    add_command("rank", _rank, "root", "--resumable", *_WALK_ARGUMENTS)
    add_command("filter", _filter, "root", "mode")
    add_command("reduce", _reduce, "source", "root", "--modes", *_WALK_ARGUMENTS)
    add_command("load", _load, "source", "root", "--strict")
    add_command("validate", _validate, "source", "quarantine")
    add_command("query", _query, "name", "tables", "output", "--files")
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn N-Triples files into dictionaries and transition matrices."""
    flags = {
        name: getattr(options, name) for name in ("strict", "sort_ids", "distinct")
    }
    generate(spark, options.source, options.root, **flags)


def _rank(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score a run's entities and triples."""
    (rank_resumably if options.resumable else rank)(
        spark, options.root, _build_walk_settings(options)
    )
    steps, converged = RunFolder(spark, options.root).read(Stage.RANK_SUMMARY).first()
    print(
        f"{'converged' if converged else 'stopped without converging'} after {steps} steps"
    )


def _filter(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the part of a ranked run that scores above the mean."""
    print(filter_run(spark, options.root, options.mode))


def _reduce(spark: SparkSession, options: argparse.Namespace) -> None:
    """Generate, rank and filter in one go."""
    output_paths = reduce_files(
        spark,
        options.source,
        options.root,
        options.modes,
        _build_walk_settings(options),
    )
    print("\n".join(output_paths.values()))


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load N-Triples files into a Parquet table of canonical terms."""
    load.load_files(spark, options.source, options.root, strict=options.strict)


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Quarantine a dump's malformed lines and show the files that have most."""
    report_df = load.validate_lines(
        read_numbered_lines(spark, options.source), options.quarantine
    )
    report_df.orderBy(report_df.n_malformed.desc(), "file_name").show(truncate=False)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query and store its result."""
    with outputs_under(options.files):
        catalog.QUERIES[options.name](spark, options.tables).write.parquet(
            options.output
        )


def _build_walk_settings(options: argparse.Namespace) -> WalkSettings:
    return WalkSettings(options.damping, options.tolerance, options.max_steps)
