"""Command-line entry point: ``python -m triplesift.llm JOB TABLES OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from triplesift.llm.queries import JOBS
from triplesift.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "triplesift.llm",
        epilog="\n".join(f"{name:24}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="one of those below")
    parser.add_argument(
        "tables", help="the folder of Parquet tables that the job reads"
    )
    parser.add_argument("output", help="a new Parquet table for the result")
    parser.add_argument("--master", help="such as local[8]; spark-submit sets its own")
    parser.add_argument("--conf", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = build_session(f"triplesift-{args.job}", args.master, spark_conf)
    JOBS[args.job](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
