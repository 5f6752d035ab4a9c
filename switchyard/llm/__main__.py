"""Command-line interface: ``python -m switchyard.llm JOB CORPUS [--save PATH]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from switchyard.llm import jobs
from switchyard.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="switchyard.llm", description=jobs.__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__:
            subparser = subparsers.add_parser(
                name, help=job.__doc__.splitlines()[0].replace("%", "%%")
            )
            subparser.add_argument("corpus", help="the folder to read")
            subparser.add_argument(
                "--save", metavar="PATH", help="write the whole result to a new folder"
            )
            subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    result_df = options.job(build_session(), options.corpus)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
