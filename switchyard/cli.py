"""Command-line interface: ``python -m switchyard JOB SOURCE [--option value ...]``.

Each job is exposed as a subcommand, with its parameters as options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from switchyard import plans, streaming
from switchyard.operators.rules import RulesBroken
from switchyard.session import build_session
from switchyard.sources.dataset import MissingTable, open_dataset
from switchyard.sources.jdbc import DatabaseError

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public ``(spark, source, ...)`` functions in the job packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "source"]
                if (
                    has_job_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show or save its result, and return the exit status."""
    jobs = discover_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    name, num_rows, output_path, file_format = (
        options.pop(key) for key in ("job", "show", "save", "format")
    )
    spark = build_session()
    try:
        if path_overrides := options.pop("read"):
            options["source"] = open_dataset(spark, options["source"]).with_files(
                **path_overrides
            )
        result_df = jobs[name](spark, **options)
    except (
        ValueError,
        MissingTable,
        FileExistsError,
        RulesBroken,
        DatabaseError,
    ) as error:
        print(f"{name}: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.option("header", True).save(output_path, file_format)
    else:
        result_df.show(num_rows, truncate=60)
    return 0


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="switchyard", description="Jobs on rail operations data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--read",
            action=_NameValuePairs,
            nargs="+",
            metavar="TABLE=PATH",
            help="take a table or feed from elsewhere than the source",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder instead"
        )
        subparser.add_argument(
            "--format", default="parquet", help="of the saved result"
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: Any
) -> None:
    required = parameter.default is parameter.empty
    if parameter.name == "source":
        subparser.add_argument(
            "source", nargs=None if required else "?", help="what to read"
        )
        return
    option_type = (
        get_args(type_hint)[0] if isinstance(type_hint, UnionType) else type_hint
    )
    option_kwargs = {
        bool: {"action": "store_true"},
        Sequence: {"nargs": "+"},
        Mapping: {"action": _NameValuePairs, "nargs": "+", "metavar": "NAME=VALUE"},
    }.get(get_origin(option_type) or option_type, {"type": option_type})
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=required,
        default=argparse.SUPPRESS,
        help=(
            None
            if required or not parameter.default
            else f"default: {parameter.default}"
        ),
        **option_kwargs,
    )


class _NameValuePairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))
