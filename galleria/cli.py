"""Command-line interface: ``galleria JOB --source FOLDER [--target FOLDER] ...``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from galleria import model
from galleria.jobs import JOBS_BY_CATEGORY, JOBS, Job
from galleria.session import build_session
from galleria.shop import MissingTable, read_shop
from galleria.sources.scratch import temporary_tables
from galleria.sources.snapshot import CheckFailed

_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

_HELP = {
    "source": "a folder of shop tables, or the target of an earlier job",
    "target": "where the outputs are published; without one, in the checkpoint folder",
    "dump": "a dump file, a folder of them, a dump job's target or a table of lines",
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a job and return its exit code: 0 on success, 1 on a failed check, 2 on invalid input."""
    options = vars(build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("galleria").setLevel(logging.INFO)
    spark = build_session(options.pop("master"), dict(options.pop("conf")))
    try:
        _run(spark, JOBS[options.pop("job")], **options)
    except CheckFailed as failure:
        print(f"Check failed: {failure}", file=sys.stderr)
        return 1
    except (AnalysisException, FileNotFoundError, MissingTable, ValueError) as error:
        print(f"Error: {error}", file=sys.stderr)
        return 2
    return 0


def _run(
    spark: SparkSession,
    job: Job,
    show: int,
    save: str | None,
    fail_where: str | None,
    writes: str | None = None,
    **arguments: Any,
) -> None:
    if writes:
        arguments["source"] = read_shop(spark, arguments["source"]).replace(
            {model.WRITES: writes}
        )
    with temporary_tables(spark):
        result_df = job(spark, **arguments)
        if save:
            result_df.write.parquet(save, mode="errorifexists")
            result_df = spark.read.parquet(save)
        result_df.show(show, truncate=60)
        if fail_where and (failed_count := result_df.filter(fail_where).count()):
            raise CheckFailed(f"{failed_count} rows where {fail_where}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="galleria",
        description="Spark jobs for the data of a multi-tenant shop.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="job",
        required=True,
        metavar="JOB",
        help="one of the jobs below; each has a --help",
    )
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            description=inspect.getdoc(job).replace("``", ""),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parameters = inspect.signature(job, eval_str=True).parameters
        for parameter in parameters.values():
            _add_option(subparser, parameter)
        if "source" in parameters:
            subparser.add_argument(
                "--writes", help="write requests that lie outside the source"
            )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        subparser.add_argument(
            "--save", help="a new Parquet folder for the whole result"
        )
        subparser.add_argument(
            "--fail-where", help="a SQL condition that no result row may meet"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, NAME=VALUE",
        )
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter, if its type can be parsed from a string."""
    annotation = parameter.annotation
    is_list = get_origin(annotation) is Sequence
    types = (
        get_args(annotation)
        if is_list or isinstance(annotation, UnionType)
        else [annotation]
    )
    converters = [
        _CONVERTERS[arg_type] for arg_type in types if arg_type in _CONVERTERS
    ]
    if annotation is bool:
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    elif converters:
        option_kwargs = {"type": converters[0], "nargs": "+" if is_list else None}
    else:
        return
    required = parameter.default is parameter.empty
    default = None if required else parameter.default
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=required,
        default=default,
        help=_HELP.get(
            parameter.name, None if default is None else "default: %(default)s"
        ),
        **option_kwargs,
    )


def _format_job_list() -> str:
    lines = []
    for category, jobs in JOBS_BY_CATEGORY.items():
        lines.append(f"\n{category}:")
        for job in jobs:
            summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
            lines.append(f"  {job.__name__}\n      {summary}")
    return "\n".join(lines)
