"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from typing import get_args, get_origin

from reelmart import commands
from reelmart.catalog import Job, discover_jobs, get_module_jobs
from reelmart.session import build_session
from reelmart.sources.scratch import scratch_scope
from reelmart.sources.shop import NORMALIZED_SOURCE


def amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error


_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat, Decimal: amount}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    spark_conf = {NORMALIZED_SOURCE: "true"} if options.pop("normalized", False) else {}
    logging.basicConfig(format="%(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    spark = build_session(f"reelmart {job.__name__}", settings=spark_conf)
    with scratch_scope(spark):
        result = job(spark, **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(num_rows, truncate=60)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser for the given jobs, defaulting to the warehouse jobs."""
    parser = argparse.ArgumentParser("reelmart", description="Run a job.")
    if jobs is None:
        jobs = discover_jobs() | get_module_jobs(commands)
        help_text = "read the source folder in the normalized layout"
        parser.add_argument("--normalized", action="store_true", help=help_text)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        help_text = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        subparser.add_argument(
            parameter.name, type=_PARSERS.get(parameter.annotation, str)
        )
        return
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if arg_type is bool:
        kwargs["action"] = "store_true"
    else:
        kwargs["type"] = _PARSERS.get(arg_type, arg_type)
    if get_origin(parameter.annotation) is tuple:
        kwargs["nargs"] = "+"
    subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
