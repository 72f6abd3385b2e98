"""Command-line interface: ``python -m statmill JOB DATA_DIR [options]``.

A job's keyword-only parameters are exposed as command-line options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_origin

from pyspark.sql import SparkSession

from statmill.errors import MissingInputError
from statmill.jobs import JOBS
from statmill.session import build_session

logger = logging.getLogger(__name__)


def _job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    if option.default is option.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": option.default, "help": "default: %(default)s"}
    if option.annotation is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif option.annotation in (int, float):
        kwargs["type"] = option.annotation
    elif option.annotation == int | None:
        kwargs["type"] = int
    elif get_origin(option.annotation) is Sequence:
        kwargs["nargs"] = "+"
    parser.add_argument("--" + option.name.replace("_", "-"), **kwargs)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="statmill", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--output", help="new folder for the result; without it, rows are shown"
        )
        subparser.add_argument("--format", default="parquet", help="format of --output")
        for option in _job_options(job):
            _add_option(subparser, option)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the selected job, write or show its result, and return the exit code."""
    job = args.function
    options = {option.name: getattr(args, option.name) for option in _job_options(job)}
    try:
        result = job(spark, args.data_dir, **options)
    except MissingInputError as error:
        logger.error("%s", error)
        return 1
    if args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        result.show(truncate=False)
    return 0


def main(jobs: Mapping[str, Callable] = JOBS) -> int:
    """Parse the command line and run the selected job in its own Spark session."""
    args = build_parser(jobs).parse_args()
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("statmill").setLevel(logging.INFO)
    with build_session() as spark:
        return run(spark, args)
