"""Command-line interface: each job in ``tallyard.plans`` is a subcommand, with its parameters as arguments."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from tallyard.errors import TallyardError
from tallyard.plans import (
    customers,
    exports,
    forecasting,
    gold,
    ingestion,
    profiling,
    recommending,
    sales,
    streams,
    validation,
)
from tallyard.session import build_session
from tallyard.sources.scratch import materialize

JOB_MODULES = (
    ingestion,
    profiling,
    validation,
    gold,
    exports,
    customers,
    sales,
    forecasting,
    recommending,
    streams,
)

# Some jobs report failures in their result instead of raising. Any row matching the predicate fails the command.
FAILURE_CONDITIONS = {
    "load_csv_directory": "status = 'failed'",
    "load_csv_to_database": "status = 'failed'",
    "gold_validation_gate": "NOT passed",
    "gold_release": "NOT passed",
    "check_join_cardinality": "NOT passed",
    "check_value_rules": "NOT passed",
}

_OPTION_TYPES = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    date: date.fromisoformat,
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions defined in ``modules`` that return a DataFrame, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and job.__annotations__["return"] is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tallyard", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            converter = _OPTION_TYPES.get(parameter.annotation)
            option = "--" + parameter.name.replace("_", "-")
            if parameter.annotation is bool:
                subparser.add_argument(
                    option,
                    action=argparse.BooleanOptionalAction,
                    default=parameter.default,
                )
            elif converter and parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=converter)
            elif converter:
                subparser.add_argument(
                    option,
                    type=converter,
                    default=parameter.default,
                    help="default: %(default)s",
                )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="also write the result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print; default: 20",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run one job. Return exit code 1 if it raises ``TallyardError`` or reports a failure, otherwise 0."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyard").setLevel(logging.INFO)
    spark = build_session()
    try:
        result_df = discover_jobs(modules)[job_name](spark, **options)
    except TallyardError as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    elif job_name in FAILURE_CONDITIONS:
        result_df = materialize(result_df, job_name)
    result_df.show(num_rows, truncate=60)
    return int(
        job_name in FAILURE_CONDITIONS
        and not result_df.filter(FAILURE_CONDITIONS[job_name]).isEmpty()
    )
