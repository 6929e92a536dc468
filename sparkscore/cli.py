"""Command-line interface: ``python -m sparkscore <job> <data_dir> [options]``.

A job's options and help text come from its function's signature and docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from sparkscore.runtime import get_session

# Every public function defined in these modules is exposed as a job.
JOB_MODULES = (
    "plans.landing",
    "plans.ingestion",
    "plans.exploration",
    "plans.preparation",
    "plans.training",
    "plans.end_to_end",
    "plans.saved_models",
    "plans.holdout",
    "plans.service",
    "plans.uploads",
    "plans.tracking",
    "plans.registry",
    "plans.histories",
    "plans.promotion",
    "streaming.requests",
    "streaming.uploads",
    "streaming.releases",
    "streaming.monitoring",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    modules = [import_module(f"sparkscore.{name}") for name in JOB_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="sparkscore", description="Loan-default scoring jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(command, parameter)
    return parser


def _add_parameter(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is parameter.empty:
        command.add_argument(parameter.name)
    elif default is None:
        command.add_argument(flag)
    elif isinstance(default, tuple):
        command.add_argument(
            flag,
            type=type(default[0]),
            nargs="*",
            default=default,
            help="default: %(default)s",
        )
    elif isinstance(default, bool):
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        command.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result or show the first rows."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    output_path = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sparkscore").setLevel(logging.INFO)
    try:
        result = job(get_session(), **arguments)
    except (FileNotFoundError, LookupError, ValueError) as error:
        parser.exit(1, f"{job.__name__}: {error}\n")
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
