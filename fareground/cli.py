"""Command-line interface: ``fareground JOB [options]`` runs a job and prints or saves its result.

Subcommands and options are generated from job signatures, so a new job function needs no entry here.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Collection, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fareground.plans import (
    centroids,
    classification,
    cleaning,
    complaint_lines,
    complaint_steps,
    demand,
    durations,
    fares,
    features,
    loading,
    longest_trips,
    maintenance,
    matching,
    places,
    topics,
    trends,
    trip_steps,
    vendor_reports,
    views,
    words,
)
from fareground.session import build_session
from fareground.streaming import complaints, follow, trips

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    loading,
    maintenance,
    cleaning,
    centroids,
    longest_trips,
    matching,
    vendor_reports,
    fares,
    places,
    demand,
    durations,
    views,
    complaint_lines,
    words,
    features,
    classification,
    topics,
    trends,
    trips,
    complaints,
    follow,
    trip_steps,
    complaint_steps,
)


def _argparse_option(parameter: inspect.Parameter) -> dict | None:
    """Return the ``add_argument`` kwargs for a parameter, or None if the CLI does not support its type."""
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    if typing.get_args(annotation)[1:] == (type(None),):
        annotation = typing.get_args(annotation)[0]
    value_types = list(typing.get_args(annotation) or [annotation])
    if value_types not in ([str], [int], [float]):
        return None
    option = {"type": value_types[0]}
    if typing.get_origin(annotation) in (Sequence, Collection):
        option["nargs"] = "*"
    if parameter.default is parameter.empty:
        return {**option, "required": True}
    return {**option, "default": parameter.default, "help": "default: %(default)s"}


def _job_options(job: Job) -> dict[str, dict | None]:
    return {
        name: _argparse_option(parameter)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]
    }


def _is_job(function: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(function)
        or function.__module__ != module_name
        or function.__name__[0] == "_"
    ):
        return False
    annotations = function.__annotations__
    has_job_signature = (
        annotations.get("spark") is SparkSession
        and annotations.get("return") is DataFrame
    )
    return has_job_signature and None not in _job_options(function).values()


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return jobs by name: public functions that take a session and CLI-compatible values and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if _is_job(function, module.__name__)
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="fareground", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter, option in _job_options(job).items():
            subparser.add_argument(f"--{parameter.replace('_', '-')}", **option)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="store the result as Parquet at this new path",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=100,
            help="rows to print otherwise",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse ``argv`` and run the selected job from ``modules``."""
    options = vars(build_parser(modules).parse_args(argv))
    job, output_path, show_rows = (
        options.pop(name) for name in ("job", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fareground").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(show_rows, truncate=60)
