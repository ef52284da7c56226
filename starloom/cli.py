"""Command-line interface: ``python -m starloom JOB INPUT_DIR [options]``.

A job is a public function in :mod:`starloom.plans` or :mod:`starloom.streaming` that requires only a
Spark session and an input directory. Its remaining parameters are exposed as command-line options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from starloom import plans, streaming
from starloom.session import build_session

Job = Callable[..., DataFrame]

# Keyword arguments for add_argument, keyed by the job parameter's type annotation.
OPTION_TYPES = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[str]": {"nargs": "*"},
}


def _is_job_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "input_dir"]
        and signature.return_annotation == "DataFrame"
    )


def collect_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the jobs in the given modules, keyed by name."""
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {
        name: function
        for name, function in functions
        if not name.startswith("_") and _is_job_function(function)
    }


def find_jobs() -> dict[str, Job]:
    """Discover all batch and streaming jobs, keyed by name."""
    return collect_jobs(
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="starloom", description="Run a job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input_dir", help="the folder of input tables")
        subparser.add_argument(
            "--result-dir",
            help="a new folder for the result as Parquet; else its first rows are shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option = f"--{parameter.name.replace('_', '-')}"
            option_kwargs = OPTION_TYPES[parameter.annotation.removesuffix(" | None")]
            subparser.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **option_kwargs,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the arguments and run the selected job. ``jobs`` defaults to the result of :func:`find_jobs`."""
    options = vars(build_parser(jobs or find_jobs()).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show()
