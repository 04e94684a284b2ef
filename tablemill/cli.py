"""Run a job from the command line: ``python -m tablemill <job> <inputs> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame

from tablemill import plans
from tablemill.session import build_session
from tablemill.sources.catalog import run_sql

# argparse options by parameter annotation. Other types, such as models, can only be passed from Python.
_ARG_OPTIONS_BY_TYPE = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[str]": {"type": str, "nargs": "+"},
    "Sequence[int]": {"type": int, "nargs": "+"},
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs exported by the packages under ``tablemill.plans``, keyed by name."""
    packages = [
        import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to ``sql`` plus all jobs from ``find_jobs``."""
    parser = argparse.ArgumentParser(
        prog="tablemill", description="Run one of the ready-made jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or {"sql": run_sql, **find_jobs()}).items():
        params = list(inspect.signature(job).parameters.values())[1:]
        arg_options = {
            p.name: _ARG_OPTIONS_BY_TYPE.get(p.annotation.removesuffix(" | None"))
            for p in params
        }
        if any(
            param.default is param.empty and not arg_options[param.name]
            for param in params
        ):
            continue
        description = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        command = subparsers.add_parser(
            name, help=description.split("\n\n")[0], description=description
        )
        command.set_defaults(job=job)
        for param in params:
            if param.default is param.empty:
                command.add_argument(param.name, **arg_options[param.name])
            elif options := arg_options[param.name]:
                flag = "--" + param.name.replace("_", "-")
                command.add_argument(
                    flag, default=param.default, help="default: %(default)s", **options
                )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing its start",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablemill").setLevel(logging.INFO)
    result = job(build_session(job.__name__), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)
