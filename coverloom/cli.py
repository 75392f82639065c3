"""Command-line interface: ``coverloom JOB --input FOLDER ... [--output FOLDER] [--set NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import ast
import dataclasses
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from coverloom import plans
from coverloom.errors import CoverloomError
from coverloom.session import build_session

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs exported by the modules in ``coverloom.plans``, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def _parse_literal(text: str):
    try:
        return ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return text


def parse_job_options(job: Job, overrides: Sequence[str]) -> dict:
    """Parse ``name=value`` strings into job kwargs. ``name.field=value`` overrides one field of a settings object."""
    defaults, options = job.__kwdefaults__ or {}, {}
    for override in overrides:
        key, _, value = override.partition("=")
        name, _, field = key.partition(".")
        if name not in defaults or (field and not hasattr(defaults[name], field)):
            raise ValueError(
                f"{job.__name__} has no parameter {key}; it takes {defaults or 'none'}"
            )
        current = options.get(name, defaults[name])
        options[name] = (
            dataclasses.replace(current, **{field: _parse_literal(value)})
            if field
            else _parse_literal(value)
        )
    return options


def _build_parser(
    available: dict[str, Job], description: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coverloom", description=description)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(available.items()):
        job_doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        input_help = "folders that hold the input tables, or the outputs of earlier jobs; the first to have a table counts"
        job_parser.add_argument("--input", required=True, nargs="+", help=input_help)
        if "output_dir" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--output", required=True, help="folder for what the job stores"
            )
        job_parser.add_argument(
            "--result",
            help="new Parquet folder for the returned rows; else the first are printed",
        )
        set_help = f"parameters and their defaults: {job.__kwdefaults__ or 'none'}"
        job_parser.add_argument(
            "--set", action="append", default=[], metavar="NAME=VALUE", help=set_help
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    available: dict[str, Job] | None = None,
    about: str = "Land-cover mapping from satellite imagery.",
) -> None:
    available = available or discover_jobs()
    parser = _build_parser(available, about)
    args = parser.parse_args(argv)
    job = available[args.job]
    try:
        options = parse_job_options(job, args.set)
    except ValueError as error:
        parser.error(str(error))
    if "output" in args:
        options["output_dir"] = args.output

    try:
        result_df = job(build_session(), args.input, **options)
    except CoverloomError as error:
        parser.exit(1, f"{args.job}: {error}\n")
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()
