"""Command-line interface: ``python -m reviewrank <job> <data_dir> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from reviewrank.plans import (
    bm25,
    evaluation,
    ingest,
    learning,
    models,
    places,
    profiles,
    reports,
    reviews,
    text,
    tfidf,
    wording,
)
from reviewrank.session import build_session
from reviewrank.sources.scratch import scratch_scope
from reviewrank.streaming import intake, measurements, search

_JOB_MODULES = (
    *(
        evaluation,
        ingest,
        reviews,
        text,
        wording,
        profiles,
        bm25,
        tfidf,
        models,
        reports,
        places,
    ),
    *(learning, intake, search, measurements),
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions that take ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser("reviewrank", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run one job, and save its result or show the first rows."""
    arguments = vars(build_parser(modules).parse_args(argv))
    job = arguments.pop("job")
    output_path = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reviewrank").setLevel(logging.INFO)
    spark = build_session(settings)
    with scratch_scope(spark):
        result = job(spark, **arguments)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(truncate=60)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    option = "--" + parameter.name.replace("_", "-")
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif isinstance(default, bool):
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    elif default is None:
        parser.add_argument(option)
    else:
        parser.add_argument(
            option, type=type(default), default=default, help=f"[{default}]"
        )
