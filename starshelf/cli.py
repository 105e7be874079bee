"""Command-line interface with one subcommand per job. Job parameters are exposed as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from starshelf.plans import (
    book_reports,
    classifiers,
    comment_terms,
    conversion,
    evaluation,
    experiments,
    line_files,
    neighbours,
    rating_tables,
    sentiment,
    suggestions,
    training,
    vocabularies,
    workflow,
)
from starshelf.session import build_session
from starshelf.streaming import comment_streams, rating_streams, request_streams

JOB_MODULES = (
    workflow,
    line_files,
    rating_tables,
    comment_terms,
    vocabularies,
    classifiers,
    sentiment,
    conversion,
    training,
    experiments,
    evaluation,
    suggestions,
    neighbours,
    book_reports,
    rating_streams,
    comment_streams,
    request_streams,
)
JOB_PARAMETERS = ["spark", "data_dir"]

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions whose first two parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == JOB_PARAMETERS
    }


JOBS = discover_jobs(*JOB_MODULES)


def _get_option_defaults(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter.default
        for name, parameter in parameters.items()
        if name not in JOB_PARAMETERS
    }


def _add_options(parser: argparse.ArgumentParser, defaults: dict[str, object]) -> None:
    for name, default in defaults.items():
        if dataclasses.is_dataclass(default):
            _add_options(parser, dataclasses.asdict(default))
            continue
        if isinstance(default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif isinstance(default, tuple):
            kwargs = {"nargs": "+", "type": type(default[0])}
        else:
            kwargs = {"type": str if default is None else type(default)}
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help=f"default: {default!r}",
            **kwargs,
        )


def build_parser(
    jobs: Jobs = JOBS,
    prog: str = "starshelf",
    summary: str = "Turn ratings and comments into book suggestions.",
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=prog, description=summary)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result",
            help="write the job's result to this new Parquet folder instead of showing it",
        )
        subparser.set_defaults(function=job)
        _add_options(subparser, _get_option_defaults(job))
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    def get_option(name: str, default: object) -> object:
        if dataclasses.is_dataclass(default):
            return type(default)(
                **{field: getattr(args, field) for field in dataclasses.asdict(default)}
            )
        return getattr(args, name)

    job = args.function
    result_df = job(
        spark,
        args.data_dir,
        **{
            name: get_option(name, default)
            for name, default in _get_option_defaults(job).items()
        },
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("starshelf").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)
