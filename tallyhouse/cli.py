"""Command-line interface: run a plan, run a streaming job, or pull extracts from databases."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import streaming
from tallyhouse.plans.directory import PLANS, Plan
from tallyhouse.plans.estate.pull import pull_extracts
from tallyhouse.session import build_session
from tallyhouse.sources.databases import Databases, Endpoint
from tallyhouse.sources.sinks import publish

PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _add_keyword_arguments(parser: argparse.ArgumentParser, plan: Plan) -> None:
    """Add an option for each keyword-only plan parameter of a supported scalar or sequence type."""
    for param in inspect.signature(plan).parameters.values():
        param_type = param.annotation
        if get_origin(param_type) is UnionType:
            param_type = get_args(param_type)[0]
        is_list = get_origin(param_type) is Sequence
        parse = PARSERS.get(get_args(param_type)[0] if is_list else param_type)
        if parse and param.kind is param.KEYWORD_ONLY:
            parser.add_argument(
                "--" + param.name.replace("_", "-"),
                type=parse,
                nargs="*" if is_list else None,
                required=param.default is param.empty,
                default=argparse.SUPPRESS,
            )


def _run_stream(
    spark: SparkSession, job: str, inbox: str, target: str, every: str | None
) -> DataFrame:
    stream = getattr(streaming, job)(spark, inbox, target)
    stream.start(every=every).awaitTermination()
    return stream.result()


def _run_pull(
    spark: SparkSession,
    url: str,
    target: str,
    scheduler: Sequence[Sequence[str]],
    catalog: Sequence[Sequence[str]],
) -> DataFrame:
    schedulers, catalogs = (
        [Endpoint(*pair) for pair in pairs] for pairs in (scheduler, catalog)
    )
    return pull_extracts(
        spark, Databases(url), target, schedulers=schedulers, catalogs=catalogs
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per plan, plus ``stream`` and ``pull``."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job: Plan, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument(
            "--output", help="a new folder to store the result in, not to show it"
        )
        subparser.set_defaults(run=job)
        return subparser

    for name, plan in PLANS.items():
        plan_parser = add_command(name, plan, plan.__doc__.splitlines()[0])
        plan_parser.add_argument("source", help="the folder that holds the extracts")
        _add_keyword_arguments(plan_parser, plan)

    stream_parser = add_command(
        "stream",
        _run_stream,
        "Keep a table current from files that arrive in a folder.",
    )
    stream_parser.add_argument("job", choices=streaming.__all__)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument("target")
    stream_parser.add_argument(
        "--every", help="an interval such as '5 minutes'; else catch up and stop"
    )

    pull_parser = add_command(
        "pull", _run_pull, "Pull the extracts from database servers over JDBC."
    )
    pull_parser.add_argument(
        "url", help="a JDBC URL with {server} and {database} in it"
    )
    pull_parser.add_argument("target")
    for option in ("--scheduler", "--catalog"):
        pull_parser.add_argument(
            option, nargs=2, action="append", default=[], metavar=("SERVER", "DB")
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand and write its result to ``--output``, or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    run = options.pop("run")
    output = options.pop("output")
    result = run(spark or build_session(), **options)
    if output:
        publish(result, output, mode="errorifexists")
    else:
        result.show(truncate=False)
