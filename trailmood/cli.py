"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from trailmood.jobs import checkin_files, deliveries, intake, publishing, tweet_files
from trailmood.plans.catalog import all_queries
from trailmood.scratch import scratch_scope
from trailmood.session import build_session
from trailmood.sinks.files import (
    require_no_input_overlap,
    write_first_rows,
    write_parquet,
)
from trailmood.streaming.runner import run_stream


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query on a data directory."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(f"no query is called {name}; the list command shows them all")
    return queries[name](spark, data_dir)


def export_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str,
    *,
    first: int = 0,
    order_by: str | None = None,
    descending: bool = False,
    n_files: int | None = None,
) -> None:
    """Write a built-in query's result as text, limited to ``first`` rows (0 for no limit).

    ``order_by`` is a comma-separated list of sort columns; ``descending`` reverses the sort order.
    """
    require_no_input_overlap(spark, output, data_dir)
    direction = desc if descending else asc
    sort_columns = (
        [direction(column) for column in order_by.split(",")] if order_by else []
    )
    df = run_query(spark, name, data_dir)
    write_first_rows(df, output, first, order_by=sort_columns, n_files=n_files)


COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "sentiment-report": tweet_files.report_sentiment,
    "author-weekdays": tweet_files.list_author_weekdays,
    "local-time": checkin_files.rewrite_in_local_time,
    "tag-cities": checkin_files.tag_with_cities,
    "census": checkin_files.take_census,
    "session-histogram": checkin_files.report_session_sizes,
    "session-distances": checkin_files.measure_sessions,
    "top-sessions": checkin_files.export_top_sessions,
    "first-records": checkin_files.export_first_records,
    "validate": intake.validate_lines,
    "load-archive": deliveries.load_archive,
    "merge-checkins": deliveries.merge_checkins,
    "merge-tweets": deliveries.merge_tweets,
    "apply-gazetteer": deliveries.apply_gazetteer,
    "release": publishing.release_checkins,
    "session-map": publishing.export_session_map,
    "venue-catalog": publishing.catalog_venues,
    "repair": publishing.repair_archive,
    "regulars": publishing.record_regulars,
    "stream": run_stream,
    "query": run_query,
    "export-query": export_query,
}

_OPTION_TYPES = {"int": int, "float": float, "str": str}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show or save its result unless the job writes its own output."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    master = args.pop("master")
    if command == "list":
        for name, query in all_queries().items():
            print(f"{name:36}{_get_docstring_summary(query)}")
        return

    save_path = args.pop("save", None)
    spark = build_session(master, dict(pair.split("=", 1) for pair in args.pop("conf")))
    with scratch_scope(spark):
        result = COMMANDS[command](spark, **args)
        if save_path:
            write_parquet(result, save_path)
        elif _only_returns_rows(COMMANDS[command]):
            result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trailmood", description="Check-in and tweet analytics."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        if _only_returns_rows(job):
            subparser.add_argument(
                "--save", metavar="FOLDER", help="write all rows as Parquet"
            )
    return parser


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    type_name = parameter.annotation.removesuffix(" | None")
    if type_name == "bool":
        subparser.add_argument(flag, action="store_true")
    elif parameter.kind is parameter.KEYWORD_ONLY:
        subparser.add_argument(
            flag,
            type=_OPTION_TYPES[type_name],
            default=parameter.default,
            help="default: %(default)s",
        )
    else:
        subparser.add_argument(parameter.name, type=_OPTION_TYPES[type_name])


def _only_returns_rows(job: Callable[..., DataFrame | None]) -> bool:
    signature = inspect.signature(job)
    return (
        signature.return_annotation == "DataFrame"
        and "output" not in signature.parameters
    )


def _get_docstring_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).splitlines()[0]
