"""The command line: refresh the model, ask it a question, export it, or run a ready-made query."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_number

from starloom.config import RefreshConfig, read_settings
from starloom.plans.exports import build_wide_sales
from starloom.plans.naming import rename_to_portuguese
from starloom.plans.refresh import read_model, refresh
from starloom.plans.reports import query_model
from starloom.quality.profiles import PROFILE_KEY
from starloom.queries.catalog import get_all_queries
from starloom.session import build_session
from starloom.storage.sinks import write_tables
from starloom.storage.workspace import work_scope


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a CLI command. On failure, the process exits with a traceback and a non-zero status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show when there is no --output"
    )

    command = subparsers.add_parser(
        "refresh", help="rebuild the stored model and show the category report"
    )
    command.add_argument("config", help="a YAML, TOML or JSON file of settings")
    command.set_defaults(run=_run_refresh)

    command = subparsers.add_parser(
        "sql", parents=[output_parser], help="answer SQL over a stored model"
    )
    command.add_argument("model", help="the output_path of a refresh")
    command.add_argument(
        "question", help="SQL over the tables' English or Portuguese names"
    )
    command.set_defaults(run=_run_sql)

    command = subparsers.add_parser(
        "export", help="copy a stored model into the layout that other tools expect"
    )
    command.add_argument("model", help="the output_path of a refresh")
    command.add_argument(
        "layout",
        choices=["wide", "portuguese"],
        help="one flat table, or the six tables renamed",
    )
    command.add_argument(
        "output",
        help="gets a folder per exported table, replacing those of an earlier export",
    )
    command.set_defaults(run=_run_export)

    command = subparsers.add_parser(
        "query", parents=[output_parser], help="run a ready-made query"
    )
    command.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help="one of the names that 'list' shows",
    )
    command.add_argument("data_dir", help="the folder of Parquet exports")
    command.add_argument(
        "--root",
        help="where a job keeps its tables; give it again to resume a load or stream",
    )
    command.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="show the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _run_refresh(options: argparse.Namespace) -> None:
    settings = read_settings(options.config)
    config = RefreshConfig.from_mapping(settings)
    logging.getLogger("starloom").setLevel(settings.get("log_level", "INFO"))
    result = refresh(build_session(**settings.get("spark", {})), config)
    if result.checks is not None:
        _show_report(
            "Checks", result.checks.orderBy("passed", "table_name", "check_name")
        )
    for title, drift in (
        ("Drift in the sources", result.source_drift),
        ("Drift in the model", result.drift),
    ):
        if drift is not None:
            _show_report(title, drift.where("drifted").orderBy(*PROFILE_KEY, "metric"))
    _show_report(
        f"Top categories of {config.year}",
        result.report.withColumn("revenue", format_number("revenue", 2)),
    )


def _show_report(title: str, report: DataFrame) -> None:
    """Print a report in full. Its row count must be bounded by the config rather than by data volume."""
    print(title)
    report.show(report.count(), truncate=False)


def _run_sql(options: argparse.Namespace) -> None:
    model = read_model(build_session(), options.model)
    _write_or_show(
        query_model(model | rename_to_portuguese(model), options.question), options
    )


def _run_export(options: argparse.Namespace) -> None:
    model = read_model(build_session(), options.model)
    if options.layout == "wide":
        write_tables(
            {"sales_wide": build_wide_sales(model)},
            options.output,
            {"sales_wide": ["year", "month"]},
        )
    else:
        write_tables(rename_to_portuguese(model), options.output)


def _run_query(options: argparse.Namespace) -> None:
    query = get_all_queries()[options.name]
    if options.root:
        if "root" not in inspect.signature(query).parameters:
            raise SystemExit(f"{options.name} keeps no tables, so it takes no --root")
        query = partial(query, root=options.root)
    spark = build_session()
    with work_scope(spark):
        _write_or_show(query(spark, options.data_dir), options)


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in get_all_queries().items():
        print(f"{name:30}{query.__doc__}")


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
