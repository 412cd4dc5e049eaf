"""Profile, check, load and query e-commerce data."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderlake.analytics.sql_reports import run_sql
from orderlake.audit.row_lineage import trace_to_files
from orderlake.bronze.drift import detect_header_drift
from orderlake.bronze.events import EVENTS, ingest_event_files
from orderlake.bronze.export import export_raw_tables
from orderlake.bronze.ingest import ingest_folder, build_ingest_report
from orderlake.bronze.routing import route_files
from orderlake.jobs import all_jobs
from orderlake.plans.full_load import full_load
from orderlake.plans.incremental import load_new_files
from orderlake.quality.orders import check_order_files
from orderlake.quality.profile import profile_csv
from orderlake.session import build_session
from orderlake.storage.lakehouse import DEFAULT_CATALOG, DEFAULT_PREFIX, Lakehouse
from orderlake.storage.tables import KeyedTable

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print the first rows of its result. Returns the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, job in all_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        result = args.command(build_session(args.master), args)
    except (FileNotFoundError, ValueError) as error:
        print(f"orderlake: {error}", file=sys.stderr)
        return 2
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the records and list the header of each CSV file."""
    return profile_csv(spark, args.path)


def _drift(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare the landed files' headers with the declared schemas."""
    return detect_header_drift(spark, args.folder)


def _check_orders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the null, duplicate and orphaned keys in each orders file."""
    return check_order_files(spark, args.orders, args.customers)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append a landing folder's new files to the nine bronze tables."""
    lake = _open_lakehouse(spark, args)
    ingest_folder(lake, args.folder, patterns=dict(args.pattern))
    return build_ingest_report(lake)


def _route(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append a folder's new CSV files to the bronze tables that match their headers."""
    return route_files(_open_lakehouse(spark, args), args.folder)


def _ingest_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append a folder's new JSON Lines files to the bronze web events and returns tables."""
    return ingest_event_files(_open_lakehouse(spark, args), args.folder)[EVENTS]


def _export_raw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the ingested bronze tables to a new data folder as input for the jobs."""
    return export_raw_tables(_open_lakehouse(spark, args), args.data_dir)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact a keyed table's merged batches into one folder for faster queries."""
    table = _open_lakehouse(spark, args).stored_table(args.layer, args.table)
    if not isinstance(table, KeyedTable):
        raise ValueError(f"{table.name} is not a table that batches are merged into")
    table.compact()
    return table.publish()


def _full_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a full load from a landing folder through bronze and silver to daily sales."""
    return full_load(_open_lakehouse(spark, args), args.folder, dict(args.pattern))


def _load_new(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally load a landing folder's new files through to daily sales."""
    return load_new_files(_open_lakehouse(spark, args), args.folder, dict(args.pattern))


def _trace(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Trace one date of daily sales back to its order items and their source files."""
    return trace_to_files(
        _open_lakehouse(spark, args), date.fromisoformat(args.sales_date)
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement over the lakehouse tables; --set binds its :parameters."""
    lake = _open_lakehouse(spark, args)
    lake.publish_missing()
    return run_sql(
        lake, args.statement, {name: _parse_scalar(text) for name, text in args.set}
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job on a folder of raw tables; --set overrides its parameters."""
    job = all_jobs().get(args.job)
    if job is None:
        raise ValueError(f"There is no job {args.job!r}; `orderlake jobs` lists them")
    defaults = {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }
    settable = [name for name in defaults if name not in ("spark", "data_dir", "lake")]
    if unknown := [name for name, _ in args.set if name not in settable]:
        raise ValueError(
            f"{args.job} has no parameter {unknown[0]!r}; it has {settable}"
        )
    options = {
        name: _parse_typed_value(defaults[name], text) for name, text in args.set
    }
    if args.root and "lake" in defaults:
        options["lake"] = _open_lakehouse(spark, args)
    return job(spark, args.data_dir, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("jobs", help="List the jobs.").set_defaults(command=None)

    def add_command(
        name: str, command: Command, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in positional:
            subparser.add_argument(argument)
        subparser.add_argument(
            "--master", help="such as local[8]; by default that of spark-submit"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to print"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        return subparser

    add_command("profile", _profile, "path")
    add_command("drift", _drift, "folder")
    add_command("check-orders", _check_orders, "orders", "customers")
    pattern_parsers = [
        add_command("ingest", _ingest, "folder"),
        add_command("full-load", _full_load, "folder"),
        add_command("load-new", _load_new, "folder"),
    ]
    for subparser in pattern_parsers:
        subparser.add_argument(
            "--pattern",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="SOURCE=PATTERN",
        )
    lakehouse_parsers = [
        *pattern_parsers,
        add_command("route", _route, "folder"),
        add_command("ingest-events", _ingest_events, "folder"),
        add_command("export-raw", _export_raw, "data_dir"),
        add_command("trace", _trace, "sales_date"),
        add_command("compact", _compact, "layer", "table"),
    ]
    sql_parser = add_command("sql", _sql, "statement")
    run_parser = add_command("run", _run, "job", "data_dir")
    for subparser in (*lakehouse_parsers, sql_parser, run_parser):
        subparser.add_argument(
            "--root",
            required=subparser is not run_parser,
            help="the folder of the lakehouse",
        )
        subparser.add_argument("--catalog", default=DEFAULT_CATALOG)
        subparser.add_argument(
            "--prefix", default=DEFAULT_PREFIX, help="the start of the schema names"
        )
    for subparser in (sql_parser, run_parser):
        subparser.add_argument(
            "--set",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
    return parser


def _open_lakehouse(spark: SparkSession, args: argparse.Namespace) -> Lakehouse:
    return Lakehouse(spark, args.root, args.catalog, args.prefix)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_scalar(text: str) -> object:
    """Parse a JSON number, boolean or quoted string; return invalid JSON unchanged."""
    try:
        return json.loads(text)
    except ValueError:
        return text


def _parse_typed_value(default: object, text: str) -> object:
    """Parse text as the default's type: durations in minutes, times in UTC, lists by commas."""
    if isinstance(default, timedelta):
        return timedelta(minutes=float(text))
    if isinstance(default, datetime):
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if isinstance(default, date):
        return date.fromisoformat(text)
    if isinstance(default, tuple):
        return tuple(text.split(","))
    return type(default)(text)
