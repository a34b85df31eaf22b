"""The command line. Commands that run data tests exit with status 1 if any test fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from unspent.catalog import QUERIES
from unspent.models.storage import MART, model_table
from unspent.params import DEFAULT_PARAMS, Params
from unspent.plans import backfill, csv_load, database_sync, sql_access
from unspent.plans.mart_upkeep import StoredMart
from unspent.plans.nightly import NightlyWarehouse
from unspent.plans.warehouse import TABLES, WarehouseBuild, refresh_dashboard
from unspent.quality.queries import data_test_suite
from unspent.quality.suite import check_models
from unspent.reports.dashboard import Dashboard
from unspent.reports.selection import Selection
from unspent.session import get_spark
from unspent.sources.csv_export import read_export
from unspent.sources.database import Database
from unspent.sources.raw import RawTables
from unspent.sources.schemas import RAW_TABLES
from unspent.sources.table import Table

MAX_DISPLAY_ROWS = 50
_FOLDER_HELP = {
    "export": "folder of the CSV export",
    "input": "folder of the input tables",
    "output": "folder of the stored tables",
}


def _get_param_overrides(args: argparse.Namespace) -> dict[str, str]:
    return {
        name: text
        for name in DEFAULT_PARAMS.as_text()
        if (text := getattr(args, name)) is not None
    }


def _params(args: argparse.Namespace) -> Params:
    return Params.from_text(_get_param_overrides(args))


def _get_stored_mart(spark: SparkSession, args: argparse.Namespace) -> StoredMart:
    return StoredMart(
        model_table(spark, MART, args.output), RawTables(spark, args.input)
    )


def load_csv(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load a CSV export into raw tables, and quarantine the lines that don't fit."""
    csv_load.load_export(read_export(spark, args.export), args.output)
    return 0


def build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build and test all models."""
    run = WarehouseBuild(
        RawTables(spark, args.input), args.output, _params(args), resume=args.resume
    )
    return 0 if run.run(gated=args.gated).tests.passed else 1


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the data tests without publishing anything."""
    results = data_test_suite(spark, args.input, _params(args))
    results.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0 if results.filter("NOT passed").isEmpty() else 1


def dashboard(spark: SparkSession, args: argparse.Namespace) -> int:
    """Store the dashboard's data sets beside the stored mart."""
    refresh_dashboard(spark, model_table(spark, MART, args.output), args.output).show(
        truncate=False
    )
    return 0


def show(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show one of the dashboard's data sets for a selection, straight from the stored mart."""
    selection = Selection(
        **{field.name: getattr(args, field.name) for field in fields(Selection)}
    )
    data_set = getattr(
        Dashboard.of(model_table(spark, MART, args.output)), args.data_set
    )
    data_set(selection).show(MAX_DISPLAY_ROWS)
    return 0


def advance(spark: SparkSession, args: argparse.Namespace) -> int:
    """Move the stored mart forward to a later date, taking in raw rows that came late."""
    _get_stored_mart(spark, args).advance(args.to)
    return 0


def apply_updates(spark: SparkSession, args: argparse.Namespace) -> int:
    """Apply the feeds of corrections to the stored mart."""
    _get_stored_mart(spark, args).apply_updates(
        RawTables(spark, args.updates or args.input)
    )
    return 0


def nightly(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one night: take in new rows and corrections, update all tables, and store test results and figures."""
    NightlyWarehouse(RawTables(spark, args.input), args.output).run(
        _params(args), args.take_all
    )
    return 0


def offer(spark: SparkSession, args: argparse.Namespace) -> int:
    """Offer the stored tables as SQL views, and list the superseded folders that a retention job may remove."""
    sql_access.offer(spark, args.output, args.database)
    print(*sql_access.expire(spark, args.output), sep="\n")
    return 0


def fill_month_ends(spark: SparkSession, args: argparse.Namespace) -> int:
    """Store the breakage known at each month end that is still missing."""
    params = _params(args)
    table = Table.named(spark, backfill.MONTH_END_TABLE, args.output)
    dates = backfill.list_month_ends(args.since or params.calendar_start, params.as_of)
    backfill.backfill(table, RawTables(spark, args.input), dates, params, args.redo)
    return 0


def publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build all tables from and into the database that the environment names, and test them."""
    database = Database.from_environment(spark)
    if args.seed:
        database_sync.seed(database, RawTables(spark, args.seed), RAW_TABLES)
    tables = database_sync.publish(database, _params(args), RAW_TABLES, TABLES)
    tests = check_models(tables, tables["dim_student"])
    tests.log()
    return 0 if tests.passed else 1


def query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one query, and show its first rows or save all of them."""
    function = QUERIES[args.name]
    options = {"params": _params(args)} if _get_param_overrides(args) else {}
    if options and "params" not in inspect.signature(function).parameters:
        raise SystemExit(f"{args.name} takes no run parameters")
    rows = function(spark, args.input, **options)
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show(MAX_DISPLAY_ROWS)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="unspent", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit's, or all local cores"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the queries.").set_defaults(run=None)

    def command(
        run: Callable, *folders: str, with_params: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for folder in folders:
            options.add_argument(folder, help=_FOLDER_HELP[folder])
        for name, default in DEFAULT_PARAMS.as_text().items() if with_params else ():
            options.add_argument(
                f"--{name.replace('_', '-')}", help=f"default {default}"
            )
        return options

    command(load_csv, "export", "output")
    options = command(build, "input", "output", with_params=True)
    options.add_argument(
        "--gated",
        action="store_true",
        help="skip the models that need one whose tests fail",
    )
    options.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that an identical run finished",
    )
    command(check, "input", with_params=True)
    command(dashboard, "output")
    options = command(show, "output")
    options.add_argument("data_set", choices=Dashboard.SELECTABLE)
    for name in ("--month", "--cohort-week"):
        options.add_argument(
            name, type=date.fromisoformat, metavar="DATE", help="any day of it"
        )
    for name in ("--countries", "--personas", "--channels"):
        options.add_argument(name, nargs="+", default=())
    options.add_argument(
        "--plan-sizes", type=float, nargs="+", default=(), metavar="HOURS"
    )
    command(advance, "input", "output").add_argument(
        "--to", type=date.fromisoformat, required=True, metavar="DATE"
    )
    command(apply_updates, "input", "output").add_argument(
        "--updates", help="folder of the feeds, if not the input"
    )
    options = command(nightly, "input", "output", with_params=True)
    options.add_argument(
        "--take-all",
        action="store_true",
        help="also take in the rows dated after the as-of date",
    )
    command(offer, "output").add_argument(
        "--database", default="breakage", help="default %(default)s"
    )
    options = command(fill_month_ends, "input", "output", with_params=True)
    options.add_argument(
        "--since",
        type=date.fromisoformat,
        metavar="DATE",
        help="default the calendar's start",
    )
    options.add_argument(
        "--redo", type=date.fromisoformat, nargs="*", default=(), metavar="DATE"
    )
    command(publish, with_params=True).add_argument(
        "--seed", metavar="INPUT", help="first copy these raw tables there"
    )
    options = command(query, with_params=True)
    options.add_argument("name", choices=QUERIES, metavar="name")
    options.add_argument("input", help=_FOLDER_HELP["input"])
    options.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, function in QUERIES.items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("unspent").setLevel(logging.INFO)
    return args.run(get_spark(args.master), args)
