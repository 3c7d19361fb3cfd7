"""Command-line interface for running the daily pipeline, its individual stages, SQL queries and named jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from stallwise.forecast import categories
from stallwise.ingest.export import Export, RejectedData
from stallwise.ingest.loader import load_export, find_rejected_records
from stallwise.models.catalog import WEEKLY_MART
from stallwise.plans import daily
from stallwise.plans.build import build_warehouse
from stallwise.plans.intraday import apply_changes
from stallwise.session import start_session
from stallwise.sources.schemas import schema_ddl
from stallwise.sources.scratch import materialise
from stallwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

JOB_PACKAGES = (
    "ingest",
    "models",
    "quality",
    "plans",
    "forecast",
    "analytics",
    "incremental",
    "streaming",
)
MAX_DISPLAY_ROWS = 50


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``jobs`` module, keyed by name."""
    modules = [import_module(f"stallwise.{package}.jobs") for package in JOB_PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data was rejected or a data test failed."""
    args = _build_parser().parse_args(argv)
    if args.command is _list_jobs:
        return _list_jobs()
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stallwise").setLevel(logging.INFO)
    spark = start_session(dict(setting.split("=", 1) for setting in args.conf))
    try:
        return args.command(spark, args)
    except RejectedData as exc:
        log.error("the data was rejected: %s", exc)
        return 1


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    daily.refresh(
        _export_from_args(args),
        Warehouse(spark, args.warehouse),
        args.retries,
        args.retry_delay,
    )
    return _share(spark, args) if args.database else 0


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    load_result = load_export(_export_from_args(args), Warehouse(spark, args.warehouse))
    _show(load_result.report(spark))
    if args.manifest:
        _write_or_show(load_result.manifest(spark), args.manifest)
    return 0 if load_result.succeeded else 1


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    rejected_records = materialise(
        find_rejected_records(spark, _export_from_args(args))
    )
    _write_or_show(rejected_records, args.output)
    return 0 if rejected_records.isEmpty() else 1


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse)
    daily.publish_staging_views(warehouse)
    build_result = build_warehouse(warehouse.read, warehouse, gated=not args.warn_only)
    _show(build_result.report())
    return 1 if build_result.failed_models and not args.warn_only else 0


def _forecast(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse)
    categories.train(warehouse.read(WEEKLY_MART), warehouse, args.categories)
    categories.publish_views(warehouse)
    _show(spark.table(categories.FORECAST_VIEW))
    if args.adjusted:
        _show(categories.train_adjusted(warehouse.read(WEEKLY_MART), warehouse))
    return 0


def _apply(spark: SparkSession, args: argparse.Namespace) -> int:
    updates = spark.read.schema(schema_ddl("raw_order_updates")).parquet(args.changes)
    _show(apply_changes(updates, Warehouse(spark, args.warehouse)))
    return _share(spark, args) if args.database else 0


def _share(spark: SparkSession, args: argparse.Namespace) -> int:
    daily.share(Warehouse(spark, args.warehouse), args.database, args.staging)
    return 0


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    daily.attach(Warehouse(spark, args.warehouse))
    _write_or_show(spark.sql(args.statement), args.output)
    return 0


def _unused(spark: SparkSession, args: argparse.Namespace) -> int:
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    job = jobs()[args.job]
    options = {
        name: value
        for name in ("warehouse_dir", "category")
        if (value := getattr(args, name)) is not None
    }
    if unsupported_options := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} takes no {', '.join(unsupported_options)}")
    _write_or_show(job(spark, args.data, **options), args.output)
    return 0


def _list_jobs() -> int:
    for name, job in jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _export_from_args(args: argparse.Namespace) -> Export:
    return Export(args.export, args.pattern, crlf=args.crlf)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stallwise", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str, *positional_args: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        command_parser.set_defaults(command=handler)
        for argument in positional_args:
            command_parser.add_argument(argument)
        return command_parser

    refresh = add_command(
        "refresh",
        _refresh,
        "load, build, train and publish in one run",
        "export",
        "warehouse",
    )
    refresh.add_argument(
        "--retries",
        type=int,
        default=daily.RETRIES,
        help="further attempts at a failed stage",
    )
    refresh.add_argument(
        "--retry-delay",
        type=float,
        default=daily.RETRY_DELAY_SECONDS,
        metavar="SECONDS",
    )
    load = add_command(
        "load",
        _load,
        "replace the raw tables from a folder of CSV files",
        "export",
        "warehouse",
    )
    load.add_argument(
        "--manifest",
        help="a new folder for the list of all files and the rows loaded from each",
    )
    check = add_command(
        "check", _check, "list the records that keep an export from loading", "export"
    )
    for subparser in (refresh, load, check):
        subparser.add_argument(
            "--pattern",
            default=Export.pattern,
            help="regular expression for a {table}'s file names",
        )
        subparser.add_argument(
            "--crlf",
            action="store_true",
            help="accept a carriage return at the end of a record",
        )
    build = add_command(
        "build", _build, "build and test the models from the raw tables", "warehouse"
    )
    build.add_argument(
        "--warn-only",
        action="store_true",
        help="hold nothing back when a data test fails",
    )
    forecast = add_command(
        "forecast",
        _forecast,
        "train the category forecast on the weekly mart",
        "warehouse",
    )
    forecast.add_argument(
        "--categories",
        type=int,
        default=categories.TOP_CATEGORIES,
        help="how many top categories",
    )
    forecast.add_argument(
        "--adjusted",
        action="store_true",
        help="also store one that allows for spikes and shifts",
    )
    apply = add_command(
        "apply",
        _apply,
        "merge Parquet files of order changes into the marts",
        "changes",
        "warehouse",
    )
    for subparser in (refresh, apply):
        subparser.add_argument(
            "--database",
            help="on success, share the warehouse in this database of the catalog",
        )
    share = add_command(
        "share",
        _share,
        "keep views of a warehouse in a database of the catalog",
        "warehouse",
        "database",
    )
    for subparser in (refresh, apply, share):
        subparser.add_argument(
            "--staging", action="store_true", help="share the staging views too"
        )
    sql = add_command(
        "sql", _sql, "query a warehouse's tables and views", "warehouse", "statement"
    )
    add_command(
        "unused",
        _unused,
        "list the folders that a warehouse no longer needs",
        "warehouse",
    )
    add_command("jobs", _list_jobs, "list the jobs that can be run by name")
    run = add_command("run", _run, "run one job")
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument("data", help="a warehouse, or a folder of <table>.parquet")
    run.add_argument(
        "--warehouse",
        dest="warehouse_dir",
        help="where to keep the tables that the job stores",
    )
    run.add_argument("--category", help="for the dashboard jobs that show one category")
    for subparser in (check, sql, run):
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result, in place of printing its start",
        )
    return parser
