"""Entry points that run the warehouse build and the daily refresh on a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stallwise.forecast.categories import OUTLOOK_SCHEMA, OUTLOOK_VIEW
from stallwise.ingest.archive import Archive
from stallwise.ingest.export import RejectedData
from stallwise.models.catalog import Tables, open_tables
from stallwise.operators.frames import empty_frame
from stallwise.plans.build import build_warehouse
from stallwise.plans.daily import refresh
from stallwise.sources.parquet import read_table
from stallwise.sources.schemas import schema_ddl
from stallwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def warehouse_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build all 16 models from the raw tables, treating test failures as warnings, and report per-model totals."""
    build = build_warehouse(
        open_tables(spark, data_dir).read_input,
        Warehouse(spark, warehouse_dir),
        gated=False,
    )
    return build.report().drop("status")


def warehouse_build_gated(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and test the models, skipping those downstream of a failure, and report each model's status."""
    build = build_warehouse(
        open_tables(spark, data_dir).read_input,
        Warehouse(spark, warehouse_dir),
        gated=True,
    )
    return build.report().drop("layer", "amount_total")


def daily_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the daily job on the latest archived export and return weekly actuals with the forecast.

    Returns an empty DataFrame if the export is rejected. Archived files are immutable, so there is no retry delay.
    """
    try:
        with Archive(read_table(spark, data_dir, "export_records")).newest() as export:
            refresh(export, Warehouse(spark, warehouse_dir), retry_delay=0)
    except RejectedData as error:
        log.error("the export was rejected: %s", error)
        return empty_frame(spark, OUTLOOK_SCHEMA)
    return spark.table(OUTLOOK_VIEW)


def daily_refresh_restart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stop the daily job before the marts, restart it on the same directory, and return the peer mart.

    The second run relies only on state persisted by the first. Returns an empty DataFrame if the export is rejected.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    try:
        with Archive(read_table(spark, data_dir, "export_records")).newest() as export:
            refresh(export, warehouse, retry_delay=0, stop_before_marts=True)
            refresh(export, Warehouse(spark, warehouse.root.path), retry_delay=0)
    except RejectedData as error:
        log.error("the export was rejected: %s", error)
        return Tables(spark, lambda table: empty_frame(spark, schema_ddl(table)))[
            "mart_peer_benchmarks"
        ]
    return warehouse.read("mart_peer_benchmarks")
