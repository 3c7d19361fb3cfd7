"""Keep stored tables up to date from a data folder's order changes and archived exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallwise.incremental.marts import (
    refresh_peer_mart,
    restate_weekly_mart,
    store_peer_mart,
    store_weekly_mart,
)
from stallwise.incremental.merchant_history import (
    is_merged,
    merge_merchant_snapshot,
    read_history,
)
from stallwise.incremental.orders import ORDERS_TABLE, merge_updates, store_orders
from stallwise.ingest.archive import Archive
from stallwise.models.catalog import PEER_MART, Tables, open_tables
from stallwise.models.marts import MERCHANT_PROFILE_COLUMNS
from stallwise.sources.parquet import read_table
from stallwise.sources.scratch import materialise
from stallwise.sources.warehouse import Warehouse


def orders_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the orders, upsert the changes, and return the stored table."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    store_orders(tables["raw_orders"], warehouse)
    merge_updates(tables["raw_order_updates"], warehouse)
    return warehouse.read(ORDERS_TABLE).drop("last_changed_at")


def peer_mart_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the peer mart, rewrite the monthly partitions affected by the changes, and return the stored mart."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    tables["dim_merchant"] = materialise(
        tables["dim_merchant"].select(*MERCHANT_PROFILE_COLUMNS)
    )
    store_peer_mart(tables, warehouse)
    refresh_peer_mart(tables, tables["raw_order_updates"], warehouse)
    return warehouse.read(PEER_MART)


def weekly_sales_restatement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the weekly mart, apply the changes, and report which published metrics were restated."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    store_weekly_mart(tables, warehouse)
    return restate_weekly_mart(tables, tables["raw_order_updates"], warehouse)


def merchant_dimension_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the merchant dimension of each archived export into a stored history, and return all its versions.

    Skips exports that are missing one of the dimension's source tables or have already been merged.
    """
    archive = Archive(read_table(spark, data_dir, "export_records"))
    warehouse = Warehouse(spark, warehouse_dir)
    for day in archive.days(
        ("sellers", "order_items", "products", "category_translation")
    ):
        if not is_merged(warehouse, day):
            merge_merchant_snapshot(
                _open_archived_tables(spark, archive, day)["dim_merchant"],
                day,
                warehouse,
            )
    return read_history(warehouse)


def _open_archived_tables(spark: SparkSession, archive: Archive, day: date) -> Tables:
    def read_raw_table(name: str) -> DataFrame:
        return materialise(
            archive.good_rows(
                day, name.removeprefix("raw_"), keyed=name != "raw_order_items"
            )
        )

    return Tables(spark, read_raw_table)
