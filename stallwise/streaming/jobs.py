"""Jobs that read a data folder's tables as streams, process all available files, and return the stored result.

When rerun with the same ``warehouse_dir``, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from stallwise.models.catalog import open_tables
from stallwise.sources.parquet import stream_table
from stallwise.sources.warehouse import Warehouse
from stallwise.streaming import exports, orders, sales


def stream_export_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load incoming CSV records into typed history tables and a quarantine table, and return counts per export."""
    warehouse = Warehouse(spark, warehouse_dir)
    records = stream_table(
        spark, data_dir, "export_records", bytes_per_batch=exports.BATCH_BYTES
    )
    exports.export_history(records, warehouse).catch_up()
    return exports.load_summary(warehouse)


def stream_order_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each order's current status from a change feed with late, out-of-order and duplicate messages."""
    warehouse = Warehouse(spark, warehouse_dir)
    orders.order_state(
        stream_table(spark, data_dir, "raw_order_updates"), warehouse
    ).catch_up()
    return warehouse.read(orders.STATE_TABLE)


def stream_latest_review(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the most recently answered review of each order as reviews arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    orders.latest_reviews(
        stream_table(spark, data_dir, "raw_order_reviews"), warehouse
    ).catch_up()
    return warehouse.read(orders.REVIEWS_TABLE)


def stream_sales_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append incoming items to the sales fact with their order and review, storing orphan items separately."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    items = stream_table(spark, data_dir, "raw_order_items")
    sales.sales_fact(
        items, tables["stg_orders"], tables["raw_order_reviews"], warehouse
    ).catch_up()
    return warehouse.read(sales.FACT_TABLE)


def stream_payment_mix(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the monthly payment mix as payments arrive."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sales.payment_mix(
        stream_table(spark, data_dir, "raw_order_payments"),
        tables["stg_orders"],
        warehouse,
    ).catch_up()
    return sales.read_payment_mix(warehouse)


def stream_weekly_category_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the weekly category sales used by the forecast as items arrive."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    items = stream_table(spark, data_dir, "raw_order_items")
    sales.weekly_category_sales(
        items, tables["stg_orders"], tables["dim_product"], warehouse
    ).catch_up()
    return sales.read_weekly_category_sales(warehouse)


def stream_merchant_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each merchant's monthly sales from streams of orders and items, either of which may arrive first."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = stream_table(spark, data_dir, "raw_order_items"), stream_table(
        spark, data_dir, "raw_orders"
    )
    sales.merchant_months(*sources, warehouse).catch_up()
    return sales.read_merchant_months(warehouse)
