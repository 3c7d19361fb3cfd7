"""Load and audit the exports in a data folder's archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.ingest import audit
from stallwise.ingest.archive import Archive
from stallwise.ingest.loader import load_export, load_table
from stallwise.operators.frames import empty_frame, stack
from stallwise.sources.parquet import read_table
from stallwise.sources.schemas import schema_ddl
from stallwise.sources.warehouse import Warehouse


def load_raw_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every export, oldest first, and report each table's status and row count after each load."""
    archive = Archive(read_table(spark, data_dir, "export_records"))
    warehouse = Warehouse(spark, warehouse_dir)
    reports = [
        empty_frame(
            spark,
            "export_date date, source_table string, status string, row_count bigint",
        )
    ]
    for export_date in archive.days():
        with archive.restored(export_date) as export:
            reports.append(
                load_export(export, warehouse)
                .report(spark)
                .withColumn("export_date", F.lit(export_date))
            )
    return stack(reports)


def load_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load orders from the latest export, with all five timestamp columns in UTC."""
    return _load_newest(spark, data_dir, "orders", warehouse_dir)


def load_order_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load order items from the latest export, preserving exact monetary amounts."""
    return _load_newest(spark, data_dir, "order_items", warehouse_dir)


def load_order_payments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load payments from the latest export, preserving exact monetary amounts."""
    return _load_newest(spark, data_dir, "order_payments", warehouse_dir)


def load_order_reviews(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load reviews from the latest export, preserving line breaks in comments."""
    return _load_newest(spark, data_dir, "order_reviews", warehouse_dir)


def load_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load products from the latest export, preserving the source column names."""
    return _load_newest(spark, data_dir, "products", warehouse_dir)


def load_sellers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load sellers from the latest export, keeping zip prefixes as strings."""
    return _load_newest(spark, data_dir, "sellers", warehouse_dir)


def load_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load customers from the latest export, keeping IDs and zip prefixes as strings."""
    return _load_newest(spark, data_dir, "customers", warehouse_dir)


def load_geolocation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load zip-prefix coordinates from the latest export."""
    return _load_newest(spark, data_dir, "geolocation", warehouse_dir)


def load_bad_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine all invalid records with their raw text, and return their locations and rejection reasons."""
    invalid_df = audit.bad_records(read_table(spark, data_dir, "export_records"))
    return (
        Warehouse(spark, warehouse_dir)
        .replace(audit.QUARANTINE_TABLE, invalid_df)
        .drop("record_text")
    )


def load_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against the expected schema to detect renamed or reordered columns."""
    return audit.validate_headers(read_table(spark, data_dir, "export_records"))


def export_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders inserted, updated or deleted between consecutive exports."""
    return audit.diff_order_exports(read_table(spark, data_dir, "export_records"))


def _load_newest(
    spark: SparkSession, data_dir: str, table: str, warehouse_dir: str | None
) -> DataFrame:
    """Overwrite one raw table from the latest export and return it, or an empty DataFrame if the load fails."""
    warehouse = Warehouse(spark, warehouse_dir)
    with Archive(read_table(spark, data_dir, "export_records")).newest(
        [table]
    ) as export:
        status = load_table(export, table, warehouse)
    return (
        warehouse.read(f"raw_{table}")
        if status == "loaded"
        else empty_frame(spark, schema_ddl(f"raw_{table}"))
    )
