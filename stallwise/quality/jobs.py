"""Data quality, reconciliation and profiling jobs for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stallwise.models.catalog import Tables, open_tables
from stallwise.operators.checks import (
    count_nulls,
    find_failing_values,
    find_duplicate_keys,
    run_checks,
)
from stallwise.operators.frames import stack
from stallwise.quality.profile import profile_columns
from stallwise.quality.quarantine import validate_items, write_clean_and_quarantine
from stallwise.quality.reconcile import find_payment_mismatches, reconcile_revenue
from stallwise.quality.suite import SUITE, get_checks_by_name
from stallwise.sources.schemas import RAW_TABLES
from stallwise.sources.warehouse import Warehouse


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 38 data quality checks without stopping on failure, and report the failures per check."""
    return run_checks(
        open_tables(spark, data_dir).compute_once(["core", "marts"]), SUITE
    )


def quality_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate values in the models' key columns."""
    return _find_test_failures(
        open_tables(spark, data_dir).compute_once(["core"]), "unique", "key_value"
    )


def quality_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column."""
    return count_nulls(
        open_tables(spark, data_dir).compute_once(["core", "marts"]),
        get_checks_by_name("not_null"),
    )


def quality_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid order statuses, payment types and review scores with their counts."""
    return _find_test_failures(
        open_tables(spark, data_dir), "accepted_values", "bad_value"
    )


def quality_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign keys from order items to orders, merchants and products."""
    return _find_test_failures(
        open_tables(spark, data_dir), "relationships", "missing_key"
    )


def quality_item_key_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ``(order_id, order_item_id)`` keys in the order items."""
    return find_duplicate_keys(
        open_tables(spark, data_dir)["stg_order_items"], "order_id", "order_item_id"
    )


def quality_item_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split the items into clean and quarantine tables, and return the quarantined rows with their rejection reasons."""
    tables = open_tables(spark, data_dir)
    validated = validate_items(
        tables["raw_order_items"],
        tables["raw_orders"],
        tables["raw_sellers"],
        tables["raw_products"],
    )
    return write_clean_and_quarantine(validated, Warehouse(spark, warehouse_dir))


def reconcile_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders whose payments do not match their prices plus freight."""
    tables = open_tables(spark, data_dir)
    return find_payment_mismatches(
        tables["stg_orders"], tables["stg_order_items"], tables["stg_order_payments"]
    )


def reconcile_mart_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales fact revenue with each sales mart, breaking down excluded revenue by reason."""
    tables = open_tables(spark, data_dir, reviews=False)
    return reconcile_revenue(
        tables["fct_orders"], tables["stg_sellers"], tables["stg_products"]
    )


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the nine raw tables: row count, null count and approximate distinct count."""
    tables = open_tables(spark, data_dir)
    return stack(
        profile_columns(tables[table]).selectExpr(f"'{table}' AS raw_table", "*")
        for table in RAW_TABLES
    )


def _find_test_failures(tables: Tables, test_name: str, value_column: str) -> DataFrame:
    return find_failing_values(tables, get_checks_by_name(test_name)).withColumnRenamed(
        "value", value_column
    )
