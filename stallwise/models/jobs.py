"""Jobs that each build one model from a data directory. Staging models become views; the rest overwrite a table."""

from pyspark.sql import DataFrame, SparkSession

from stallwise.models.catalog import open_tables
from stallwise.sources.warehouse import Warehouse


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the orders with their purchase date and days to delivery."""
    return open_tables(spark, data_dir).publish("stg_orders")


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order items with business column names."""
    return open_tables(spark, data_dir).publish("stg_order_items")


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payments with amounts cast to decimal."""
    return open_tables(spark, data_dir).publish("stg_order_payments")


def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the most recently answered review of each order."""
    return open_tables(spark, data_dir).publish("stg_order_reviews")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the products with misspelt column names corrected."""
    return open_tables(spark, data_dir).publish("stg_products")


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sellers with capitalised city names."""
    return open_tables(spark, data_dir).publish("stg_sellers")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customers with capitalised city names."""
    return open_tables(spark, data_dir).publish("stg_customers")


def dim_product(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the product dimension with English category names."""
    return open_tables(spark, data_dir).publish(
        "dim_product", Warehouse(spark, warehouse_dir)
    )


def dim_merchant(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the merchant dimension with location, primary category and lifetime metrics."""
    return open_tables(spark, data_dir).publish(
        "dim_merchant", Warehouse(spark, warehouse_dir)
    )


def fct_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the sales fact: one row per order item, with order attributes and the latest review score."""
    return open_tables(spark, data_dir).publish(
        "fct_orders", Warehouse(spark, warehouse_dir)
    )


def fct_payments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the payment fact: one row per payment, with its order's purchase date and status."""
    return open_tables(spark, data_dir).publish(
        "fct_payments", Warehouse(spark, warehouse_dir)
    )


def mart_peer_benchmarks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each merchant's monthly metrics alongside its category medians."""
    return open_tables(spark, data_dir).publish(
        "mart_peer_benchmarks", Warehouse(spark, warehouse_dir)
    )


def mart_payment_mix(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each payment type's monthly count, volume, average installments and share of volume."""
    return open_tables(spark, data_dir).publish(
        "mart_payment_mix", Warehouse(spark, warehouse_dir)
    )


def mart_weekly_category_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write delivered sales per category and week, the training data for the forecast."""
    return open_tables(spark, data_dir).publish(
        "mart_weekly_category_sales", Warehouse(spark, warehouse_dir)
    )
