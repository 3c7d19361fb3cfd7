"""Aggregations of the sales fact table by order, customer and day."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallwise.functions.dates import explode_date_range
from stallwise.functions.numbers import money_or_zero
from stallwise.functions.sketches import distinct_sketch, merged_estimate
from stallwise.models.core import CALENDAR_END, CALENDAR_START, calendar
from stallwise.models.marts import is_delivered
from stallwise.operators.joins import join_skewed
from stallwise.sources.scratch import materialise

SKETCH_TABLE = "weekly_sales_sketches"
TRAILING_DAYS = 28


def aggregate_by_order(sales: DataFrame) -> DataFrame:
    """Aggregate item counts and amounts to one row per order, regardless of order status."""
    order_cols = [
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_date",
        "delivery_days",
        "review_score",
    ]
    return sales.groupBy(*order_cols).agg(
        F.count("*").alias("item_count"),
        F.count_distinct("merchant_id").alias("merchant_count"),
        *(
            F.sum(amount_col).alias(amount_col)
            for amount_col in ("item_revenue", "freight_value", "total_charge")
        ),
    )


def aggregate_by_unique_customer(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate delivered purchases per unique customer. The source creates a new customer record for every order."""
    identified_customers = customers.filter("customer_unique_id IS NOT NULL")
    # Pre-aggregate so each order contributes one row per merchant to the join, regardless of its item count.
    shipments = materialise(
        sales.filter(is_delivered())
        .groupBy("order_id", "merchant_id", "customer_id", "order_purchase_date")
        .agg(F.sum("item_revenue").alias("item_revenue"))
    )
    return (
        join_skewed(shipments, identified_customers, "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("merchant_id").alias("merchants"),
            F.sum("item_revenue").alias("lifetime_gmv"),
            F.min("order_purchase_date").alias("first_purchase_date"),
            F.max("order_purchase_date").alias("last_purchase_date"),
        )
        .selectExpr("*", "orders >= 2 AS is_repeat_buyer")
    )


def aggregate_by_day(
    categorised_sales: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return zero-filled daily delivered sales and a trailing four-week total for each category with sales."""
    daily_sales = materialise(
        categorised_sales.filter(
            is_delivered() & F.col("order_purchase_date").between(start, end)
        )
        .groupBy(F.col("order_purchase_date").alias("date_day"), "product_category")
        .agg(
            F.sum("item_revenue").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    date_spine = (
        daily_sales.select("product_category")
        .distinct()
        .withColumn("date_day", explode_date_range(start, end))
    )
    trailing_window = (
        Window.partitionBy("product_category")
        .orderBy("date_day")
        .rowsBetween(1 - TRAILING_DAYS, 0)
    )
    return (
        date_spine.join(
            F.broadcast(calendar(daily_sales.sparkSession, start, end)), "date_day"
        )
        .join(daily_sales, ["date_day", "product_category"], "left")
        .select(
            "date_day",
            "product_category",
            "is_weekend",
            money_or_zero("revenue").alias("total_sales"),
            F.zeroifnull("orders").alias("orders"),
            money_or_zero(F.sum("revenue").over(trailing_window)).alias("sales_28d"),
        )
    )


def build_weekly_sketches(weekly_sales: DataFrame) -> DataFrame:
    """Build bounded-size sketches of distinct orders and merchants per week and category."""
    return weekly_sales.groupBy("week_start", "product_category").agg(
        distinct_sketch("order_id").alias("orders"),
        distinct_sketch("merchant_id").alias("merchants"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct order and merchant counts by week, by category, by both, and overall."""
    grain = F.expr(
        "array('week_category', 'week', 'category', 'total')[int(grouping_id())]"
    )
    estimates = sketches.cube("week_start", "product_category").agg(
        grain.alias("grain"),
        merged_estimate("orders").alias("approx_orders"),
        merged_estimate("merchants").alias("approx_merchants"),
    )
    return estimates.select(
        "grain", "week_start", "product_category", "approx_orders", "approx_merchants"
    )
