"""Merchant payment mix, installment usage and approval times. ``payments`` is the payment fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.numbers import safe_divide
from stallwise.models.marts import purchase_month, filter_non_canceled_payments
from stallwise.operators.groups import share_within
from stallwise.operators.joins import join_skewed
from stallwise.operators.ranking import Quantile, RankedGroups
from stallwise.sources.scratch import materialise


def compute_merchant_payment_mix(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Allocate each order's payments to its merchants pro rata by item price, then sum by merchant and payment type."""
    valid_items = items.filter("item_price > 0 AND seller_id IS NOT NULL")
    order_prices = valid_items.groupBy("order_id").agg(
        F.sum("item_price").alias("order_price")
    )
    # Pre-aggregate payments to one rate per order and type to limit fan-out in the join with items.
    allocation_rates = (
        filter_non_canceled_payments(payments)
        .filter("payment_value > 0")
        .groupBy("order_id", "payment_type")
        .agg(F.sum("payment_value").alias("paid"))
        .join(order_prices, "order_id")
        .select(
            "order_id",
            "payment_type",
            safe_divide("paid", "order_price").alias("paid_per_price"),
        )
    )
    return (
        join_skewed(valid_items, allocation_rates, "order_id")
        .groupBy(F.col("seller_id").alias("merchant_id"), "payment_type")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.expr("sum(double(item_price) * paid_per_price) AS allocated_volume"),
        )
        .withColumn(
            "share_of_merchant_volume", share_within("allocated_volume", "merchant_id")
        )
    )


def compute_installment_distribution(payments: DataFrame) -> DataFrame:
    """Compute the monthly distribution of credit card payments by installment count."""
    return (
        filter_non_canceled_payments(payments)
        .filter("payment_type = 'credit_card'")
        .groupBy(purchase_month(), "payment_installments")
        .agg(
            F.count("*").alias("payment_count"),
            F.sum("payment_value").alias("payment_volume"),
        )
        .withColumn(
            "share_of_card_payments", share_within("payment_count", "month_start")
        )
    )


def compute_approval_times(staged_payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of hours from purchase to approval, per month and payment type.

    Each order is counted once per payment type, regardless of order status. ``timed_orders``
    counts the orders that have both timestamps.
    """
    payment_types = staged_payments.select("order_id", "payment_type").distinct()
    # Unlike ``timestampdiff``, subtraction does not use the session time zone, so it is unaffected by DST.
    seconds_sql = "CAST(CAST(order_approved_at - order_purchase_timestamp AS INTERVAL SECOND) AS DECIMAL(20, 6))"
    hours = F.expr(f"double({seconds_sql}) / 3600 AS hours")
    approval_times = (
        join_skewed(orders, payment_types, "order_id")
        .select("order_id", purchase_month(), "payment_type", hours)
        .distinct()
    )
    group_keys = ["month_start", "payment_type"]
    median = Quantile("hours")
    p90 = Quantile("hours", 0.9)
    group_stats = RankedGroups(
        materialise(approval_times.drop("order_id")), group_keys
    ).summarise(median, p90)
    return group_stats.select(
        *group_keys,
        F.col("group_rows").alias("orders"),
        median.size().alias("timed_orders"),
        median.value().alias("median_approval_hours"),
        p90.value().alias("p90_approval_hours"),
    )
