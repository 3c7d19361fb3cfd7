"""Reconcile payments with charges, and sales fact revenue with the sales marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.numbers import add_money, money_or_zero
from stallwise.models.catalog import PEER_MART, WEEKLY_MART
from stallwise.models.marts import is_delivered
from stallwise.models.training import TrainingWindow
from stallwise.operators.frames import stack
from stallwise.operators.groups import sum_by_key
from stallwise.operators.joins import join_skewed


def find_payment_mismatches(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Find the orders whose payments differ from their prices plus freight, and classify each mismatch."""
    charge_entries = items.selectExpr(
        "order_id", "item_price", "freight_value", "true AS is_item"
    )
    payment_entries = payments.selectExpr(
        "order_id", "payment_value", "false AS is_item"
    )
    # Union charges and payments to aggregate them in one shuffle. Only the few mismatched orders reach the join.
    mismatches = (
        stack([charge_entries, payment_entries])
        .groupBy("order_id")
        .agg(
            add_money(
                money_or_zero(F.sum("item_price")),
                money_or_zero(F.sum("freight_value")),
            ).alias("charged"),
            money_or_zero(F.sum("payment_value")).alias("paid"),
            F.max("is_item").alias("has_items"),
            F.min("is_item").alias("has_only_items"),
        )
        .filter("paid != charged")
    )
    mismatch_type = (
        F.when(~F.col("has_items"), "no_items")
        .when(F.col("has_only_items"), "no_payments")
        .when(F.col("paid") > F.col("charged"), "overpaid")
        .otherwise("underpaid")
    )
    difference = add_money("paid", F.negative("charged")).alias("difference")
    return (
        join_skewed(orders, mismatches, "order_id")
        .select(
            "order_id",
            "order_status",
            "charged",
            "paid",
            difference,
            mismatch_type.alias("finding"),
        )
        .distinct()
    )


def reconcile_revenue(
    sales: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return fact row counts and revenue per sales mart and outcome (``included`` or an exclusion reason)."""
    delivered = is_delivered().eqNullSafe(True)
    in_window = TrainingWindow.of(sales).holds_purchase().eqNullSafe(True)
    # Pre-aggregate sales before each lookup so that best-sellers do not skew either join.
    per_product = sales.groupBy(
        "merchant_id",
        "product_id",
        delivered.alias("delivered"),
        in_window.alias("in_window"),
    ).agg(
        F.count("*").alias("item_rows"),
        money_or_zero(F.sum("item_revenue")).alias("revenue"),
    )

    undelivered_reason = F.when(~F.col("delivered"), "not_delivered")
    weekly_reason = undelivered_reason.when(F.isnull("known"), "unknown_product").when(
        ~F.col("in_window"), "outside_window"
    )
    peer_reason = undelivered_reason.when(F.isnull("known"), "unknown_merchant")
    with_product = per_product.join(
        products.selectExpr("product_id", "true AS known"), "product_id", "left"
    )
    per_merchant = sum_by_key(
        with_product.select(
            "merchant_id",
            "delivered",
            weekly_reason.alias("weekly"),
            "item_rows",
            "revenue",
        ),
        ["merchant_id", "delivered", "weekly"],
    )
    with_merchant = per_merchant.join(
        sellers.selectExpr("seller_id AS merchant_id", "true AS known"),
        "merchant_id",
        "left",
    )
    outcomes = with_merchant.withColumns(
        {PEER_MART: peer_reason, WEEKLY_MART: F.col("weekly")}
    ).unpivot(["item_rows", "revenue"], [PEER_MART, WEEKLY_MART], "mart", "outcome")
    return sum_by_key(outcomes.fillna({"outcome": "included"}), ["mart", "outcome"])
