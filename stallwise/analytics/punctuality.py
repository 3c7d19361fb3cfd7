"""Merchant on-time performance against carrier handover deadlines and estimated delivery dates."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.sums import mean_from_sums, sum_and_count
from stallwise.models.core import rename_to_fact_columns
from stallwise.models.marts import PEER_GROUP_KEYS, is_delivered, purchase_month
from stallwise.operators.joins import join_null_safe
from stallwise.operators.salting import SaltedJoin
from stallwise.sources.scratch import materialise

# Item-level predicates; null if a timestamp is missing. Delivery is promised by date, so its time of day is ignored.
_LATE_CONDITIONS = {
    "late_handover": "order_delivered_carrier_date > shipping_limit_date",
    "late_delivery": "date(order_delivered_customer_date) > date(order_estimated_delivery_date)",
}


def compare_late_rates_to_peers(
    items: DataFrame, orders: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Compare each merchant's monthly late rates for delivered orders with the rest of its peer group.

    An order is counted once per merchant and is late if any of that merchant's items is late. Peer rates pool
    the other merchants' orders, because most merchants are never late and the median would be 0.
    """
    merchant_months = materialise(
        merchants.select("merchant_id", "primary_category").join(
            _count_late_orders(items, orders), "merchant_id"
        )
    )
    agg_cols = [
        f"{metric}_{suffix}"
        for metric in _LATE_CONDITIONS
        for suffix in ("sum", "count")
    ]
    group_totals = materialise(
        merchant_months.groupBy(*PEER_GROUP_KEYS).agg(
            *(F.sum(name).alias(f"all_{name}") for name in agg_cols)
        )
    )
    return join_null_safe(merchant_months, group_totals, PEER_GROUP_KEYS).select(
        "merchant_id",
        "month_start",
        "primary_category",
        "orders",
        *chain.from_iterable(map(_late_rate_columns, _LATE_CONDITIONS)),
    )


def _count_late_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    sales = SaltedJoin(
        rename_to_fact_columns(items), orders.filter(is_delivered()), "order_id"
    ).join()
    return (
        sales.groupBy("merchant_id", purchase_month(), "order_id")
        .agg(
            *(
                F.expr(f"max({is_late}) AS {metric}")
                for metric, is_late in _LATE_CONDITIONS.items()
            )
        )
        .groupBy("merchant_id", "month_start")
        .agg(
            F.count("*").alias("orders"),
            *chain.from_iterable(map(sum_and_count, _LATE_CONDITIONS)),
        )
    )


def _late_rate_columns(lapse: str) -> list[Column]:
    peer_rate_sql = f"try_divide(all_{lapse}_sum - zeroifnull({lapse}_sum), all_{lapse}_count - {lapse}_count)"
    return [
        mean_from_sums(lapse).alias(f"{lapse}_rate"),
        F.expr(f"{peer_rate_sql} AS others_{lapse}_rate"),
    ]
