"""Streams that maintain the sales fact and its downstream marts. Input streams use the raw table schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.numbers import safe_divide
from stallwise.incremental.upsert import draft_upsert
from stallwise.models import core, marts, staging
from stallwise.operators.frames import stack
from stallwise.operators.groups import sum_by_key
from stallwise.operators.joins import prefilter_by_batch_keys
from stallwise.operators.salting import SaltedJoin
from stallwise.sources.warehouse import Draft, Warehouse
from stallwise.streaming.history import stage_history_append
from stallwise.streaming.runner import Stream

FACT_TABLE = "live_sales"
ORPHANS_TABLE = "items_without_order"
PAYMENT_MIX_TABLE = "live_payment_mix"
WEEKLY_TABLE = "live_weekly_category_sales"
MERCHANT_MONTHS_TABLE = "live_merchant_months"

# Columns buffered for each side of the stream-stream join, since a matching row can arrive arbitrarily late.
_PENDING_TABLE_COLUMNS = {
    "held_items": ("order_id", "merchant_id", "item_revenue"),
    "held_orders": ("order_id", "month_start"),
}


def sales_fact(
    items: DataFrame, orders: DataFrame, raw_reviews: DataFrame, warehouse: Warehouse
) -> Stream:
    """Join incoming items to staged orders and append them to the sales fact. Orphan items are stored separately."""

    def stage_batch(batch: DataFrame) -> list[Draft]:
        batch_orders, reviews = prefilter_by_batch_keys(
            batch, "order_id", orders, raw_reviews
        )
        salted_join = SaltedJoin(
            staging.order_items(batch),
            batch_orders.withColumn("has_order", F.lit(True)),
            "order_id",
        )
        joined_df = salted_join.join(
            "left", lookup=core.review_scores(staging.order_reviews(reviews))
        )
        fact_columns = joined_df.select(*core.sales_columns()).columns
        output_df = joined_df.select(
            *core.sales_columns(),
            "seller_id",
            "shipping_limit_date",
            F.col("item_price").alias("price"),
            "has_order",
        )
        destination = F.when(F.col("has_order"), FACT_TABLE).otherwise(ORPHANS_TABLE)
        drafts = warehouse.draft_split(
            output_df,
            destination,
            {FACT_TABLE: fact_columns, ORPHANS_TABLE: batch.columns},
        )
        return [draft.appending() for draft in drafts]

    return Stream(FACT_TABLE, items, warehouse, stage_batch)


def payment_mix(payments: DataFrame, orders: DataFrame, warehouse: Warehouse) -> Stream:
    """Maintain the monthly payment mix, given staged orders. Each payment affects all shares for its month."""
    keys = ["month_start", "payment_type"]

    def stage_batch(batch: DataFrame) -> list[Draft]:
        (batch_orders,) = prefilter_by_batch_keys(batch, "order_id", orders)
        totals = marts.aggregate_payments(
            core.payment_fact(staging.order_payments(batch), batch_orders)
        )

        def merge_totals(df: DataFrame) -> DataFrame:
            return marts.with_payment_mix(sum_by_key(df.select(*totals.columns), keys))

        return [
            draft_upsert(
                warehouse,
                PAYMENT_MIX_TABLE,
                totals,
                ["month_start"],
                "month_start",
                merge_totals,
            )
        ]

    return Stream(PAYMENT_MIX_TABLE, payments, warehouse, stage_batch)


def weekly_category_sales(
    items: DataFrame, orders: DataFrame, products: DataFrame, warehouse: Warehouse
) -> Stream:
    """Maintain the weekly category sales, given staged orders and the product dimension."""

    def stage_batch(batch: DataFrame) -> list[Draft]:
        (batch_orders,) = prefilter_by_batch_keys(batch, "order_id", orders)
        sales = marts.prepare_weekly_sales(
            core.categorised_sales(batch, batch_orders, products)
        )
        return _draft_sales_totals(
            warehouse,
            WEEKLY_TABLE,
            sales,
            ["week_start", "product_category"],
            "week_start",
        )

    source_df = staging.order_items(items).select(
        "order_id", "product_id", "item_price"
    )
    return Stream(WEEKLY_TABLE, source_df, warehouse, stage_batch)


def merchant_months(
    items: DataFrame, orders: DataFrame, warehouse: Warehouse
) -> Stream:
    """Maintain each merchant's monthly sales from streams of items and orders, either of which may arrive first."""

    def stage_batch(batch: DataFrame) -> list[Draft]:
        buffer_drafts = [
            draft.appending()
            for draft in warehouse.draft_split(
                batch, F.col("side"), _PENDING_TABLE_COLUMNS
            )
        ]
        new_items, new_orders = map(warehouse.preview, buffer_drafts)
        join_pairs = [(new_items, new_orders)]
        if MERCHANT_MONTHS_TABLE in warehouse.tables:
            (buffered_items,) = prefilter_by_batch_keys(
                new_orders, "order_id", warehouse.read("held_items")
            )
            (buffered_orders,) = prefilter_by_batch_keys(
                new_items, "order_id", warehouse.read("held_orders")
            )
            join_pairs += [(new_items, buffered_orders), (buffered_items, new_orders)]
        sales = stack(SaltedJoin(*pair, "order_id").join() for pair in join_pairs)
        keys = ["merchant_id", "month_start"]
        return [
            *buffer_drafts,
            *_draft_sales_totals(
                warehouse, MERCHANT_MONTHS_TABLE, sales, keys, "month_start"
            ),
        ]

    item_side = items.filter(
        "order_id IS NOT NULL AND seller_id IS NOT NULL"
    ).selectExpr(
        "'held_items' AS side",
        "order_id",
        "seller_id AS merchant_id",
        "price AS item_revenue",
    )
    delivered_orders = staging.orders(orders).filter(marts.is_delivered())
    order_side = delivered_orders.select(
        F.lit("held_orders").alias("side"), "order_id", marts.purchase_month()
    )
    return Stream(
        MERCHANT_MONTHS_TABLE, stack([item_side, order_side]), warehouse, stage_batch
    )


def read_payment_mix(warehouse: Warehouse) -> DataFrame:
    """Read the output of :func:`payment_mix` with the batch mart's schema."""
    return warehouse.read(PAYMENT_MIX_TABLE).drop(*marts.INSTALLMENT_AGG_COLUMNS)


def read_weekly_category_sales(warehouse: Warehouse) -> DataFrame:
    """Read the output of :func:`weekly_category_sales` with the batch mart's schema."""
    return warehouse.read(WEEKLY_TABLE).selectExpr(
        "week_start", "product_category", "revenue AS total_sales", "orders"
    )


def read_merchant_months(warehouse: Warehouse) -> DataFrame:
    """Read the output of :func:`merchant_months` and add the average order value."""
    monthly_sales = warehouse.read(MERCHANT_MONTHS_TABLE).withColumnRenamed(
        "revenue", "gmv"
    )
    return monthly_sales.withColumn("avg_order_value", safe_divide("gmv", "orders"))


def _draft_sales_totals(
    warehouse: Warehouse,
    table: str,
    sales: DataFrame,
    keys: Sequence[str],
    by_month: str,
) -> list[Draft]:
    """Stage an upsert that adds new sales to a table of item counts, revenue and exact distinct order counts.

    Each order in the batch adds 1 to its groups, offset by -1 where an earlier batch already counted it.
    """
    order_keys = [*keys, "order_id"]
    order_totals = sales.groupBy(*order_keys).agg(
        F.count("*").alias("item_count"), F.sum("item_revenue").alias("revenue")
    )
    history_draft, staged_totals, duplicate_keys = stage_history_append(
        warehouse, f"{table}_orders", order_totals, order_keys, by_month
    )
    deltas = stack(
        [
            staged_totals.selectExpr("*", "1L AS orders"),
            duplicate_keys.selectExpr("*", "-1L AS orders"),
        ]
    ).drop("order_id")
    return [
        history_draft,
        draft_upsert(
            warehouse, table, deltas, keys, by_month, lambda df: sum_by_key(df, keys)
        ),
    ]
