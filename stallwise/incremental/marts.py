"""Incrementally refresh the stored sales marts from order changes, at a cost that scales with the changes.

Each mart has a companion table of the sums and counts its metrics are derived from. A changed order's
before-image is subtracted and its after-image added, so only the items of changed orders are joined and
aggregated. Distinct order counts stay exact, because an order is always added or retracted as a whole.
Refreshes are idempotent, and batches may arrive out of order.

``tables`` must stay the same from a mart's initial build through all of its refreshes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.numbers import MONEY, multiply_money
from stallwise.incremental.changes import draft_changes, draft_empty_ledger
from stallwise.models import core, marts, staging
from stallwise.models.catalog import PEER_MART, WEEKLY_MART, Tables
from stallwise.models.training import TrainingWindow
from stallwise.operators.groups import sum_by_key
from stallwise.operators.joins import differences, join_broadcast_if_small
from stallwise.sources.scratch import materialise
from stallwise.sources.warehouse import Draft, Warehouse, collect_month_partitions

PEER_SUMS = f"{PEER_MART}_sums"
WEEKLY_SUMS = f"{WEEKLY_MART}_sums"
RESTATEMENT_TABLE = "weekly_sales_restatement"


def store_peer_mart(tables: Tables, warehouse: Warehouse) -> None:
    """Store the initial peer mart, partitioned by month and ready for :func:`refresh_peer_mart`."""
    sums = marts.with_merchant_profiles(
        marts.aggregate_monthly_sales(tables["fct_orders"]), tables["dim_merchant"]
    )
    warehouse.publish(
        *_draft_peer_mart(sums, warehouse), draft_empty_ledger(warehouse, PEER_MART)
    )


def refresh_peer_mart(
    tables: Tables, updates: DataFrame, warehouse: Warehouse
) -> list[str]:
    """Rewrite the peer mart's monthly partitions affected by the updates, and return their labels.

    A month is the smallest unit that can be rewritten, because one sale affects the medians of all its peers.
    The merchant dimension does not depend on the orders and stays valid.
    """
    ledger, orders = draft_changes(warehouse, PEER_MART, tables["raw_orders"], updates)
    months = collect_month_partitions(orders, "order_purchase_date")
    reviews = staging.order_reviews(
        join_broadcast_if_small(
            tables["raw_order_reviews"], orders, "order_id", "left_semi"
        )
    )
    scored_orders = materialise(
        orders.join(core.review_scores(reviews), "order_id", "left")
    )
    sales = join_broadcast_if_small(
        core.rename_to_fact_columns(tables["stg_order_items"]),
        scored_orders,
        "order_id",
    )
    deltas = marts.with_merchant_profiles(
        marts.aggregate_monthly_sales(sales, "weight"), tables["dim_merchant"]
    )
    sums = _apply_corrections(
        warehouse.read(PEER_SUMS, months),
        deltas,
        [*marts.MERCHANT_PROFILE_COLUMNS, "month_start"],
    )
    warehouse.publish(
        *(draft.replacing(months) for draft in _draft_peer_mart(sums, warehouse)),
        ledger,
    )
    return months


def store_weekly_mart(tables: Tables, warehouse: Warehouse) -> None:
    """Store the initial weekly mart, ready for :func:`restate_weekly_mart`."""
    sums = marts.aggregate_weekly_sales(tables.categorised_sales())
    warehouse.publish(
        *_draft_weekly_mart(sums, warehouse), draft_empty_ledger(warehouse, WEEKLY_MART)
    )


def restate_weekly_mart(
    tables: Tables, updates: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Apply the updates to the stored weekly mart, and return a report of added, changed and removed rows.

    The report is also stored, and is published together with the restated mart.
    """
    ledger, orders = draft_changes(
        warehouse, WEEKLY_MART, tables["raw_orders"], updates
    )
    orders = orders.filter(TrainingWindow.of(orders).holds_purchase())
    sales = join_broadcast_if_small(
        core.rename_to_fact_columns(tables["stg_order_items"]), orders, "order_id"
    )
    sales = materialise(sales.select(*orders.columns, "product_id", "item_revenue"))
    deltas = marts.aggregate_weekly_sales(
        join_broadcast_if_small(sales, tables["dim_product"], "product_id"), "weight"
    )
    keys = ["week_start", "product_category"]
    sums, mart = _draft_weekly_mart(
        _apply_corrections(warehouse.read(WEEKLY_SUMS), deltas, keys), warehouse
    )

    changes = differences(
        warehouse.read(WEEKLY_MART), warehouse.preview(mart), keys
    ).selectExpr(
        *keys,
        "change_type",
        "old.total_sales AS old_total_sales",
        "new.total_sales AS new_total_sales",
        "old.orders AS old_orders",
        "new.orders AS new_orders",
    )
    report = warehouse.draft(RESTATEMENT_TABLE, changes)
    warehouse.publish(sums, mart, report, ledger)
    return warehouse.preview(report)


def _apply_corrections(
    sums: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each delta, multiplied by its ``weight``, to the sums and drop groups with no remaining orders."""
    weighted = {
        column: (
            multiply_money(column, "weight")
            if data_type == MONEY
            else F.col(column) * F.col("weight")
        )
        for column, data_type in sums.drop(*keys).dtypes
    }
    # Duplicate order rows fan out the items, but still count as one distinct order.
    weighted["orders"] = F.expr("IF(weight < 0, -orders, orders)")
    return sum_by_key(
        sums.unionByName(deltas.withColumns(weighted).drop("weight")), keys
    ).filter("orders > 0")


def _draft_peer_mart(sums: DataFrame, warehouse: Warehouse) -> tuple[Draft, Draft]:
    sums_draft = warehouse.draft(PEER_SUMS, sums, by_month="month_start")
    metrics = warehouse.preview(sums_draft).select(
        *marts.MERCHANT_PROFILE_COLUMNS, *marts.monthly_metric_columns()
    )
    return sums_draft, warehouse.draft(
        PEER_MART, marts.benchmark_against_peers(metrics), by_month="month_start"
    )


def _draft_weekly_mart(sums: DataFrame, warehouse: Warehouse) -> tuple[Draft, Draft]:
    # There is at most one row per week and category, so both tables are rewritten in full.
    sums_draft = warehouse.draft(WEEKLY_SUMS, sums)
    return sums_draft, warehouse.draft(
        WEEKLY_MART,
        warehouse.preview(sums_draft).select(*marts.weekly_metric_columns()),
    )
