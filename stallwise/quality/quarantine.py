"""Validate order items and quarantine the rows that would fail data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.operators.checks import (
    find_failing_values,
    relationship,
    find_duplicate_keys,
)
from stallwise.operators.frames import stack
from stallwise.operators.joins import join_null_safe
from stallwise.session import run_concurrently
from stallwise.sources.scratch import materialise
from stallwise.sources.warehouse import Warehouse

CLEAN_TABLE = "order_items_clean"
QUARANTINE_TABLE = "order_items_quarantine"

_ITEM_KEY = ("order_id", "order_item_id")


def validate_items(
    items: DataFrame, orders: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate raw items, adding a ``copies`` count and the first applicable rejection ``reason``, if any.

    Duplicate and orphan keys are found first, using only the key columns. Each key set is materialised
    so that Spark can broadcast it when it is small enough, which avoids shuffling the valid items.
    """
    parents = {"order_id": orders, "seller_id": sellers, "product_id": products}
    orphan_queries = [
        _find_orphan_keys(items, parent, key) for key, parent in parents.items()
    ]
    duplicate_keys, *orphan_key_dfs = run_concurrently(
        items.sparkSession,
        materialise,
        [find_duplicate_keys(items, *_ITEM_KEY), *orphan_queries],
    )

    unique_key_items = join_null_safe(
        items, duplicate_keys, _ITEM_KEY, "left_anti"
    ).selectExpr("*", "1L AS copies")
    duplicate_key_items = join_null_safe(items, duplicate_keys, _ITEM_KEY, "left_semi")
    deduplicated = materialise(
        duplicate_key_items.groupBy(*items.columns).agg(F.count("*").alias("copies"))
    )
    distinct_items = stack(
        [
            unique_key_items,
            join_null_safe(
                deduplicated,
                find_duplicate_keys(deduplicated, *_ITEM_KEY),
                _ITEM_KEY,
                "left",
            ),
        ]
    )
    for key, orphan_keys in zip(parents, orphan_key_dfs):
        distinct_items = distinct_items.join(orphan_keys, key, "left")
    reason = """CASE
        WHEN order_id IS NULL OR order_item_id IS NULL THEN 'null_key'
        WHEN n > 1 THEN 'conflicting_key'
        WHEN price IS NULL THEN 'null_price'
        WHEN unknown_order_id THEN 'unknown_order'
        WHEN seller_id IS NULL OR unknown_seller_id THEN 'unknown_seller'
        WHEN unknown_product_id THEN 'unknown_product'
    END AS reason"""
    return distinct_items.selectExpr(*deduplicated.columns, reason)


def write_clean_and_quarantine(validated: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the clean and quarantine tables together in a single pass, and return the quarantine table."""
    destination = F.when(F.isnull("reason"), CLEAN_TABLE).otherwise(QUARANTINE_TABLE)
    columns = {
        CLEAN_TABLE: validated.drop("copies", "reason").columns,
        QUARANTINE_TABLE: validated.columns,
    }
    warehouse.publish(*warehouse.draft_split(validated, destination, columns))
    return warehouse.read(QUARANTINE_TABLE)


def _find_orphan_keys(items: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    orphan_keys = find_failing_values(
        {"items": items, "parent": parent}, [relationship("items", key, "parent")]
    )
    return orphan_keys.selectExpr(f"value AS {key}", f"true AS unknown_{key}")
