"""Compute the net effect of a change feed batch on sales, given the changes already applied to a mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.models import staging
from stallwise.models.marts import is_delivered
from stallwise.operators.frames import stack
from stallwise.operators.groups import latest_per_key
from stallwise.operators.joins import join_broadcast_if_small
from stallwise.sources.schemas import schema_ddl
from stallwise.sources.scratch import materialise
from stallwise.sources.warehouse import Draft, Warehouse

# The only staged order columns that the sales marts use.
_ROW_IMAGE_COLUMNS = (
    "order_id",
    "order_status",
    "order_purchase_date",
    "delivery_days",
)


def draft_empty_ledger(warehouse: Warehouse, mart: str) -> Draft:
    """Initialise a mart's ledger, which holds the latest change event applied to the mart for each order."""
    return warehouse.draft_empty(_ledger(mart), schema_ddl("raw_order_updates"))


def draft_changes(
    warehouse: Warehouse, mart: str, orders: DataFrame, updates: DataFrame
) -> tuple[Draft, DataFrame]:
    """Merge ``updates`` into a mart's ledger, and return the ledger draft and the net changes to delivered orders.

    The net changes have one row per order image added to or retracted from the mart. ``weight`` is 1 for an
    after-image, and the negated row count for a before-image. ``orders`` are the raw orders from the initial
    load. Events that are duplicated, stale or irrelevant to the marts produce no net change.
    """
    applied = warehouse.read(_ledger(mart))
    latest = latest_per_key(
        applied.unionByName(updates), ["order_id"], ["changed_at", "update_id"]
    )
    ledger = warehouse.draft(_ledger(mart), latest)
    current = warehouse.preview(ledger)
    newly_changed_ids = current.select("order_id").join(
        applied, "order_id", "left_anti"
    )
    originals = join_broadcast_if_small(
        orders, newly_changed_ids, "order_id", "left_semi"
    )

    before_images = stack(
        [staging.orders(applied), staging.orders(originals)]
    ).withColumn("is_current", F.lit(False))
    row_images = stack(
        [before_images, staging.orders(current).withColumn("is_current", F.lit(True))]
    )
    net_changes = (
        row_images.filter(is_delivered())
        .groupBy(*_ROW_IMAGE_COLUMNS)
        .agg(
            F.expr("count_if(NOT is_current) AS before"),
            F.expr("count_if(is_current) AS after"),
        )
        .filter("before != after")
        .selectExpr(
            *_ROW_IMAGE_COLUMNS,
            "explode(array_remove(array(-before, after), 0)) AS weight",
        )
    )
    return ledger, materialise(net_changes)


def _ledger(mart: str) -> str:
    return f"{mart}_ledger"
