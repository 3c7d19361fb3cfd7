"""Apply the order change feed. Each change event is the full after-image of one order."""

from pyspark.sql import DataFrame

from stallwise.incremental.upsert import draft_upsert
from stallwise.operators.groups import latest_per_key
from stallwise.sources.schemas import SOURCE_TABLES
from stallwise.sources.warehouse import Warehouse

ORDERS_TABLE = "current_orders"

_ORDER_COLUMNS = tuple(SOURCE_TABLES["orders"])
# Changes mostly affect recent orders, so partitioning by purchase month limits a merge to a few partitions.
_MONTH_COLUMN = "order_purchase_timestamp"


def store_orders(orders: DataFrame, warehouse: Warehouse) -> None:
    """Initialise the current orders table from the raw orders, dropping exact duplicates."""
    initial_orders = orders.distinct().selectExpr(
        "*",
        "CAST(NULL AS bigint) AS last_update_id",
        "CAST(NULL AS timestamp_ntz) AS last_changed_at",
    )
    warehouse.replace(ORDERS_TABLE, initial_orders, _MONTH_COLUMN)


def merge_updates(updates: DataFrame, warehouse: Warehouse) -> None:
    """Upsert a batch of change events into the current orders.

    Each stored order keeps the timestamp and ID of its last change and is ranked together with the incoming
    events. Batches can therefore be replayed or arrive out of order: an older change never overwrites a newer one.
    """

    def keep_latest(row_images: DataFrame) -> DataFrame:
        return latest_per_key(
            row_images, ["order_id"], ["last_changed_at", "last_update_id"]
        )

    changes = updates.selectExpr(
        *_ORDER_COLUMNS, "update_id AS last_update_id", "changed_at AS last_changed_at"
    )
    warehouse.publish(
        draft_upsert(
            warehouse, ORDERS_TABLE, changes, ["order_id"], _MONTH_COLUMN, keep_latest
        )
    )
