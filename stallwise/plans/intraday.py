"""Incremental updates between daily refreshes: apply order change feed batches to a built warehouse."""

from pyspark.sql import DataFrame

from stallwise.incremental.marts import (
    refresh_peer_mart,
    restate_weekly_mart,
    store_peer_mart,
    store_weekly_mart,
)
from stallwise.incremental.orders import merge_updates, store_orders
from stallwise.ingest.export import RejectedData
from stallwise.models.catalog import open_tables
from stallwise.plans.build import TEST_RESULTS, is_built
from stallwise.sources.warehouse import Warehouse

CHANGES_SINCE_BUILD_KEY = "changes_since_build"


def apply_changes(updates_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge one batch of changes into the current orders and both sales marts, and return the restated weeks.

    The first batch after a build reinitialises all three tables from that build. An interrupted batch
    can safely be reapplied. The fact tables and the forecast from the daily job are left unchanged.
    """
    if not is_built(warehouse):
        raise RejectedData(
            "changes need a build of the current raw tables that has passed its data tests"
        )
    tables = open_tables(warehouse.spark, warehouse.root.path)
    build_version = warehouse.version(TEST_RESULTS)
    if warehouse.notes.get(CHANGES_SINCE_BUILD_KEY) != build_version:
        store_orders(tables["raw_orders"], warehouse)
        store_peer_mart(tables, warehouse)
        store_weekly_mart(tables, warehouse)
        warehouse.publish(notes={CHANGES_SINCE_BUILD_KEY: build_version})
    merge_updates(updates_df, warehouse)
    refresh_peer_mart(tables, updates_df, warehouse)
    return restate_weekly_mart(tables, updates_df, warehouse)
