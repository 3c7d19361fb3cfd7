"""Tests that incremental order updates match a full rebuild regardless of batching and rewrite only affected data."""

from datetime import date

import pytest

from stallwise.incremental.jobs import merchant_dimension_history
from stallwise.incremental.marts import (
    refresh_peer_mart,
    restate_weekly_mart,
    store_peer_mart,
    store_weekly_mart,
)
from stallwise.incremental.orders import ORDERS_TABLE, merge_updates, store_orders
from stallwise.models.catalog import PEER_MART, WEEKLY_MART, open_tables
from stallwise.operators import joins
from stallwise.plans.build import build_warehouse
from stallwise.plans.daily import RejectedData
from stallwise.plans.intraday import apply_changes
from stallwise.sources.schemas import RAW_TABLES
from tests.compare import assert_matches_definition, assert_rows
from tests.marketplace import make_export_records, make_tables, write_data_folder

OUT_OF_ORDER_BATCH_FILTERS = (
    "update_id >= 20",
    "update_id < 5",
    "update_id BETWEEN 3 AND 25",
    "false",
)


def update(update_id, order_id, status, purchased_at):
    return update_id, "2018-10-02", "2018-10-02", order_id, "c", status, purchased_at


def make_sample_marketplace(spark, *updates):
    """Build tables with one sale per month from January to March, plus an item whose order has not arrived yet."""
    return make_tables(
        spark,
        raw_sellers=[("s",)],
        raw_products=[("p", "toys")],
        raw_orders=[
            (f"o{month}", "c", "delivered", date(2018, month, 5)) for month in (1, 2, 3)
        ],
        raw_order_items=[
            (f"o{number}", 1, "p", "s", None, number * 10) for number in (1, 2, 3, 4)
        ],
        raw_order_updates=updates,
    )


def test_upsert_handles_out_of_order_and_duplicate_updates(
    spark, warehouse, awkward_dir
):
    tables = open_tables(spark, awkward_dir)
    store_orders(tables["raw_orders"], warehouse)
    for batch_filter in OUT_OF_ORDER_BATCH_FILTERS:
        merge_updates(tables["raw_order_updates"].filter(batch_filter), warehouse)
    assert_matches_definition(
        warehouse.read(ORDERS_TABLE).drop("last_changed_at"),
        "orders_upsert",
        awkward_dir,
    )


def test_peer_mart_handles_out_of_order_and_duplicate_updates(
    spark, warehouse, awkward_dir
):
    tables = open_tables(spark, awkward_dir)
    store_peer_mart(tables, warehouse)
    for batch_filter in OUT_OF_ORDER_BATCH_FILTERS:
        refresh_peer_mart(
            tables, tables["raw_order_updates"].filter(batch_filter), warehouse
        )
    assert_matches_definition(
        warehouse.read(PEER_MART), "peer_mart_incremental_refresh", awkward_dir
    )


def test_weekly_mart_handles_batches_too_large_to_broadcast(
    spark, warehouse, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    tables = open_tables(spark, awkward_dir)
    store_weekly_mart(tables, warehouse)
    for batch_filter in OUT_OF_ORDER_BATCH_FILTERS:
        restate_weekly_mart(
            tables, tables["raw_order_updates"].filter(batch_filter), warehouse
        )
    assert_matches_definition(
        warehouse.read(WEEKLY_MART), "updated_weekly_sales", awkward_dir
    )


def test_refresh_rewrites_only_affected_month_partitions(spark, warehouse):
    tables = make_sample_marketplace(
        spark,
        update(1, "o1", "delivered", None),
        update(2, "o4", "delivered", "2018-02-28"),
    )
    store_peer_mart(tables, warehouse)
    folders_before = set(warehouse.folders(PEER_MART))

    first_run_partitions = ["2018-01-01", "2018-02-01", "undated"]
    rerun_partitions = []
    for expected in (first_run_partitions, rerun_partitions):
        assert (
            refresh_peer_mart(tables, tables["raw_order_updates"], warehouse)
            == expected
        )
        assert_rows(
            warehouse.read(PEER_MART),
            "month(month_start), gmv",
            [(None, 10), (2, 60), (3, 30)],
        )
    assert [
        folder[-10:] for folder in folders_before & set(warehouse.folders(PEER_MART))
    ] == ["2018-03-01"]


def test_deduplicating_update_reduces_revenue_but_not_order_count(spark, warehouse):
    tables = make_sample_marketplace(spark, update(1, "o2", "delivered", "2018-02-05"))
    tables["raw_orders"] = tables["raw_orders"].union(tables["raw_orders"])
    store_weekly_mart(tables, warehouse)
    report_df = restate_weekly_mart(tables, tables["raw_order_updates"], warehouse)
    assert_rows(
        report_df,
        "old_total_sales, new_total_sales, old_orders, new_orders",
        [(40, 20, 1, 1)],
    )


def test_updates_apply_after_full_build_and_require_rebuild_after_reload(
    spark, warehouse
):
    tables = make_sample_marketplace(
        spark,
        update(1, "o2", "canceled", "2018-02-05"),
        update(2, "o3", "delivered", "2018-04-05"),
    )
    tables["raw_order_items"] = tables["raw_order_items"].filter("order_id != 'o4'")
    first_batch_df, second_batch_df = (
        tables["raw_order_updates"].filter(f"update_id = {update_id}")
        for update_id in (1, 2)
    )
    warehouse.publish(*(warehouse.draft(table, tables[table]) for table in RAW_TABLES))
    build_warehouse(warehouse.read, warehouse)

    apply_changes(first_batch_df, warehouse)
    assert_rows(
        warehouse.read(PEER_MART), "month(month_start), gmv", [(1, 10), (3, 30)]
    )
    assert_rows(
        apply_changes(second_batch_df, warehouse),
        "month(week_start), change_type",
        [(3, "removed"), (4, "added")],
    )
    assert_rows(
        warehouse.read(PEER_MART), "month(month_start), gmv", [(1, 10), (4, 30)]
    )
    assert_rows(
        warehouse.read(ORDERS_TABLE),
        "order_id, last_update_id",
        [("o1", None), ("o2", 1), ("o3", 2)],
    )

    warehouse.replace("raw_orders", tables["raw_orders"])
    with pytest.raises(RejectedData):
        apply_changes(second_batch_df, warehouse)
    build_warehouse(warehouse.read, warehouse)
    apply_changes(second_batch_df, warehouse)
    assert_rows(
        warehouse.read(WEEKLY_MART),
        "month(week_start), total_sales",
        [(1, 10), (2, 20), (4, 30)],
    )


def test_restatement_updates_stored_mart_and_reports_changes_once(spark, warehouse):
    tables = make_sample_marketplace(
        spark,
        update(1, "o1", "delivered", "2018-04-02"),
        update(2, "o4", "delivered", "2018-02-11"),
        update(3, "o3", "delivered", "2018-03-06"),
    )
    store_weekly_mart(tables, warehouse)
    report_df = restate_weekly_mart(tables, tables["raw_order_updates"], warehouse)

    expected_report = [
        (1, "removed", 10, None),
        (2, "changed", 20, 60),
        (4, "added", None, 10),
    ]
    assert_rows(
        report_df,
        "month(week_start), change_type, old_total_sales, new_total_sales",
        expected_report,
    )
    expected_mart = [(2, 60, 2), (3, 30, 1), (4, 10, 1)]
    assert_rows(
        warehouse.read(WEEKLY_MART),
        "month(week_start), total_sales, orders",
        expected_mart,
    )
    assert restate_weekly_mart(tables, tables["raw_order_updates"], warehouse).isEmpty()


def test_merchant_history_tracks_usable_exports_and_is_idempotent(
    spark, warehouse, tmp_path
):
    def make_export(*sellers, product="p"):
        catalogue = {
            "products": ["p,casa,,,,,,,", "q,lar,,,,,,,"],
            "category_translation": ["casa,home"],
        }
        return {
            "sellers": ["stays,,,", *sellers],
            "order_items": [f"o,1,{product},grows,,5,0"],
        } | catalogue

    exports = {
        "2018-01-01": make_export(
            "moves,1,rio,RJ", "pauses,1,rio,RJ", "grows,,,", ",1,nameless,RJ"
        ),
        "2018-02-01": {"sellers": ["moves,1,elsewhere,RJ"]},
        "2018-03-01": make_export(
            "moves,1,RIO,RJ", "moves,1,santos,SP", "pauses,bad record", "grows,,,"
        ),
        "2018-04-01": make_export(
            "moves,2,rio,RJ", "pauses,1,rio,RJ", "grows,,,", product="q"
        ),
    }
    expected = [
        ("stays", 1, None, None, "unknown"),
        ("grows", 1, 4, None, "home"),
        ("grows", 4, None, None, "lar"),
    ]
    expected += [
        ("moves", *period, "unknown")
        for period in [(1, 3, "Rio"), (3, 4, "Santos"), (4, None, "Rio")]
    ]
    expected += [
        ("pauses", 1, 3, "Rio", "unknown"),
        ("pauses", 4, None, "Rio", "unknown"),
    ]
    data_dir = write_data_folder(
        tmp_path, {"export_records": make_export_records(exports)}
    )
    for _ in range(2):
        history_df = merchant_dimension_history(spark, data_dir, warehouse.root.path)
        columns = "merchant_id, month(valid_from), month(valid_to), merchant_city, primary_category"
        assert_rows(history_df, columns, expected)
