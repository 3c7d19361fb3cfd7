"""Tests that streaming results match batch results regardless of micro-batch order, size and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stallwise.sources.parquet import stream_table
from stallwise.sources.warehouse import Warehouse
from stallwise.streaming import jobs, orders, runner, sales
from stallwise.streaming.runner import Stream
from tests.compare import assert_matches_definition, assert_same_rows, connect
from tests.marketplace import arrow_table, make_edge_case_marketplace

FEEDS = {
    "stream_export_load": ["export_records"],
    "stream_order_state": ["raw_order_updates"],
    "stream_latest_review": ["raw_order_reviews"],
    "stream_sales_fact": ["raw_order_items"],
    "stream_payment_mix": ["raw_order_payments"],
    "stream_weekly_category_sales": ["raw_order_items"],
    "stream_merchant_monthly": ["raw_order_items", "raw_orders"],
}


def write_feeds_incrementally(data_dir, feeds, num_batches):
    """Write the edge-case dataset's static tables, then one random batch per feed before each yield."""
    rng = random.Random(5)
    tables = make_edge_case_marketplace()
    for table, rows in tables.items():
        if table in feeds:
            tables[table] = rng.sample(rows, len(rows))
            (data_dir / f"{table}.parquet").mkdir()
        else:
            pq.write_table(arrow_table(table, rows), data_dir / f"{table}.parquet")
    for batch_id in range(num_batches):
        for table in feeds:
            batch = arrow_table(table, tables[table][batch_id::num_batches])
            pq.write_table(batch, data_dir / f"{table}.parquet" / f"{batch_id}.parquet")
        yield


@pytest.fixture(scope="module")
def restarted(spark, tmp_path_factory):
    """Restart each job for each of three batches; yield futures of (result, data directory, warehouse) by job."""

    def run_job(job, data_dir, warehouse_dir):
        for _ in write_feeds_incrementally(data_dir, FEEDS[job], 3):
            result_df = getattr(jobs, job)(
                spark.newSession(), str(data_dir), str(warehouse_dir)
            )
        return result_df, str(data_dir), Warehouse(spark, str(warehouse_dir))

    with ThreadPoolExecutor() as pool:
        yield {
            job: pool.submit(
                run_job, job, *map(tmp_path_factory.mktemp, ("data", "warehouse"))
            )
            for job in FEEDS
        }


@pytest.mark.parametrize("job", FEEDS)
def test_stream_matches_batch_result_after_restarts(restarted, job):
    result_df, data_dir, warehouse = restarted[job].result()
    assert list(warehouse.notes.values()) == [2]
    assert_matches_definition(result_df, job, data_dir)


def test_unmatched_items_are_written_to_orphans_table(restarted):
    _, data_dir, warehouse = restarted["stream_sales_fact"].result()
    unmatched_rows = (
        connect(data_dir)
        .sql("FROM raw_order_items ANTI JOIN raw_orders USING (order_id)")
        .fetchall()
    )
    assert_same_rows(warehouse.read(sales.ORPHANS_TABLE).collect(), unmatched_rows)


@pytest.mark.parametrize("job", ["stream_sales_fact", "stream_weekly_category_sales"])
def test_small_item_batch_joins_with_large_static_tables(
    own_session, larger_dir, tmp_path, job
):
    for table in (
        "raw_orders",
        "raw_order_reviews",
        "raw_products",
        "raw_category_translation",
    ):
        (tmp_path / f"{table}.parquet").symlink_to(f"{larger_dir}/{table}.parquet")
    items = pq.read_table(f"{larger_dir}/raw_order_items.parquet")
    pq.write_table(items[::200], tmp_path / "raw_order_items.parquet")
    assert_matches_definition(
        getattr(jobs, job)(own_session, str(tmp_path)), job, str(tmp_path)
    )


def test_valid_records_are_stored_with_typed_columns_and_export_date(restarted):
    _, _, warehouse = restarted["stream_export_load"].result()
    sellers_df = warehouse.read("history_sellers").selectExpr(
        "day(export_date)", "seller_zip_code_prefix"
    )
    assert sorted(sellers_df.collect()) == [(1, "01310"), (1, "1310")]


def test_appended_batches_are_compacted_periodically_and_only_once(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
    stream = Stream(
        "numbers",
        spark.range(0),
        warehouse,
        lambda batch: [warehouse.draft("numbers", batch).appending()],
    )
    dirs_by_batch = []
    for batch_id in range(5):
        stream.apply(spark.range(batch_id, batch_id + 1), batch_id)
        dirs_by_batch.append(warehouse.folders("numbers"))
    assert (
        list(map(len, dirs_by_batch)) == [1, 1, 2, 2, 3]
        and dirs_by_batch[1][0] == dirs_by_batch[4][0]
    )
    assert_same_rows(warehouse.read("numbers").collect(), zip(range(5)))


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_when_stream_fails_before_or_after_commit(
    spark, warehouse, tmp_path, monkeypatch, published
):
    list(write_feeds_incrementally(tmp_path, ["raw_order_updates"], 3))
    stream = orders.order_state(
        stream_table(spark, str(tmp_path), "raw_order_updates", files_per_batch=1),
        warehouse,
    )
    original_apply = Stream.apply

    def fail_on_second_batch(self, batch, batch_id):
        if batch_id != 1 or published:
            original_apply(self, batch, batch_id)
        if batch_id == 1:
            self.draft_batch(batch)
            raise OSError("the application is lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Stream, "apply", fail_on_second_batch)
        stream.catch_up()
    stream.catch_up()
    assert_matches_definition(
        warehouse.read(orders.STATE_TABLE), "stream_order_state", str(tmp_path)
    )
