"""Query plan tests for scalability: scan pruning, minimal shuffles, hot key salting and no Python UDFs."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from stallwise.analytics import jobs as analytics_jobs
from stallwise.forecast import jobs as forecast_jobs
from stallwise.incremental.orders import merge_updates, store_orders
from stallwise.ingest.export import Export
from stallwise.ingest.loader import load_table
from stallwise.models import core
from stallwise.models.catalog import WEEKLY_MART, open_tables
from stallwise.operators import joins, ranking, salting
from stallwise.operators.checks import run_checks
from stallwise.operators.salting import SaltedJoin
from stallwise.quality.jobs import quality_suite
from stallwise.quality.suite import get_checks_for_models
from stallwise.session import default_settings
from stallwise.sources.scratch import materialise
from stallwise.sources.warehouse import Warehouse
from stallwise.streaming import sales as sales_streams
from tests.marketplace import VALID_EXPORT, make_tables, write_export


@pytest.fixture
def large_session(own_session):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    own_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return own_session


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    ]


def test_weekly_mart_pushes_down_filters_and_prunes_columns(
    large_session, sample_dir, plan_of
):
    plan = plan_of(open_tables(large_session, sample_dir)[WEEKLY_MART])
    assert (
        "EqualTo(order_status,delivered)" in plan
        and "GreaterThanOrEqual(order_purchase_timestamp" in plan
    )
    assert not re.search(
        "review|freight_value|seller_id|customer_id",
        "".join(re.findall("ReadSchema.*", plan)),
    )
    assert not any(
        "order_id" in keys for keys in shuffle_keys(plan) if keys != "order_id"
    )


def test_sales_fact_shuffles_items_once_and_prunes_review_text(
    large_session, sample_dir, plan_of
):
    plan = plan_of(open_tables(large_session, sample_dir)["fct_orders"])
    assert len(re.findall(r"\) Exchange\nInput .*product_id", plan)) == 1
    assert "review_comment" not in plan and "Partial" in plan


def test_reviews_are_not_scanned_when_disabled(spark, sample_dir, plan_of):
    assert "raw_order_reviews" not in plan_of(
        open_tables(spark, sample_dir, reviews=False)["fct_orders"]
    )


def test_checks_on_same_table_share_one_scan(spark, sample_dir, plan_of):
    plan = plan_of(
        run_checks(open_tables(spark, sample_dir), get_checks_for_models("stg_orders"))
    )
    assert plan.count("Location: ") == 1


def test_single_line_records_load_in_one_pass_without_shuffle_or_python_udfs(
    warehouse, tmp_path, plan_of, mock
):
    draft_mock = mock(warehouse, "draft")
    load_table(
        Export(write_export(tmp_path / "export", VALID_EXPORT)), "orders", warehouse
    )
    assert draft_mock.call_count == 1 and not re.search(
        "Exchange|Python", plan_of(draft_mock.call_args.args[1])
    )


def test_multiline_records_load_without_shuffle(warehouse, tmp_path, plan_of, mock):
    draft_mock = mock(warehouse, "draft")
    load_table(
        Export(write_export(tmp_path / "export", VALID_EXPORT)),
        "order_reviews",
        warehouse,
    )
    assert draft_mock.call_count == 1 and "Exchange" not in plan_of(
        draft_mock.call_args.args[1]
    )


def test_forecast_view_reads_stored_models_without_refitting(
    own_session, sample_dir, plan_of
):
    plan = plan_of(forecast_jobs.forecast_category_sales(own_session, sample_dir))
    assert "category_sales_forecast" in plan and not re.search(
        "Python|raw_order|Exchange", plan
    )


@pytest.mark.parametrize("hot_table", ["stg_order_items", "stg_orders"])
def test_skewed_join_key_is_spread_across_partitions(large_session, hot_table):
    large_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    tables = make_tables(
        large_session,
        raw_orders=[("o",)],
        raw_order_items=[("o",)],
        raw_order_reviews=[("r", "0", 5)],
    )
    for table in ("stg_order_items", "stg_orders"):
        keys_df = large_session.range(
            3_000_000 if table == hot_table else 10, numPartitions=3
        )
        key_expr = "IF(id < 1000000, 0, id)" if table == hot_table else "id"
        null_columns = [
            f"CAST(NULL AS {dtype}) AS {column}"
            for column, dtype in tables[table].dtypes[1:]
        ]
        tables[table] = keys_df.selectExpr(
            f"string({key_expr}) AS order_id", *null_columns
        )

    sales_df = core.sales_fact(
        tables["stg_order_items"], tables["stg_orders"], tables["stg_order_reviews"]
    )
    hot_key_df = sales_df.selectExpr(
        "spark_partition_id() AS task", "review_score"
    ).filter("review_score = 5")
    rows_per_task = [count for _, count in hot_key_df.groupBy("task").count().collect()]
    assert (
        sum(rows_per_task) == 1_000_000
        and len(rows_per_task) >= 3
        and max(rows_per_task) <= 500_000
    )


def test_small_item_batch_shuffles_only_matching_orders_and_reviews(
    large_session, larger_dir, plan_of, mock
):
    tables = open_tables(large_session, larger_dir)
    warehouse = Warehouse(large_session)
    batch = make_tables(large_session, raw_order_items=[("o",)])["raw_order_items"]
    draft_mock = mock(warehouse, "draft_split")
    sales_streams.sales_fact(
        batch, tables["stg_orders"], tables["raw_order_reviews"], warehouse
    ).draft_batch(batch)

    nodes = re.findall(
        "Exchange hashpartitioning|LeftSemi|FileScan",
        plan_of(draft_mock.call_args.args[0], "simple"),
    )
    assert [parent for parent, node in pairwise(nodes) if node == "FileScan"] == [
        "LeftSemi",
        "LeftSemi",
    ]


def count_salts_by_key(salted_df):
    return dict(salted_df.groupBy("key").agg(F.count_distinct("_key_lane")).collect())


def test_highly_compressible_duplicates_are_salted(spark):
    skewed_df = materialise(spark.range(5_000_000).selectExpr("'same' AS key"))
    assert count_salts_by_key(
        SaltedJoin(skewed_df, skewed_df.limit(1), "key", split_right=False).left
    ) == {"same": 50}


def test_all_150_hot_keys_are_salted(spark):
    df = spark.range(150 * 150_000).selectExpr("id % 150 AS key")
    keys_df = spark.range(200).toDF("key")
    assert count_salts_by_key(SaltedJoin(df, keys_df, "key").right) == {
        key: 2 if key < 150 else 1 for key in range(200)
    }


def test_salt_bucket_size_grows_when_hot_keys_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr(salting, "MAX_LISTED_KEYS", 2)
    df = spark.range(1_600_000).selectExpr("least(id DIV 200000, 4) AS key")
    keys_df = spark.range(5).toDF("key")
    assert count_salts_by_key(SaltedJoin(df, keys_df, "key").right) == {
        0: 1,
        1: 1,
        2: 1,
        3: 1,
        4: 4,
    }


@pytest.mark.parametrize("right_rows", [60_000, 300])
def test_salt_count_scales_with_join_output_size(spark, right_rows):
    salted = SaltedJoin(
        *(
            spark.range(num_rows).selectExpr("1 AS key")
            for num_rows in (60_000, right_rows)
        ),
        "key",
    )
    left_counts, right_counts = (
        dict(df.groupBy("_key_lane").count().collect())
        for df in (salted.left, salted.right)
    )
    output_counts = [left_counts[salt] * right_counts[salt] for salt in right_counts]
    assert (
        sum(output_counts) == 60_000 * right_rows
        and max(output_counts) < sum(output_counts) / 100
    )


@pytest.mark.parametrize("catalogue_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_mart_filters_are_pushed_down_through_salted_orders_join(
    large_session, sample_dir, plan_of, eager_salting, monkeypatch, catalogue_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", catalogue_rows)
    tables = open_tables(large_session, sample_dir)
    delivered_filter = "EqualTo(order_status,delivered)"
    for mart_df, filters in [
        (tables.merchant_months(), [delivered_filter]),
        (tables["mart_payment_mix"], ["Not(EqualTo(order_status,canceled))"]),
        (
            tables[WEEKLY_MART],
            [delivered_filter, "GreaterThanOrEqual(order_purchase_timestamp"],
        ),
    ]:
        plan = plan_of(mart_df)
        assert "_order_id_lane" in plan and all(
            expr in "".join(re.findall("PushedFilters.*", plan)) for expr in filters
        )


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (
            analytics_jobs.delivery_by_distance,
            ["merchant_id", "customer_id", "customer_zip_code_prefix"],
        ),
        (analytics_jobs.customer_lifetime, ["customer_id"]),
        (analytics_jobs.merchant_peer_standing, ["_rung"]),
    ],
)
def test_reports_salt_hot_keys(
    large_session, awkward_dir, plan_of, eager_salting, monkeypatch, job, keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(ranking, "MAX_ROWS_PER_TASK", 0)
    monkeypatch.setattr(salting, "ROWS_PER_LANE", 0.5)
    partition_keys = ", ".join(shuffle_keys(plan_of(job(large_session, awkward_dir))))
    assert all(f"_{key}_lane" in partition_keys for key in keys)


def test_quality_suite_builds_sales_fact_once(large_session, sample_dir, plan_of, mock):
    sales_columns_mock = mock(core, "sales_columns")
    assert (
        "Join" not in plan_of(quality_suite(large_session, sample_dir))
        and sales_columns_mock.call_count == 1
    )


def test_weekly_mart_prunes_sales_partitions_outside_its_date_range(
    own_session, sample_dir
):
    tables = open_tables(own_session, sample_dir)
    sales_df = tables.publish("fct_orders", Warehouse(own_session))
    input_files = (str(df.inputFiles()) for df in (sales_df, tables[WEEKLY_MART]))
    all_months, read_months = (
        sorted(set(re.findall(r"part=(\d+-\d+)", paths))) for paths in input_files
    )
    assert (read_months[0], read_months[-1], len(read_months)) == (
        "2017-01",
        "2018-08",
        20,
    ) and len(all_months) > 20


def operators_after_scans(plan, table):
    """For each scan of the table, yield its downstream exchanges and broadcast semi/anti joins in execution order."""
    lines = [
        (re.search(r"\w", line).start(), line) for line in plan.splitlines()[1:] if line
    ]
    for index, (depth, line) in enumerate(lines):
        if "FileScan" in line and table in line:
            operators = []
            for node_depth, node in reversed(lines[:index]):
                if node_depth < depth:
                    depth = node_depth
                    operators += re.findall(
                        r"Exchange|BroadcastHashJoin(?=.*Left(?:Semi|Anti))", node
                    )
            yield operators


def test_small_upsert_does_not_shuffle_unaffected_rows(
    large_session, sample_dir, plan_of, mock
):
    large_session.conf.set("spark.sql.maxMetadataStringLength", 500)
    tables = open_tables(large_session, sample_dir)
    warehouse = Warehouse(large_session)
    store_orders(tables["raw_orders"], warehouse)
    write_mock = mock(warehouse, "_write_parts")
    merge_updates(tables["raw_order_updates"], warehouse)
    paths = list(
        operators_after_scans(
            plan_of(write_mock.call_args.args[0], "simple"), "current_orders"
        )
    )
    assert sorted(paths) == [
        ["BroadcastHashJoin"],
        ["BroadcastHashJoin", "Exchange", "Exchange"],
    ]


def test_small_payment_batch_shuffles_only_matching_orders(
    large_session, larger_dir, plan_of, mock
):
    batch = make_tables(large_session, raw_order_payments=[("o",)])[
        "raw_order_payments"
    ]
    orders_df = open_tables(large_session, larger_dir)["stg_orders"]
    upsert_mock = mock(sales_streams, "draft_upsert", run=False)
    sales_streams.payment_mix(batch, orders_df, Warehouse(large_session)).draft_batch(
        batch
    )
    (path,) = operators_after_scans(
        plan_of(upsert_mock.call_args.args[2], "simple"), "order_status"
    )
    assert path[0] == "BroadcastHashJoin"


def test_small_two_stream_batch_shuffles_only_matching_state(
    large_session, larger_dir, plan_of, mock
):
    def stage_batch(tables):
        stream = sales_streams.merchant_months(
            tables["raw_order_items"], tables["raw_orders"], warehouse
        )
        return stream.draft_batch(stream.feed)

    large_session.conf.set("spark.sql.maxMetadataStringLength", 500)
    warehouse = Warehouse(large_session)
    warehouse.publish(*stage_batch(open_tables(large_session, larger_dir)))
    totals_mock = mock(sales_streams, "_draft_sales_totals")
    stage_batch(
        make_tables(
            large_session,
            raw_order_items=[("o", 1, "p", "s")],
            raw_orders=[("o", "c", "delivered")],
        )
    )
    state_dir = warehouse.folders("held_items")[0].rpartition("/")[0]
    paths = list(
        operators_after_scans(
            plan_of(totals_mock.call_args.args[2], "simple"), state_dir
        )
    )
    assert [path[0] for path in paths] == ["BroadcastHashJoin"] * 2


def test_reading_and_building_tables_preserves_session_config(own_session, sample_dir):
    original_conf = own_session.conf.getAll
    open_tables(own_session, sample_dir).publish("dim_product", Warehouse(own_session))
    with default_settings(
        own_session, {"spark.sql.shuffle.partitions": "3", "spark.stallwise.other": "1"}
    ):
        assert own_session.conf.getAll == original_conf | {"spark.stallwise.other": "1"}
    assert own_session.conf.getAll == original_conf
