"""Tests for the warehouse build, the daily job and the CLI."""

from collections import Counter

import pytest

from stallwise import cli
from stallwise.analytics.jobs import (
    dash_merchant_vs_peers,
    dash_sales_outlook,
    dash_scorecards,
)
from stallwise.ingest.export import Export, RejectedData
from stallwise.models.catalog import MODELS, PEER_MART, BUILD_STAGES, get_layer_models
from stallwise.plans import daily, jobs
from stallwise.plans.build import build_warehouse
from stallwise.quality.suite import SUITE
from stallwise.sources.parquet import read_table
from stallwise.sources.schemas import RAW_TABLES
from stallwise.sources.warehouse import Warehouse
from tests.compare import assert_matches_definition, assert_rows, assert_same_rows
from tests.marketplace import VALID_EXPORT, make_tables, write_export, write_data_folder


def export_raw_tables(warehouse, folder):
    """Symlink the warehouse's raw tables into a data folder so the SQL definitions can read them."""
    for table in RAW_TABLES:
        (folder / f"{table}.parquet").symlink_to(warehouse.folders(table)[0])
    return str(folder)


def test_quality_suite_has_38_checks():
    counts_by_type = Counter(check.test_name for check in SUITE)
    assert counts_by_type == {
        "not_null": 21,
        "unique": 10,
        "accepted_values": 3,
        "relationships": 3,
        "unique_together": 1,
    }


def test_models_are_built_once_in_dependency_order():
    stage_by_model = {
        name: index for index, stage in enumerate(BUILD_STAGES) for name in stage
    }
    assert sorted(name for stage in BUILD_STAGES for name in stage) == sorted(MODELS)
    assert all(
        stage_by_model[parent] < stage_by_model[name]
        for name, model in MODELS.items()
        for parent in model.parents
    )
    assert all(
        stage_by_model[check.parent] <= stage_by_model[check.model]
        for check in SUITE
        if check.parent
    )


def test_failed_data_test_skips_only_downstream_models(spark, warehouse):
    warehouse.replace("mart_payment_mix", spark.range(7))
    tables = make_tables(
        spark,
        raw_orders=[("o", "c", "delivered", "2018-03-05")],
        raw_order_items=[("o", 1, "p", "s", None, 10)],
        raw_order_payments=[("o", 1, "boleto", 1, 4), ("o", 1, "boleto", 1, 6)],
        raw_products=[("p",)],
        raw_sellers=[("s",)],
    )
    build = build_warehouse(tables.read_input, warehouse)

    not_passed_df = build.report().filter("status != 'passed'")
    expected = [
        ("fct_payments", "failed", 2, 1),
        ("mart_payment_mix", "skipped", None, None),
    ]
    assert_rows(not_passed_df, "model, status, row_count, failed_tests", expected)
    assert warehouse.notes["last_build"] == "failed"
    assert warehouse.read("mart_payment_mix").count() == 7
    assert_rows(warehouse.read(PEER_MART), "merchant_id, gmv", [("s", 10)])
    assert_rows(
        warehouse.read("test_results").filter("NOT passed"),
        "column_name, failures",
        [("payment_key", 1)],
    )


def test_daily_refresh_returns_no_rows_for_rejected_export(
    spark, warehouse, awkward_dir
):
    assert jobs.daily_refresh(spark, awkward_dir, warehouse.root.path).isEmpty()
    assert warehouse.tables == ["raw_orders", "raw_order_items"]


@pytest.fixture
def stages(mock):
    """Mock the four pipeline stages and return the mocks keyed by stage name."""
    return {
        "load": mock(daily, "_load", run=False),
        "build": mock(daily, "_build", run=False),
        "train": mock(daily, "_train", run=False),
        "publish": mock(daily.categories, "publish_views", run=False),
    }


def get_attempt_counts(stages):
    return [stage.call_count for stage in stages.values()]


def test_failing_stage_is_attempted_three_times_and_resumed_on_next_run(
    warehouse, tmp_path, stages
):
    export = Export(write_export(tmp_path / "export", VALID_EXPORT))
    stages["build"].side_effect = [OSError("the store is unreachable")] * 4 + [None]
    with pytest.raises(OSError):
        daily.refresh(export, warehouse, retry_delay=0)
    assert get_attempt_counts(stages) == [1, 3, 0, 0]
    daily.refresh(export, warehouse, retry_delay=0)
    assert get_attempt_counts(stages) == [1, 5, 1, 1]


def test_build_is_not_retried_after_data_test_failure(warehouse, tmp_path, stages):
    stages["build"].side_effect = RejectedData("data tests failed")
    with pytest.raises(RejectedData):
        daily.refresh(
            Export(write_export(tmp_path / "export", VALID_EXPORT)),
            warehouse,
            retry_delay=0,
        )
    assert get_attempt_counts(stages) == [1, 1, 0, 0]


def test_load_retries_for_late_files_and_is_skipped_on_resume(
    warehouse, tmp_path, stages
):
    export = Export(write_export(tmp_path / "export", {"orders": []}))

    def simulate_late_arrival(*_):
        stages["load"].side_effect = None
        write_export(tmp_path / "export", VALID_EXPORT)
        raise RejectedData("sellers missing")

    stages["load"].side_effect = simulate_late_arrival
    daily.refresh(export, warehouse, retry_delay=0, stop_before_marts=True)
    daily.refresh(export, warehouse)
    assert get_attempt_counts(stages) == [2, 2, 1, 1]


def test_refresh_restarts_from_load_after_completed_run_or_file_change(
    warehouse, tmp_path, stages
):
    export = Export(write_export(tmp_path / "export", VALID_EXPORT))
    daily.refresh(export, warehouse)
    daily.refresh(export, warehouse, stop_before_marts=True)
    assert get_attempt_counts(stages) == [2, 2, 1, 1]
    write_export(tmp_path / "export", {"orders": []})
    daily.refresh(export, warehouse)
    assert get_attempt_counts(stages) == [3, 3, 2, 2]


def test_cli_processes_export_end_to_end(spark, tmp_path, capsys):
    export = write_export(tmp_path / "export", VALID_EXPORT)
    root = str(tmp_path / "warehouse")
    assert cli.main(["check", export]) == 0
    assert cli.main(["refresh", export, root, "--database", "analytics"]) == 0
    assert set(get_layer_models("core") + get_layer_models("marts")) < set(
        Warehouse(spark, root).tables
    )

    query = "SELECT count(*) AS weeks FROM v_category_sales_forecast JOIN stg_sellers ON seller_city = 'São Paulo'"
    assert cli.main(["sql", root, query, "--output", str(tmp_path / "weeks")]) == 0
    assert spark.read.parquet(str(tmp_path / "weeks")).collect() == [(8,)]
    assert cli.main(["run", "dash_merchant_vs_peers", root, "--category", "home"]) == 0
    assert "|home            |s1 " in capsys.readouterr().out
    assert_rows(
        dash_merchant_vs_peers(spark, root, "unknown"), "merchant_id", [("s2",)]
    )

    updates_dir = write_data_folder(
        tmp_path,
        {
            "raw_order_updates": [
                (1, "2018-10-02", "2018-10-02", "o1", "c1", "canceled")
            ]
        },
    )
    assert (
        cli.main(
            [
                "apply",
                f"{updates_dir}/raw_order_updates.parquet",
                root,
                "--database",
                "analytics",
            ]
        )
        == 0
    )
    outlook_counts_df = (
        spark.newSession()
        .table("analytics.v_sales_actuals_and_forecast")
        .groupBy("series_type")
        .count()
    )
    assert_same_rows(outlook_counts_df.collect(), [("actual", 1), ("forecast", 8)])
    assert_rows(dash_scorecards(spark, root), "total_gmv, total_orders", [(-3, 1)])
    assert dash_sales_outlook(spark, root, "unknown").count() == 4


def test_published_staging_views_reflect_current_raw_tables_in_new_sessions(
    spark, warehouse, awkward_dir
):
    def create_reader_session():
        session = spark.newSession()
        daily.attach(Warehouse(session, warehouse.root.path))
        return session

    for table in RAW_TABLES:
        warehouse.replace(table, read_table(spark, awkward_dir, table))
    daily.publish_staging_views(warehouse)
    daily.share(warehouse, "staged", with_staging=True)
    first_session = create_reader_session()
    for model in get_layer_models("staging"):
        assert_matches_definition(first_session.table(model), model, awkward_dir)
    assert_matches_definition(
        spark.newSession().table("staged.stg_customers"), "stg_customers", awkward_dir
    )
    warehouse.replace("raw_orders", warehouse.read("raw_orders").limit(2))
    assert create_reader_session().table("stg_orders").count() == 2


def test_cli_exits_with_error_for_rejected_export(spark, tmp_path):
    export = write_export(tmp_path / "export", {"orders": []})
    root = str(tmp_path / "warehouse")
    assert cli.main(["load", export, root]) == 1
    assert cli.main(["refresh", export, root, "--retries", "0"]) == 1


def test_cli_lists_every_job(capsys):
    assert cli.main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.jobs()
    )
