"""Tests that table writes are atomic and scratch files use the cluster's checkpoint directory."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from stallwise.operators.frames import literal_frame
from stallwise.sources.scratch import materialise, shared_folder, temporary_table
from stallwise.sources.views import ViewRegistry
from stallwise.sources.warehouse import Warehouse
from tests.compare import assert_rows

JANUARY = date(2018, 1, 15)
FEBRUARY = date(2018, 2, 15)


def make_dated_df(spark, *rows):
    return literal_frame(spark, rows, "day date, value int")


def test_replace_preserves_snapshot_for_existing_readers(spark, warehouse):
    snapshot_df = warehouse.replace("numbers", spark.range(2))
    Warehouse(spark, warehouse.root.path).replace("numbers", spark.range(5, 6))
    assert_rows(warehouse.read("numbers"), "id", [(5,)])
    assert_rows(snapshot_df, "id", [(0,), (1,)])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "numbers", spark.range(4, numPartitions=4).selectExpr("1 / (3 - id) AS id")
        )
    assert_rows(warehouse.read("numbers"), "id", [(0,)])


def test_staged_writes_and_metadata_are_visible_only_after_commit(spark, warehouse):
    staged_writes = [warehouse.draft(table, spark.range(0)) for table in ("a", "b")]
    with pytest.raises(LookupError, match="no table a"):
        warehouse.read("a")
    warehouse.publish(*staged_writes, notes={"step": 1})
    reopened = Warehouse(spark, warehouse.root.path)
    assert (reopened.tables, reopened.notes, reopened.read("b").count()) == (
        ["a", "b"],
        {"step": 1},
        0,
    )


def test_month_partitions_are_overwritten_truncated_and_appended_to_independently(
    spark, warehouse
):
    warehouse.replace(
        "days",
        make_dated_df(spark, (JANUARY, 1), (FEBRUARY, 2), (None, 3)),
        by_month="day",
    )
    warehouse.publish(
        warehouse.draft("days", make_dated_df(spark, (None, 4)), "day").replacing(
            ["2018-01-01", "undated"]
        )
    )
    warehouse.publish(
        warehouse.draft("days", make_dated_df(spark, (FEBRUARY, 5)), "day").appending()
    )
    assert_rows(warehouse.read("days"), "value", [(2,), (4,), (5,)])
    assert_rows(warehouse.read("days", ["2018-02-01"]), "value", [(2,), (5,)])
    with pytest.raises(ValueError, match="partitioned like the table"):
        warehouse.publish(warehouse.draft("days", make_dated_df(spark)).appending())


def test_compaction_preserves_rows_and_leaves_one_directory_per_partition(
    spark, warehouse
):
    for value in range(3):
        warehouse.publish(
            warehouse.draft(
                "days", make_dated_df(spark, (JANUARY, value), (None, 9)), "day"
            ).appending()
        )
    warehouse.compact("days")
    assert_rows(warehouse.read("days"), "value", zip([0, 1, 2, 9, 9, 9]))
    assert len(warehouse.folders("days")) == 2


def test_catalog_view_exposes_registered_snapshot_to_other_sessions(
    spark, own_session, warehouse
):
    warehouse.replace(
        "days", make_dated_df(spark, (JANUARY, 1), (None, 2)), by_month="day"
    )
    warehouse.publish(
        warehouse.draft("days", make_dated_df(spark, (JANUARY, 3)), "day").appending()
    )
    views = ViewRegistry(warehouse, "exposed")
    views.expose("days")
    warehouse.replace("days", make_dated_df(spark), by_month="day")
    assert_rows(
        own_session.table("exposed.days"), "*", [(JANUARY, 1), (None, 2), (JANUARY, 3)]
    )
    views.expose("days")
    empty_df = own_session.table("exposed.days")
    assert empty_df.dtypes == [("day", "date"), ("value", "int")] and empty_df.isEmpty()


def test_unused_folders_lists_all_unreferenced_directories(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    warehouse.replace("numbers", spark.range(2))
    warehouse.draft("numbers", spark.range(3))
    warehouse.replace(
        "days", make_dated_df(spark, (JANUARY, 1), (FEBRUARY, 2)), by_month="day"
    )
    warehouse.publish(
        warehouse.draft("days", make_dated_df(spark, (JANUARY, 3)), "day").replacing(
            ["2018-01-01"]
        )
    )
    unused_dirs = warehouse.unused_folders()
    assert len(unused_dirs) == 3
    for path in unused_dirs:
        shutil.rmtree(path)
    assert warehouse.read("numbers").count() == 2
    assert_rows(warehouse.read("days"), "value", [(2,), (3,)])


def test_scratch_files_are_written_to_shared_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialise(spark.range(3)).inputFiles()
    )
    with temporary_table(spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(checkpoint_dir)
    assert not file.exists()


def test_cluster_without_checkpoint_directory_raises():
    cluster_session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default: default),
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
