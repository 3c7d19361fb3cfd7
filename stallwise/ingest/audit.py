"""Validate archived exports and detect changes between them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.ingest.archive import Archive
from stallwise.ingest.records import (
    decode,
    expected_column_names,
    validate_records,
    filter_suspect_records,
    with_fields,
)
from stallwise.operators.groups import latest_per_key
from stallwise.operators.joins import differences
from stallwise.sources.schemas import SOURCE_TABLES
from stallwise.sources.scratch import materialise

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
QUARANTINE_TABLE = "export_quarantine"
QUARANTINE_COLUMNS = (
    "record_id",
    "export_date",
    "source_table",
    "file_name",
    "record_no",
    "reason",
    "column_name",
    "record_text",
)


def bad_records(archive: DataFrame) -> DataFrame:
    """Return every record that would fail a load, with its location, failure reason and raw text."""
    return (
        validate_records(filter_suspect_records(archive.filter("record_no != 0")))
        .filter("reason IS NOT NULL")
        .select(*QUARANTINE_COLUMNS)
    )


def validate_headers(archive: DataFrame) -> DataFrame:
    """Compare each file's header with its table's columns: 'match', 'reordered' or 'different'.

    The loader maps fields by position, so swapped columns of the same type would load without an error.
    """
    headers = archive.filter(
        (F.col("record_no") == 0) & F.col("source_table").isin(*SOURCE_TABLES)
    )
    without_bom = headers.withColumn(
        "record_text", F.regexp_replace("record_text", rf"\A{BYTE_ORDER_MARK}", "")
    )
    actual = F.coalesce("fields", F.array())
    expected = expected_column_names()
    verdict = (
        F.when(actual == expected, "match")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .otherwise("different")
    )
    missing_count = F.size(F.array_except(expected, actual)).cast("bigint")
    return with_fields(without_bom).select(
        "file_name",
        "export_date",
        "source_table",
        verdict.alias("verdict"),
        missing_count.alias("missing_columns"),
    )


def diff_order_exports(archive: DataFrame) -> DataFrame:
    """Return the orders added, changed or removed in each export relative to the previous one.

    Typed values are compared, so quoting differences are ignored. Invalid records are treated as absent, and
    duplicate orders within an export are deduplicated by keeping the last record.
    """
    records = archive.filter("source_table = 'orders'")
    export_dates = F.lit(Archive(records).days()).cast("array<date>")
    valid_records = decode(records.filter("record_no != 0"), "orders").filter(
        "reason IS NULL AND order_id IS NOT NULL"
    )
    orders = valid_records.select("export_date", "record_id", *SOURCE_TABLES["orders"])
    keys = ["export_date", "order_id"]
    snapshots = materialise(
        latest_per_key(orders, keys, ["record_id"]).drop("record_id")
    )

    next_export_date = F.get(
        export_dates, F.array_position(export_dates, F.col("export_date")).cast("int")
    )
    previous = snapshots.withColumn("export_date", next_export_date).filter(
        "export_date IS NOT NULL"
    )
    current = snapshots.filter(F.col("export_date") > F.get(export_dates, 0))
    return differences(previous, current, keys).selectExpr(
        *keys,
        "change_type",
        "old.order_status AS old_status",
        "new.order_status AS new_status",
    )
