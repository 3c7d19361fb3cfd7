"""Tests for loading directories of CSV files. The malformed records are synthetic."""

import csv
import gzip
import io
import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from stallwise.ingest import archive as archive_module
from stallwise.ingest.archive import Archive
from stallwise.ingest.export import Export, RejectedData
from stallwise.ingest.jobs import load_bad_records, load_sellers
from stallwise.ingest.loader import load_export, load_table, find_rejected_records
from stallwise.sources import csv_spans
from stallwise.sources.csv_files import CsvReader
from stallwise.sources.schemas import SOURCE_TABLES
from stallwise.sources.warehouse import Warehouse
from tests.compare import assert_rows, assert_same_rows
from tests.marketplace import (
    VALID_EXPORT,
    make_export_records,
    make_tables,
    write_export,
    write_data_folder,
)

TRANSLATION_TABLE = "category_translation"


def test_load_export_preserves_values_and_is_idempotent(spark, warehouse, tmp_path):
    export = Export(write_export(tmp_path / "export", VALID_EXPORT))
    load_export(export, warehouse)
    result = load_export(export, warehouse)

    assert result.succeeded
    expected_report = [
        (table, "loaded", len(records)) for table, records in VALID_EXPORT.items()
    ]
    assert_same_rows(result.report(spark).collect(), expected_report)
    expected_reviews = [
        ("NULL", 'two\nlines, a "quote", a \\ and\r\n\nmore'),
        (" ", '"'),
    ]
    assert_rows(
        warehouse.read("raw_order_reviews"),
        "review_comment_title, review_comment_message",
        expected_reviews,
    )
    assert_rows(
        warehouse.read("raw_sellers"), "seller_zip_code_prefix", [("01310",), ("1310",)]
    )
    assert_rows(
        warehouse.read("raw_order_items"),
        "price",
        [(Decimal(price),) for price in ("10.5", "1e-9", "-3")],
    )
    quoted_order_df = warehouse.read("raw_orders").filter("order_id = 'o2'")
    assert_rows(
        quoted_order_df,
        "order_purchase_timestamp, order_approved_at",
        [(datetime(2018, 3, 12, 23, 59, 59), None)],
    )


def test_reports_all_missing_tables_and_writes_nothing(warehouse, tmp_path):
    present_tables = {
        table: records
        for table, records in VALID_EXPORT.items()
        if table not in ("orders", "sellers")
    }
    result = load_export(
        Export(write_export(tmp_path / "export", present_tables)), warehouse
    )
    assert result.statuses == dict.fromkeys(present_tables, "blocked") | {
        "orders": "missing",
        "sellers": "missing",
    }
    assert not (tmp_path / "warehouse").exists()


def test_invalid_record_fails_its_table_and_skips_remaining_tables(
    spark, warehouse, tmp_path
):
    warehouse.replace("raw_order_items", spark.range(7))
    invalid_export = VALID_EXPORT | {
        "order_items": [*VALID_EXPORT["order_items"], "o9,one,p1,s1,,1,1"]
    }
    result = load_export(
        Export(write_export(tmp_path / "export", invalid_export)), warehouse
    )

    skipped = [(table, "skipped", None) for table in list(SOURCE_TABLES)[2:]]
    assert_same_rows(
        result.report(spark).collect(),
        [("orders", "loaded", 3), ("order_items", "failed", 7), *skipped],
    )
    assert warehouse.unused_folders() == []


@pytest.mark.parametrize(
    "record", ["a", "a,b,c", "", 'a,b"c', 'a,"b"c', 'a,"never closed', "a,b\r"]
)
def test_malformed_record_fails_table_load(warehouse, tmp_path, record):
    export = Export(
        write_export(tmp_path / "export", {TRANSLATION_TABLE: ["x,y", record, "z,z"]})
    )
    assert load_table(export, TRANSLATION_TABLE, warehouse) == "failed"
    assert warehouse.tables == []


def test_accepts_crlf_line_endings_when_enabled(warehouse, tmp_path):
    (tmp_path / f"{TRANSLATION_TABLE}.csv").write_bytes(
        b'name,english\r\na,1\r\nb,"2\r\n2\r"\r\nc,\r\nd,4\n'
    )
    assert (
        load_table(Export(str(tmp_path), crlf=True), TRANSLATION_TABLE, warehouse)
        == "loaded"
    )
    expected = [("a", "1"), ("b", "2\r\n2\r"), ("c", None), ("d", "4")]
    assert_same_rows(warehouse.read(f"raw_{TRANSLATION_TABLE}").collect(), expected)


def test_lists_rejected_records_with_raw_text(spark, tmp_path):
    invalid_export = {
        "order_payments": ["o,1,boleto,1,1", "o,1,boleto,x,1"],
        TRANSLATION_TABLE: ['a,"b\nc"', 'a,"b\nc",d'],
    }
    expected = [
        ("order_payments", "value", "payment_installments", "o,1,boleto,x,1"),
        (TRANSLATION_TABLE, "shape", None, 'a,"b\nc",d'),
    ]
    assert_same_rows(
        find_rejected_records(spark, Export(write_export(tmp_path, invalid_export)))
        .drop("file")
        .collect(),
        expected,
    )


def test_record_count_must_match_declared_count(warehouse, tmp_path):
    export_dir = write_export(tmp_path / "export", {TRANSLATION_TABLE: ["x,y", "x,y"]})
    assert (
        load_table(
            Export(export_dir, record_counts={TRANSLATION_TABLE: 3}),
            TRANSLATION_TABLE,
            warehouse,
        )
        == "failed"
    )
    assert (
        load_table(
            Export(export_dir, record_counts={TRANSLATION_TABLE: 2}),
            TRANSLATION_TABLE,
            warehouse,
        )
        == "loaded"
    )


def test_loads_table_from_multiple_files_and_skips_headers(warehouse, tmp_path):
    (tmp_path / "product_category_name_translation.csv").write_text(
        '\N{BYTE ORDER MARK}odd "header\na,1'
    )
    (tmp_path / "category_translation-2.csv.gz").write_bytes(
        gzip.compress(b'x\nb,"2\n2"\n')
    )
    (tmp_path / "category_translation-3.csv").write_text("only a header\n")
    (tmp_path / "category_translation-4.csv").write_text("")
    assert load_table(Export(str(tmp_path)), TRANSLATION_TABLE, warehouse) == "loaded"
    assert_same_rows(
        warehouse.read(f"raw_{TRANSLATION_TABLE}").collect(),
        [("a", "1"), ("b", "2\n2")],
    )


@pytest.mark.parametrize("table", ["orders", "order_reviews"])
@pytest.mark.parametrize("text", ["", "only a header\n"])
def test_file_without_records_loads_empty_table(warehouse, tmp_path, table, text):
    (tmp_path / f"{table}.csv").write_text(text)
    assert (
        load_table(Export(str(tmp_path), record_counts={table: 0}), table, warehouse)
        == "loaded"
    )
    assert warehouse.read(f"raw_{table}").isEmpty()


def test_multiline_records_are_preserved_across_input_splits(own_session, tmp_path):
    rng = random.Random(3)
    rows = [
        (str(n), "".join(rng.choices('ab,"\n\ré🙂', k=rng.choice([1, 5, 30, 900]))))
        for n in range(60)
    ]
    for file_index, file_rows in enumerate([rows[:45], rows[45:]]):
        buffer = io.StringIO(newline="")
        csv.writer(buffer, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(
            [SOURCE_TABLES[TRANSLATION_TABLE], *file_rows]
        )
        (tmp_path / f"{TRANSLATION_TABLE}-{file_index}.csv").write_bytes(
            buffer.getvalue().encode()
        )
    own_session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    warehouse = Warehouse(own_session)

    assert load_table(Export(str(tmp_path)), TRANSLATION_TABLE, warehouse) == "loaded"
    assert_same_rows(warehouse.read(f"raw_{TRANSLATION_TABLE}").collect(), rows)


def test_unbalanced_quote_invalidates_only_its_own_record(spark, tmp_path):
    malformed = [
        'a,5" disk',
        "only one",
        'b,"never closed',
        "one,two,three",
        'c,"open to the end',
    ]
    records = [
        malformed[0],
        "g,1",
        malformed[1],
        'g,"2\n2"',
        malformed[2],
        "g,3",
        malformed[3],
        '"g","4"',
        malformed[4],
        *["g,5"] * 100,
    ]
    export = Export(write_export(tmp_path, {TRANSLATION_TABLE: records}))
    assert_rows(find_rejected_records(spark, export), "record_text", zip(malformed))


def parse_records_with_regex(lines):
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",\n]*)'
    while lines:
        lengths = range(1, len(lines) + 1)
        length = next(
            (
                n
                for n in lengths
                if re.fullmatch(
                    rf"{field_pattern}(?:,{field_pattern})*", "\n".join(lines[:n])
                )
            ),
            1,
        )
        yield ("\n".join(lines[:length]),)
        lines = lines[length:]


@pytest.mark.parametrize(
    ("split_bytes", "local_lines"),
    [(10**6, csv_spans.LOCAL_LINES), (90, 100), (10**6, 2)],
)
def test_each_line_belongs_to_one_record_regardless_of_split_settings(
    own_session, tmp_path, monkeypatch, split_bytes, local_lines
):
    monkeypatch.setattr(csv_spans, "LOCAL_LINES", local_lines)
    own_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    rng = random.Random(5)
    lines = ['a,"long', *["middle"] * 60, 'end"']
    lines += ["".join(rng.choices('a,""', k=rng.randrange(5))) for _ in range(400)]
    (tmp_path / "odd [1].csv").write_text("\n".join(["header", *lines, ""]))
    records_df = CsvReader(own_session).records([str(tmp_path / "odd [1].csv")])
    assert_rows(records_df, "record_text", parse_records_with_regex(lines))


def test_rejects_malformed_archived_records_that_concatenate_to_valid_csv(
    spark, tmp_path
):
    sellers = ['s1,1,"x', 'y",SP', "s2,2,a,SP\ns3,3,b,SP"]
    data_dir = write_data_folder(
        tmp_path,
        {"export_records": make_export_records({"2018-09-01": {"sellers": sellers}})},
    )
    assert (
        load_sellers(spark, data_dir).isEmpty()
        and load_bad_records(spark, data_dir).count() == 3
    )


def test_unrecognised_files_are_listed_in_manifest_but_not_read(
    spark, warehouse, tmp_path
):
    export_dir = tmp_path / "new export"
    write_export(export_dir, VALID_EXPORT)
    ignored_files = ["sellers.csv.bak", "orders.csv.md5", "._orders.csv", "notes.txt"]
    for name in [*ignored_files, "sellers + more%20é.csv"]:
        (export_dir / name).write_text("header\ns9,1,a,SP\n")
    (export_dir / "no_orders.csv").write_text("header\n")
    expected = [
        (f"shop_{table}_full.csv", table, "loaded", len(records))
        for table, records in VALID_EXPORT.items()
    ]
    expected += [
        ("sellers + more%20é.csv", "sellers", "loaded", 1),
        ("no_orders.csv", "orders", "loaded", 0),
    ]
    manifest_df = load_export(Export(str(export_dir)), warehouse).manifest(spark)
    assert_same_rows(
        manifest_df.collect(),
        expected + [(name, None, "ignored", None) for name in ignored_files],
    )


def test_table_with_only_checksum_file_is_missing(warehouse, tmp_path):
    (tmp_path / "orders.csv.md5").write_text("0123\n")
    assert load_table(Export(str(tmp_path)), "orders", warehouse) == "missing"


def test_ambiguous_file_name_is_rejected_before_any_write(warehouse, tmp_path):
    export_dir = write_export(tmp_path / "export", VALID_EXPORT)
    (tmp_path / "export" / "orders_by_sellers.csv").write_text("header\n")
    with pytest.raises(RejectedData, match="orders or sellers"):
        load_export(Export(export_dir), warehouse)
    assert not (tmp_path / "warehouse").exists()


def test_restores_archived_table_to_multiple_files_without_data_loss(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(archive_module, "MIN_FILE_RECORDS", 1)
    tables = make_tables(
        spark,
        export_records=make_export_records(
            {"2018-09-01": {TRANSLATION_TABLE: [f"{n},x" for n in range(50)]}}
        ),
    )
    with Archive(tables["export_records"].coalesce(1)).restored(
        date(2018, 9, 1)
    ) as export:
        assert load_table(export, TRANSLATION_TABLE, warehouse) == "loaded"
    assert_rows(
        warehouse.read(f"raw_{TRANSLATION_TABLE}"),
        "int(product_category_name)",
        zip(range(50)),
    )


def test_quarantine_preserves_raw_text_of_rejected_records(
    spark, warehouse, awkward_dir
):
    load_bad_records(spark, awkward_dir, warehouse.root.path)
    payments_df = warehouse.read("export_quarantine").filter(
        "source_table = 'order_payments'"
    )
    expected = [
        ('o1,1,boleto,1,"12,50"', "value", "payment_value"),
        ("o1,1.5,boleto,x,1", "value", "payment_sequential"),
        ("o1,9223372036854775808,,,", "value", "payment_sequential"),
        ("", "shape", None),
    ]
    assert_rows(payments_df, "record_text, reason, column_name", expected)
