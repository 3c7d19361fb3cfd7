"""Streaming ingestion of exports. Unlike the batch loader, it retains every export and never fails on bad records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.ingest.audit import QUARANTINE_COLUMNS
from stallwise.ingest.records import decode
from stallwise.operators.frames import stack
from stallwise.session import run_concurrently
from stallwise.sources.schemas import SOURCE_TABLES
from stallwise.sources.warehouse import Draft, Warehouse
from stallwise.streaming.runner import Stream

HEADERS_TABLE = "history_headers"
QUARANTINE_TABLE = "history_quarantine"
# A batch is cached while its nine tables are decoded, so a backlog is processed in batches of about this size.
BATCH_BYTES = 64 * 2**30

_LINEAGE_COLUMNS = ("export_date", "source_table", "file_name")
_HEADER_COLUMNS = (*_LINEAGE_COLUMNS, "record_text")
_HISTORY_TABLE_COLUMNS = {
    f"history_{table}": (*columns, *_LINEAGE_COLUMNS, "null_fields")
    for table, columns in SOURCE_TABLES.items()
}


def export_history(records: DataFrame, warehouse: Warehouse) -> Stream:
    """Append valid, typed records to ``history_<table>``. Route bad records and headers to separate tables."""

    def stage_table(batch: DataFrame, table: str) -> list[Draft]:
        history_table = f"history_{table}"
        decoded_df = decode(
            batch.filter(f"source_table = '{table}'"), table
        ).selectExpr(
            "* EXCEPT (fields, record_text)",
            "size(fields) - size(array_remove(fields, '')) AS null_fields",
            "IF(record_no = 0 OR reason IS NOT NULL, record_text, NULL) AS record_text",
        )
        is_header = F.col("record_no") == 0
        is_valid = F.isnull("reason")
        destination = (
            F.when(is_header, HEADERS_TABLE)
            .when(is_valid, history_table)
            .otherwise(QUARANTINE_TABLE)
        )
        table_columns = {
            history_table: _HISTORY_TABLE_COLUMNS[history_table],
            HEADERS_TABLE: _HEADER_COLUMNS,
            QUARANTINE_TABLE: QUARANTINE_COLUMNS,
        }
        return warehouse.draft_split(decoded_df, destination, table_columns)

    def stage_batch(batch: DataFrame) -> list[Draft]:
        batch.persist()
        try:
            drafts_per_table = run_concurrently(
                warehouse.spark, partial(stage_table, batch), list(SOURCE_TABLES)
            )
        finally:
            batch.unpersist()
        return [draft.appending() for drafts in drafts_per_table for draft in drafts]

    return Stream("export_history", records, warehouse, stage_batch)


def load_summary(warehouse: Warehouse) -> DataFrame:
    """Count files, loaded records, bad records and empty fields in the stored data, per export and source table."""

    def read_with_counters(
        table: str, loaded: int, bad: int, null_fields: str = "0"
    ) -> DataFrame:
        counters = (
            f"{loaded} AS loaded_records",
            f"{bad} AS bad_records",
            f"{null_fields} AS null_fields",
        )
        return warehouse.read(table).selectExpr(*_LINEAGE_COLUMNS, *counters)

    history_dfs = [
        read_with_counters(table, 1, 0, "null_fields")
        for table in _HISTORY_TABLE_COLUMNS
    ]
    return (
        stack(
            [
                *history_dfs,
                read_with_counters(QUARANTINE_TABLE, 0, 1),
                read_with_counters(HEADERS_TABLE, 0, 0),
            ]
        )
        .groupBy("export_date", "source_table")
        .agg(
            F.count_distinct("file_name").alias("files"),
            *(
                F.sum(column).alias(column)
                for column in ("loaded_records", "bad_records", "null_fields")
            ),
        )
    )
