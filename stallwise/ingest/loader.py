"""Overwrite the raw tables from the CSV files of one full export."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.csv import has_odd_quotes
from stallwise.ingest.export import Export, Listing
from stallwise.operators.frames import empty_frame, literal_frame, stack
from stallwise.session import run_concurrently
from stallwise.sources.csv_files import CsvReader
from stallwise.sources.files import Folder
from stallwise.sources.schemas import SOURCE_TABLES
from stallwise.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

# Tables with free-text columns, where quoted line breaks are expected.
MULTILINE_TABLES = ("order_reviews",)
# Extra column in each raw table's Parquet files that holds the URI of the row's source CSV file.
LINEAGE_COLUMN = "source_file"


@dataclass(frozen=True)
class LoadResult:
    """The status of each source table and a snapshot of the raw tables after a load.

    A status is 'loaded', 'missing', 'blocked' (another table is missing), 'failed' (the table has an
    invalid record) or 'skipped' (an earlier table failed).
    """

    statuses: Mapping[str, str]
    stored: Mapping[str, DataFrame]
    listing: Listing
    loaded_folders: list[str]

    @property
    def succeeded(self) -> bool:
        """Whether every table was loaded."""
        return set(self.statuses.values()) == {"loaded"}

    def report(self, spark: SparkSession) -> DataFrame:
        """Return each ``source_table`` with its ``status`` and stored ``row_count`` (null if never loaded)."""
        base_rows = [
            (table, status, 0 if table in self.stored else None)
            for table, status in self.statuses.items()
        ]
        count_dfs = [
            df.selectExpr(
                f"'{table}' AS source_table",
                f"'{self.statuses[table]}' AS status",
                "1L AS row_count",
            )
            for table, df in self.stored.items()
        ]
        df = stack(
            [
                literal_frame(
                    spark,
                    base_rows,
                    "source_table string, status string, row_count bigint",
                ),
                *count_dfs,
            ]
        )
        return df.groupBy("source_table", "status").agg(
            F.sum("row_count").alias("row_count")
        )

    def manifest(self, spark: SparkSession) -> DataFrame:
        """List each ``file_name`` as 'loaded' (with its ``source_table`` and stored ``row_count``) or 'ignored'.

        The manifest is empty if the load did not succeed.
        """
        schema = (
            "file_name string, source_table string, status string, row_count bigint"
        )
        if not self.succeeded:
            return empty_frame(spark, schema)
        file_rows = [
            (
                (file.name, table, "loaded", 0)
                if table
                else (file.name, None, "ignored", None)
            )
            for file, table in self.listing.tables.items()
        ]
        lineage_df = spark.read.schema(f"{LINEAGE_COLUMN} string").parquet(
            *self.loaded_folders
        )
        file_uri = F.url_decode(F.replace(LINEAGE_COLUMN, F.lit("+"), F.lit("%2B")))
        folder = (
            Folder(spark, self.listing.export.folder).uri.partition(":")[2].lstrip("/")
        )
        file_name = F.substring_index(file_uri, f"{folder}/", -1).alias("file_name")
        counts_df = (
            lineage_df.groupBy(LINEAGE_COLUMN)
            .count()
            .select(file_name, F.col("count").alias("row_count"))
        )
        by_file = stack([literal_frame(spark, file_rows, schema), counts_df]).groupBy(
            "file_name"
        )
        return by_file.agg(
            *(
                F.max(column).alias(column)
                for column in ("source_table", "status", "row_count")
            )
        )


def load_table(export: Export, table: str, warehouse: Warehouse) -> str:
    """Overwrite ``raw_<table>`` and return 'loaded', or leave it unchanged and return 'missing' or 'failed'."""
    listing = export.listing(warehouse.spark)
    if not listing.has(table):
        log.error("%s has no files for %s", export.folder, table)
        return "missing"
    draft = _draft_table(CsvReader(warehouse.spark), listing, table, warehouse)
    if draft is None:
        return "failed"
    warehouse.publish(draft)
    return "loaded"


def load_export(export: Export, warehouse: Warehouse) -> LoadResult:
    """Overwrite the nine raw tables in load order, stopping at the first table with an invalid record.

    If any table has no file, all missing tables are reported and nothing is written.
    """
    listing = export.listing(warehouse.spark)
    missing = [table for table in SOURCE_TABLES if not listing.has(table)]
    if missing:
        log.error("%s has no files for %s", export.folder, ", ".join(missing))
        statuses = dict.fromkeys(SOURCE_TABLES, "blocked") | dict.fromkeys(
            missing, "missing"
        )
    else:
        statuses = _load_in_order(listing, warehouse)
    published = warehouse.tables
    raw_dfs = {
        table: warehouse.read(f"raw_{table}")
        for table in SOURCE_TABLES
        if f"raw_{table}" in published
    }
    folders = [
        folder
        for table in raw_dfs
        if statuses[table] == "loaded"
        for folder in warehouse.folders(f"raw_{table}")
    ]
    return LoadResult(statuses, raw_dfs, listing, folders)


def find_rejected_records(spark: SparkSession, export: Export) -> DataFrame:
    """Return an export's invalid records with their source table, rejection reason, raw text and file."""
    reader = CsvReader(spark)
    listing = export.listing(spark)
    columns = ("reason", "column_name", "record_text", "file")
    decoded_dfs = [
        listing.decoded(reader, table).selectExpr(
            f"'{table}' AS source_table", *columns
        )
        for table in SOURCE_TABLES
        if listing.has(table)
    ]
    if not decoded_dfs:
        raise FileNotFoundError(f"no file in {export.folder} matches {export.pattern}")
    return stack(decoded_dfs).filter("reason IS NOT NULL")


def _load_in_order(listing: Listing, warehouse: Warehouse) -> dict[str, str]:
    # Readers cannot see drafts, so all tables can be staged concurrently. Load order determines which are published.
    reader = CsvReader(warehouse.spark)
    tables = list(SOURCE_TABLES)
    drafts = run_concurrently(
        warehouse.spark,
        lambda table: _draft_table(reader, listing, table, warehouse),
        tables,
    )
    publish_count = drafts.index(None) if None in drafts else len(drafts)
    warehouse.publish(*drafts[:publish_count])
    for skipped_draft in filter(None, drafts[publish_count:]):
        skipped_draft.home.remove()
    return {
        table: (
            "loaded"
            if index < publish_count
            else "failed" if index == publish_count else "skipped"
        )
        for index, table in enumerate(tables)
    }


def _draft_table(
    reader: CsvReader, listing: Listing, table: str, warehouse: Warehouse
) -> Draft | None:
    """Stage a table, validating every field during the write. Return None if validation fails.

    Most tables are read line by line in a single pass. A line with an unclosed quote may be
    part of a multiline record, so the table is then read again in multiline mode.
    """
    export = listing.export
    multiline = table in MULTILINE_TABLES
    draft, metrics = _write_with_metrics(
        listing.decoded(reader, table, multiline), table, warehouse
    )
    if metrics.open_quotes and not multiline:
        draft.home.remove()
        draft, metrics = _write_with_metrics(
            listing.decoded(reader, table, multiline=True), table, warehouse
        )
    failure_reason = export.known_faults.get(table) or _get_failure_reason(
        metrics, export.record_counts.get(table)
    )
    if failure_reason is None:
        return draft
    log.error("%s in %s has %s", table, export.folder, failure_reason)
    draft.home.remove()
    return None


def _write_with_metrics(
    decoded_df: DataFrame, table: str, warehouse: Warehouse
) -> tuple[Draft, Row]:
    observation = Observation()
    has_unclosed_quote = (F.isnotnull("reason") & has_odd_quotes("record_text")).alias(
        "is_open"
    )
    observed_df = decoded_df.select(
        *SOURCE_TABLES[table], "file", "reason", "column_name", has_unclosed_quote
    ).observe(
        observation,
        F.count("*").alias("records"),
        F.count("reason").alias("bad"),
        F.count_if("is_open").alias("open_quotes"),
        F.min("column_name").alias("column"),
    )
    output_df = observed_df.select(
        *SOURCE_TABLES[table], F.col("file").alias(LINEAGE_COLUMN)
    )
    draft = warehouse.draft(f"raw_{table}", output_df)
    return replace(draft, schema=output_df.schema[:-1]), Row(**observation.get)


def _get_failure_reason(metrics: Row, expected_count: int | None) -> str | None:
    if metrics.bad:
        example = (
            f"a bad value of {metrics.column}"
            if metrics.column
            else "broken quoting or a wrong number of fields"
        )
        return f"{metrics.bad} bad records, for example {example}"
    if expected_count not in (None, metrics.records):
        return f"{metrics.records} records where {expected_count} were announced"
    return None
