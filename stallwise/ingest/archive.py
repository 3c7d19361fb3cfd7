"""The export archive, ``export_records``, which stores every CSV file ever received as one row per record."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stallwise.functions.csv import is_well_quoted
from stallwise.ingest.export import Export
from stallwise.ingest.records import decode
from stallwise.operators.groups import latest_per_key
from stallwise.session import run_concurrently
from stallwise.sources.csv_files import write_records
from stallwise.sources.schemas import SOURCE_TABLES
from stallwise.sources.scratch import temporary_folder

# Restored tables are split into enough files to use every core. This floor on the split size avoids small files.
MIN_FILE_RECORDS = 20_000


class Archive:
    """Archived records, with data record counts per export date and table."""

    def __init__(self, records: DataFrame):
        self._records = records
        known_table = F.when(
            F.col("source_table").isin(*SOURCE_TABLES), F.col("source_table")
        )
        counts = records.groupBy("export_date", known_table).agg(
            F.expr("count_if(record_no != 0)")
        )
        self._counts = {(day, table): count for day, table, count in counts.collect()}

    def days(self, tables: Collection[str] = ()) -> list[date]:
        """Return the dates of the exports that contain all the given tables, oldest first."""
        return sorted(
            {
                day
                for day, _ in self._counts
                if all((day, table) in self._counts for table in tables)
            }
        )

    def good_rows(self, day: date, table: str, keyed: bool) -> DataFrame:
        """Return a table's valid rows from one export.

        If ``keyed``, deduplicate on the first column, keeping the last record per key and dropping null keys.
        """
        columns = list(SOURCE_TABLES[table])
        rows = (
            decode(self._data_records(day, table), table)
            .filter("reason IS NULL")
            .select("record_id", *columns)
        )
        return (
            latest_per_key(rows.dropna(subset=columns[0]), columns[:1], ["record_id"])
            if keyed
            else rows
        )[columns]

    @contextmanager
    def restored(
        self, day: date, tables: Collection[str] = tuple(SOURCE_TABLES)
    ) -> Iterator[Export]:
        """Restore one day's export to a temporary folder of CSV files for the duration of the context.

        Record text is preserved but file boundaries are not: each task writes what it reads, under the table's
        standard header. Reassembling a large original file would require a shuffle to a single task. Quoting is
        validated during the write, since adjacent malformed records could merge in a file and parse as valid.
        """
        spark = self._records.sparkSession
        counts = {
            table: self._counts[day, table]
            for table in tables
            if (day, table) in self._counts
        }

        def restore_table(table: str) -> int:
            records_per_file = max(
                ceil(counts[table] / spark.sparkContext.defaultParallelism),
                MIN_FILE_RECORDS,
            )
            observation = Observation()
            malformed_count = F.count_if(~is_well_quoted("record_text")).alias("broken")
            records = (
                self._data_records(day, table)
                .select("record_text")
                .observe(observation, malformed_count)
            )
            write_records(
                records,
                f"{folder}/{table}",
                ",".join(SOURCE_TABLES[table]),
                records_per_file,
            )
            return observation.get["broken"]

        with temporary_folder(spark) as folder:
            malformed_counts = zip(
                counts, run_concurrently(spark, restore_table, list(counts))
            )
            errors = {
                table: f"{count} records with broken quoting"
                for table, count in malformed_counts
                if count
            }
            yield Export(
                folder, "{table}/part-.*", record_counts=counts, known_faults=errors
            )

    @contextmanager
    def newest(
        self, tables: Collection[str] = tuple(SOURCE_TABLES)
    ) -> Iterator[Export]:
        """Restore the latest export with :meth:`restored`. An empty archive yields an export with no files."""
        with self.restored(max(self.days(), default=date.max), tables) as export:
            yield export

    def _data_records(self, day: date, table: str) -> DataFrame:
        return self._records.filter(
            f"export_date = DATE '{day}' AND source_table = '{table}' AND record_no != 0"
        )
