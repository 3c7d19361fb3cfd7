"""Describe an export folder and map its files to source tables."""

import hashlib
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.ingest.records import decode
from stallwise.sources.csv_files import CsvReader
from stallwise.sources.files import FileInfo, Folder
from stallwise.sources.schemas import SOURCE_TABLES

# File name patterns: any CSV file, optionally compressed, whose name contains the words of the table name;
# or the exact table name with optional numeric suffixes.
ANY_CSV_PATTERN = r"[^/]*{words}[^/]*\.csv(\.(gz|bz2|deflate|lz4|snappy|zst))?"
NUMBERED_CSV_PATTERN = r"{table}(_[0-9]+)*\.csv"


class RejectedData(Exception):
    """Raised when an export is missing a table, has an ambiguous file or an invalid record, or fails a data test."""


@dataclass(frozen=True)
class Export:
    """A folder with any number of CSV files per table, possibly alongside unrelated files.

    ``pattern`` is a regex that must fully match the relative path of a table's file. In it, ``{table}`` expands to
    the table name and ``{words}`` to the words of that name with wildcards between them. Records end with LF;
    if ``crlf`` is set, CRLF is also accepted.

    ``record_counts`` are optional control totals from the sender: a table whose data record count differs, for
    example because of a truncated file, fails to load. So does a table with an error listed in ``known_faults``.
    """

    folder: str
    pattern: str = ANY_CSV_PATTERN
    record_counts: Mapping[str, int] = field(default_factory=dict)
    crlf: bool = False
    known_faults: Mapping[str, str] = field(default_factory=dict)

    def listing(self, spark: SparkSession) -> "Listing":
        """List the folder's current files. Raises :class:`RejectedData` if a file matches multiple tables."""
        return Listing(
            self,
            {
                file: self.table_of(file.name)
                for file in Folder(spark, self.folder).files()
            },
        )

    def fingerprint(self, spark: SparkSession) -> str:
        """Return a digest of the tables' files that changes when one is added, removed or rewritten."""
        input_files = [
            file
            for file in Folder(spark, self.folder).files()
            if self._tables_of(file.name)
        ]
        return hashlib.sha256(repr([self.folder, input_files]).encode()).hexdigest()

    def table_of(self, path: str) -> str | None:
        """Return the table that the file at this relative path belongs to, if any."""
        tables = self._tables_of(path)
        if len(tables) > 1:
            raise RejectedData(f"{path} could belong to {' or '.join(tables)}")
        return tables[0] if tables else None

    def _tables_of(self, path: str) -> list[str]:
        def build_pattern(table: str) -> str:
            return self.pattern.replace("{table}", table).replace(
                "{words}", table.replace("_", "[^/]*")
            )

        # Spark skips hidden files, so matching one could make a missing table look like an empty one.
        is_hidden = path.rpartition("/")[2].startswith((".", "_"))
        return (
            []
            if is_hidden
            else [
                table
                for table in SOURCE_TABLES
                if re.fullmatch(build_pattern(table), path)
            ]
        )


@dataclass(frozen=True)
class Listing:
    """A snapshot mapping each export file to its table or None. A load validates and reads the same listing."""

    export: Export
    tables: Mapping[FileInfo, str | None]

    def has(self, table: str) -> bool:
        """Check whether the table has at least one file."""
        return table in self.tables.values()

    def decoded(
        self, reader: CsvReader, table: str, multiline: bool = True
    ) -> DataFrame:
        """Return every data record of a table, with its ``file``, typed columns and a failure ``reason`` if invalid."""
        paths = [
            f"{self.export.folder}/{file.name}"
            for file, file_table in self.tables.items()
            if file_table == table
        ]
        records = reader.records(paths, multiline)
        if self.export.crlf:
            records = records.withColumn(
                "record_text", F.regexp_replace("record_text", r"\r\z", "")
            )
        return decode(records, table)
