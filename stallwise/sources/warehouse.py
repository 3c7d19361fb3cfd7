"""A directory of Parquet tables with atomic commits.

``mode("overwrite")`` deletes a table before its replacement exists, so a failed job would leave
nothing to read. Here Spark always stages data in a new folder (a *draft*), which is committed
when a small manifest file in ``_published`` references it. Published files are never modified or deleted.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from copy import deepcopy
from dataclasses import dataclass, replace
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallwise.functions.dates import month_start
from stallwise.operators.frames import empty_frame
from stallwise.sources.files import Folder, OwnFolder
from stallwise.sources.scratch import create_scratch_folder

_PART, _GATHERED = "part", "gathered-"


def month_partition_value(time_column: str) -> Column:
    """Return a row's monthly partition value: the first day of the month, or 'undated'."""
    return F.coalesce(
        month_start(F.to_date(time_column)).cast("string"), F.lit("undated")
    )


def collect_month_partitions(df: DataFrame, time_column: str) -> list[str]:
    """Collect the sorted, distinct monthly partition values. With one per month, the result stays small."""
    return sorted(
        month
        for (month,) in df.select(month_partition_value(time_column))
        .distinct()
        .collect()
    )


@dataclass(frozen=True)
class Draft:
    """A staged, uncommitted write. It overwrites the months or folders in ``replaced``, by default the whole table."""

    table: str
    schema: StructType
    folders: list[str]
    home: OwnFolder
    by_month: str | None = None
    replaced: Collection[str] | None = None

    @property
    def months(self) -> list[str]:
        """The partition values present in a draft that is partitioned by month."""
        return [_parse_partition_value(folder) for folder in self.folders]

    @property
    def appends(self) -> bool:
        """Whether the draft is in append mode; see :meth:`appending`."""
        return self.replaced == ()

    def replacing(self, months: Collection[str]) -> "Draft":
        """Return a draft that overwrites only these months, emptying any for which it has no rows."""
        return replace(self, replaced=months)

    def appending(self) -> "Draft":
        """Return a draft that appends to the table."""
        return self.replacing(())


class Warehouse:
    """Named tables under one root folder, supporting concurrent readers and a single writer application.

    Without a root, tables are stored in a scratch folder until the application exits.
    """

    _lock = RLock()

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or create_scratch_folder(spark).path)
        self._last_seen = {"version": 0, "tables": {}, "notes": {}}

    @property
    def notes(self) -> dict:
        """Progress metadata committed by jobs."""
        return deepcopy(self._state()["notes"])

    @property
    def tables(self) -> list[str]:
        """The names of the published tables."""
        return list(self._state()["tables"])

    def version(self, table: str) -> int:
        """Return the table's version, which increases with every commit to it."""
        return self._entry(table)["version"]

    def schema(self, table: str) -> StructType:
        """Return the table's schema."""
        return StructType.fromJson(self._entry(table)["schema"])

    def is_monthly(self, table: str) -> bool:
        """Return whether the table is partitioned by month."""
        return self._entry(table)["by_month"] is not None

    def folders(self, table: str) -> list[str]:
        """Return the table's current data folders, for use by external Parquet readers."""
        return [self.root / folder for folder in self._entry(table)["folders"]]

    def glob(self, table: str) -> str | None:
        """Return an absolute glob pattern matching all :meth:`folders`, or None if the table has none."""
        folders = self._entry(table)["folders"]
        return f"{self.root.uri}/{{{','.join(folders)}}}" if folders else None

    def unused_folders(self) -> list[str]:
        """List the folders of old versions and unpublished drafts. Delete them only while no job is running."""
        used = {
            folder
            for entry in self._state()["tables"].values()
            for folder in entry["folders"]
        }
        unused = []
        for output_dir in self.root.names("[^_]*/*"):
            partitions = self.root.names(f"{output_dir}/{_PART}=*")
            if used.isdisjoint([output_dir, *partitions]):
                unused.append(output_dir)
            else:
                unused.extend(
                    partition for partition in partitions if partition not in used
                )
        return [self.root / folder for folder in unused]

    def read(self, table: str, months: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally pruned to ``months``. Later writes do not change the result."""
        entry = self._entry(table)
        if months is not None and not entry["by_month"]:
            raise ValueError(f"{table} is not stored by month")
        folders = [
            folder
            for folder in entry["folders"]
            if months is None or _parse_partition_value(folder) in months
        ]
        return self._scan(self.schema(table), folders)

    def preview(self, draft: Draft) -> DataFrame:
        """Read the rows staged in a draft."""
        return self._scan(draft.schema, draft.folders)

    def replace(
        self, table: str, df: DataFrame, by_month: str | None = None
    ) -> DataFrame:
        """Atomically overwrite the table with ``df`` and return the stored rows."""
        draft = self.draft(table, df, by_month)
        self.publish(draft)
        return self.preview(draft)

    def compact(self, table: str, min_writes: int = 2) -> None:
        """Compact the files added since the last compaction, if they span at least ``min_writes`` writes."""
        entry = self._entry(table)
        prefix = f"{table}/{_GATHERED}"
        uncompacted = [
            folder for folder in entry["folders"] if not folder.startswith(prefix)
        ]
        if (
            len({folder.partition(f"/{_PART}=")[0] for folder in uncompacted})
            >= min_writes
        ):
            df = self._scan(self.schema(table), uncompacted)
            by_month = entry["by_month"]
            rebalanced_df = df if by_month else df.hint("rebalance")
            draft = self._write(
                table, rebalanced_df, by_month, self.root.new_subfolder(prefix)
            )
            self.publish(replace(draft, replaced=uncompacted))

    def draft(
        self,
        table: str,
        df: DataFrame,
        by_month: str | None = None,
        retained_df: DataFrame | None = None,
    ) -> Draft:
        """Stage a write to a table, partitioned by the month of the ``by_month`` column if given.

        ``retained_df`` holds additional rows read directly from monthly partitions, so writing them needs no shuffle.
        """
        return self._write(
            table, df, by_month, self.root.new_subfolder(f"{table}/"), retained_df
        )

    def draft_empty(self, table: str, schema: str) -> Draft:
        """Stage an empty table without writing any data files."""
        return Draft(
            table, StructType.fromDDL(schema), [], self.root.new_subfolder(f"{table}/")
        )

    def draft_split(
        self,
        df: DataFrame,
        destination: Column,
        table_columns: Mapping[str, Sequence[str]],
    ) -> list[Draft]:
        """Stage each row for its ``destination`` table in one pass. ``table_columns`` maps tables to their columns."""
        output_dir = self.root.new_subfolder("shared/")
        table_folders = {
            _parse_partition_value(folder): [folder]
            for folder in self._write_parts(
                df.withColumn(_PART, destination), output_dir
            )
        }
        return [
            Draft(
                table,
                StructType([df.schema[column] for column in columns]),
                table_folders.get(table, []),
                output_dir,
            )
            for table, columns in table_columns.items()
        ]

    def publish(
        self, *drafts: Draft, notes: Mapping[str, object] | None = None
    ) -> None:
        """Atomically commit the drafts and the progress metadata in ``notes``."""
        with self._lock:
            manifest = self._state()
            tables = dict(manifest["tables"])
            version = manifest["version"] + 1
            for draft in drafts:
                tables[draft.table] = {
                    "version": version,
                    "schema": draft.schema.jsonValue(),
                    "by_month": draft.by_month,
                    "folders": _retained_folders(tables.get(draft.table), draft)
                    + draft.folders,
                }
            manifest_json = json.dumps(
                {
                    "version": version,
                    "tables": tables,
                    "notes": {**manifest["notes"], **(notes or {})},
                }
            )
            self.root.create_text(_manifest_path(version), manifest_json)
            self._last_seen = json.loads(manifest_json)

    def _state(self) -> dict:
        # Versions are consecutive, so manifests only need listing when another writer has committed a new one.
        with self._lock:
            if self.root.exists(_manifest_path(self._last_seen["version"] + 1)):
                self._last_seen = json.loads(
                    self.root.read_text(self.root.last_name("_published/*.json"))
                )
            return self._last_seen

    def _entry(self, table: str) -> dict:
        tables = self._state()["tables"]
        if table not in tables:
            raise LookupError(f"{self.root.path} has no table {table}")
        return tables[table]

    def _write(
        self,
        table: str,
        df: DataFrame,
        by_month: str | None,
        output_dir: OwnFolder,
        retained_df: DataFrame | None = None,
    ) -> Draft:
        if by_month is None:
            df.write.parquet(output_dir.path)
            return Draft(table, df.schema, [output_dir.name], output_dir)
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        partitioned_df = df.withColumn(_PART, month_partition_value(by_month)).hint(
            "rebalance", _PART
        )
        if retained_df is not None:
            partitioned_df = partitioned_df.unionByName(
                retained_df.withColumn(_PART, month_partition_value(by_month))
            )
        return Draft(
            table,
            df.schema,
            self._write_parts(partitioned_df, output_dir),
            output_dir,
            by_month,
        )

    def _write_parts(self, df: DataFrame, output_dir: OwnFolder) -> list[str]:
        df.write.partitionBy(_PART).parquet(output_dir.path)
        return self.root.names(f"{output_dir.name}/{_PART}=*")

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(self.root / folder for folder in folders))


def _manifest_path(version: int) -> str:
    return f"_published/{version:012d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _retained_folders(entry: dict | None, draft: Draft) -> list[str]:
    if entry is None or draft.replaced is None:
        return []
    if entry["by_month"] != draft.by_month:
        raise ValueError(
            f"a partial write to {draft.table} must be partitioned like the table"
        )
    replaced = set(draft.replaced)
    return [
        folder
        for folder in entry["folders"]
        if replaced.isdisjoint([folder, _parse_partition_value(folder)])
    ]
