"""Read and write raw CSV records in parallel, even when quoted fields contain line breaks.

Spark's ``multiLine`` mode reads each file in a single task. This module reads files as text, which is splittable.
Each task merges its own lines into records, and only the few records that cross a split boundary are shuffled.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import batched, chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwise.functions.csv import line_flags
from stallwise.operators.frames import literal_frame
from stallwise.sources import csv_spans

# ``monotonically_increasing_id`` is the partition ID times this value, plus the row index within the partition.
_IDS_PER_TASK = 2**33
_FLAG_COLUMNS = ("is_mark", "opens", "closes")

cloudpickle.register_pickle_by_value(csv_spans)


class CsvReader:
    """Reads the data records of CSV files whose first line is a header.

    A line's position in its file is only known if each task reads exactly one split. Spark packs
    small splits into one partition unless a session-level setting prevents it, so the reader uses
    a separate session to avoid changing the caller's configuration.
    """

    def __init__(self, spark: SparkSession):
        self._session = spark.newSession()
        conf = self._session.conf
        for key, value in spark.conf.getAll.items() - conf.getAll.items():
            # Application-level settings cannot be changed at runtime, and already apply to the new session.
            with suppress(AnalysisException):
                conf.set(key, value)
        conf.set(
            "spark.sql.files.openCostInBytes",
            conf.get("spark.sql.files.maxPartitionBytes"),
        )
        conf.unset("spark.sql.files.maxPartitionNum")

    def records(self, files: Sequence[str], multiline: bool = True) -> DataFrame:
        """Return the ``record_text`` and source ``file`` of every record. Headers are skipped without being parsed.

        If ``multiline`` is false, each line is treated as a record, which needs a single scan and no Python UDFs.
        """
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files]
        lines = self._session.read.text(
            escaped_paths, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "value AS record_text",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split_start",
            f"monotonically_increasing_id() % {_IDS_PER_TASK} AS line_id",
        )
        lines = lines.where("split_start > 0 OR line_id > 0")
        return (
            _assemble_multiline_records(lines)
            if multiline
            else lines.select("record_text", "file")
        )


def write_records(
    records: DataFrame, path: str, header: str, records_per_file: int
) -> None:
    """Write each ``record_text`` verbatim, without a shuffle, to new files that start with ``header``."""
    is_first_in_file = (
        F.monotonically_increasing_id() % _IDS_PER_TASK % records_per_file == 0
    )
    lines = records.select(
        F.concat(F.when(is_first_in_file, f"{header}\n").otherwise(""), "record_text")
    )
    lines.write.option("maxRecordsPerFile", records_per_file).text(path, lineSep="\n")


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records, including records that cross split boundaries.

    Each split has only a few segments and boundary spans, so the lists held on the driver are about
    as long as Spark's own list of splits.
    """
    lines = lines.withColumns(line_flags("record_text"))
    boundary_spans = list(
        csv_spans.find_boundary_spans(
            csv_spans.Segment(*row) for row in _summarise_segments(lines).collect()
        )
    )
    if not boundary_spans:
        return _merge_lines_within_splits(lines)
    spans = F.broadcast(
        literal_frame(
            lines.sparkSession, boundary_spans, csv_spans.BOUNDARY_SPAN_SCHEMA
        )
    )
    in_span = F.expr(
        "line_id BETWEEN coalesce(first, line_id) AND coalesce(last, line_id)"
    )
    same_split = (lines.file == spans.file) & (lines.split_start == spans.split_start)
    tagged_lines = lines.join(spans, same_split & in_span, "left").select(
        lines["*"], "span"
    )
    sorted_texts = F.sort_array(
        F.collect_list(F.struct("split_start", "line_id", "record_text"))
    )["record_text"]
    boundary_records = (
        tagged_lines.where("span IS NOT NULL")
        .groupBy("file", "span")
        .agg(F.array_join(sorted_texts, "\n").alias("text"))
    )
    # Keep a boundary span's lines with null text, so that its first line still terminates any record left open before it.
    is_local = F.isnull("span")
    masked_columns = {"record_text": F.when(is_local, F.col("record_text"))} | {
        flag: F.col(flag) & is_local for flag in _FLAG_COLUMNS[1:]
    }
    return (
        _merge_lines_within_splits(tagged_lines.withColumns(masked_columns))
        .dropna()
        .union(boundary_records.select("text", "file"))
    )


def _summarise_segments(lines: DataFrame) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(csv_spans.SEGMENT_SCHEMA))

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segments = csv_spans.find_segments(
            line for batch in batches for line in batch.to_pylist()
        )
        yield pa.RecordBatch.from_pylist(list(map(vars, segments)), schema)

    return (
        lines.where("is_mark OR line_id = 0")
        .drop("record_text")
        .mapInArrow(summarise_partition, csv_spans.SEGMENT_SCHEMA)
    )


def _merge_lines_within_splits(lines: DataFrame) -> DataFrame:
    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            batch_columns = (
                batch.drop_columns("file").to_pydict().values()
                for batch in chain([first_batch], batches)
            )
            for texts in batched(
                csv_spans.merge_record_lines(
                    line for columns in batch_columns for line in zip(*columns)
                ),
                len(first_batch),
            ):
                yield pa.record_batch(
                    [
                        pa.array(texts, pa.string()),
                        pa.repeat(first_batch["file"][0], len(texts)),
                    ],
                    output_columns,
                )

    output_columns = ["record_text", "file"]
    return lines.select(*output_columns, *_FLAG_COLUMNS).mapInArrow(
        merge_lines, "record_text string, file string"
    )
