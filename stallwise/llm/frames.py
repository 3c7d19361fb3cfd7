"""Shared DataFrame helpers for materialising intermediate tables, handling join skew and joining results back."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.operators.frames import estimated_bytes
from stallwise.operators.joins import is_broadcastable
from stallwise.session import SKEW_SETTINGS, default_settings
from stallwise.sources.scratch import (
    create_scratch_folder,
    temporary_folder,
    write_and_read,
)

ROWS_PER_LANE = 256
SALTS_PER_PARTITION = 8
_MAX_ID = 2**63 - 1
_LEAST_TASK_BYTES, _ROW_GROUP_BYTES = 2**20, 2**27
# Shuffle files can be cleaned up once a table is written, because they are never read again.
_WRITE_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

Store = Callable[[DataFrame], DataFrame]


def materialise_at(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new folder and return a DataFrame that reads them back."""
    with default_settings(rows.sparkSession, _WRITE_SETTINGS):
        return write_and_read(rows, path, compression="zstd")


def keep(rows: DataFrame) -> DataFrame:
    """Materialise the rows in the shared checkpoint folder, where they remain until the application exits."""
    return materialise_at(rows, create_scratch_folder(rows.sparkSession).path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`keep` whose tables are deleted when the context exits."""
    with temporary_folder(spark) as folder:
        table_ids = count()
        yield lambda rows: materialise_at(rows, f"{folder}/{next(table_ids)}")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a materialised table into more files if it has too few row groups to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(num_cores, size_bytes // _LEAST_TASK_BYTES)
    if (
        size_bytes < num_cores * _ROW_GROUP_BYTES // 2
        and 2 * len(df.inputFiles()) <= num_partitions
    ):
        return keep(df.repartition(num_partitions))
    return df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, salting hot keys with a hash of the column ``by``.

    ``sizes`` optionally provides the precomputed ``count`` of each join key in ``rows``. Only the most frequent keys
    are broadcast, up to ``SALTS_PER_PARTITION`` per shuffle partition. Any other key then accounts for less than
    ``1 / SALTS_PER_PARTITION`` of an average partition and is joined without salting.
    """
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    sizes = rows.groupBy(key).count() if sizes is None else sizes
    hot_keys_df = (
        sizes.filter(F.col("count") > ROWS_PER_LANE)
        .orderBy(F.desc("count"), key)
        .limit(max_salts)
    )
    salts_per_hot_key = F.least(
        F.ceil(F.col("count") / ROWS_PER_LANE), F.lit(max_salts)
    )
    salts_df = F.broadcast(hot_keys_df.select(key, salts_per_hot_key.alias("_lanes")))
    num_salts = F.coalesce("_lanes", F.lit(1))
    salted_df = rows.join(salts_df, key, "left").withColumn(
        "_lane", F.pmod(F.xxhash64(by), num_salts)
    )
    replicated_df = lookup_df.join(salts_df, key, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_lanes")
        .join(replicated_df.drop("_lanes"), [key, "_lane"], how)
        .drop("_lane")
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, by: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialised table: broadcast it if small to avoid a shuffle, else use :func:`salted_join`."""
    if is_broadcastable(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, key, by, how)


def document_key(id_column: str, text_column: str) -> list[Column]:
    """Return the composite key (``id``, ``variant``), which distinguishes documents even with duplicate or null IDs.

    Rows with the same ID and text are treated as one document. A null ID maps to the maximum ID.
    """
    doc_id = F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_ID))
    return [
        doc_id.alias("id"),
        F.hash(F.coalesce(text_column, F.lit(""))).alias("variant"),
    ]


def attach(
    docs: DataFrame,
    key: list[Column],
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results_df`` on :func:`document_key` and add columns built from each result (null if unmatched)."""
    # Compute the key before the join so that the text is shuffled only if it is used downstream.
    key_col = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_found")
    keyed_df = docs.withColumn(key_col, F.struct(*key))
    lookup_df = results_df.select(
        F.struct("id", "variant").alias(key_col), F.struct("*").alias(result_col)
    )
    return (
        keyed_df.join(lookup_df, key_col, "left")
        .withColumns(dict(build_columns(F.col(result_col))))
        .drop(key_col, result_col)
    )


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as top-level columns."""
    name = unique_column_name(rows)
    rows = rows.withColumn(name, struct)
    return rows.withColumns(
        {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def unique_column_name(rows: DataFrame, prefix: str = "_result") -> str:
    """Return a column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )
