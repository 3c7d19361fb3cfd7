"""Helpers to create and union DataFrames and estimate their size."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from joins and unions."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as job statuses, without starting Python workers."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(row_type)), row_type
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``. It is based on file sizes, so no Spark job runs."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
