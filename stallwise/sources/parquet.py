"""Read input tables from a data directory, where each is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from stallwise.sources.schemas import schema_ddl


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its explicit schema."""
    return spark.read.schema(schema_ddl(table)).parquet(f"{data_dir}/{table}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files.

    Each micro-batch processes all new files unless limited by ``files_per_batch`` or ``bytes_per_batch``.
    """
    rate_limits = {
        "maxFilesPerTrigger": files_per_batch,
        "maxBytesPerTrigger": bytes_per_batch,
    }
    reader = spark.readStream.schema(schema_ddl(table)).options(
        **{name: limit for name, limit in rate_limits.items() if limit}
    )
    # The file source accepts a directory or a glob but not a single file; the braces turn the path into a glob.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
