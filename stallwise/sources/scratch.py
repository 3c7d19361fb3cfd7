"""Scratch files, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from stallwise.sources.files import Folder, OwnFolder


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession) -> OwnFolder:
    """Return a new scratch folder that is deleted when the application exits."""
    folder = _create_folder(spark)
    atexit.register(_remove_if_reachable, folder)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a new scratch folder that is deleted when the context exits."""
    folder = _create_folder(spark)
    try:
        yield folder.path
    finally:
        folder.remove()


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage and giving Spark its actual size."""
    return write_and_read(rows, create_scratch_folder(rows.sparkSession).path)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but delete the files when the context exits."""
    with temporary_folder(rows.sparkSession) as path:
        yield write_and_read(rows, path)


def write_and_read(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to a new folder as Parquet and read it back."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_folder(spark: SparkSession) -> OwnFolder:
    return Folder(spark, shared_folder(spark)).new_subfolder("stallwise-")


def _remove_if_reachable(folder: OwnFolder) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()
