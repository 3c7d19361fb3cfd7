"""Helpers for running NumPy code in Spark tasks: model broadcasts, Arrow UDFs and group-aligned batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm.kernels.arrays import run_start_mask

Batches = Iterable[pa.RecordBatch]


class _PickleByValue:
    """Serialise an object with cloudpickle so that broadcasts, which use standard pickle, include its class code."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model to the executors once. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *args: Column | str
) -> Column:
    """Apply an Arrow UDF, marked nondeterministic so the optimiser does not re-evaluate it in a downstream filter."""
    return F.arrow_udf(func, return_type).asNondeterministic()(*args)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: str,
) -> DataFrame:
    """Call ``func`` with batches of complete, sorted groups and the group offsets within each batch.

    For millions of small groups, this is much cheaper than one call per group. The caller must bound the group size.
    Keys must be numeric and non-null.
    """

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            group_starts = np.flatnonzero(
                np.logical_or.reduce(
                    [run_start_mask(batch[key].to_numpy()) for key in keys]
                )
            )
            if len(group_starts) > 1:
                yield from func(batch.slice(0, group_starts[-1]), group_starts)
            pending_group = batch.slice(group_starts[-1])
        if pending_group is not None:
            yield from func(pending_group, np.array([0, len(pending_group)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )
