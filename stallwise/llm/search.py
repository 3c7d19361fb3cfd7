"""Exact top-k search over integer vectors.

Queries and candidates are partitioned into blocks of bounded size, and each pair of blocks is searched by one task.
Neither side is broadcast, so both can be arbitrarily large. Each block pair yields at most ``k`` rows per query.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.llm.kernels.segment_bounds import METRICS, Vectors, find_top_k_matches

# Blocks are shrunk to use all cores, but not below this many components, or pruning would become ineffective.
_MIN_BLOCK_VALUES = 2**16


def quantise(vector: Column | str, scale: float) -> Column:
    """Quantise each component to ``floor(scale * x)`` as a long. Non-finite components become null."""
    components = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    return F.transform(
        components, lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * float(scale)))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    metric: str = "inner_product",
    exclude_self: bool = True,
    block_values: int = 2**21,
) -> DataFrame:
    """Return up to ``k`` highest-scoring matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``, an integer array; other columns are ignored. The score is the inner
    product, or the negated squared distance for 'euclidean', clamped to the range of a long. Ties go to the smaller
    id, and ``exclude_self`` prevents a query from matching its own id. Rows with a null id, vector or component are
    dropped. Shorter vectors are zero-padded. Duplicate candidates are all ranked, while queries are deduplicated by
    id, keeping the greatest vector. Each block holds about ``block_values`` components.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    candidates = _filter_valid_vectors(candidates)
    query_blocks = ceil(_count_values(queries) / block_values)
    num_candidate_values = _count_values(candidates)
    cores_per_query_block = ceil(
        queries.sparkSession.sparkContext.defaultParallelism / query_blocks
    )
    candidate_blocks = max(
        ceil(num_candidate_values / block_values),
        min(cores_per_query_block, num_candidate_values // _MIN_BLOCK_VALUES),
    )

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        matches = [np.empty((3, 0), np.int64)]
        if len(query_table) and len(candidate_table):
            dimension = max(
                1,
                *(
                    pc.max(pc.list_value_length(table["vector"])).as_py()
                    for table in (query_table, candidate_table)
                ),
            )
            block_pair = _to_vectors(query_table, dimension), _to_vectors(
                candidate_table.sort_by("id"), dimension
            )
            matches += find_top_k_matches(*block_pair, k, metric, exclude_self)
        return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])

    grid = _group_by_grid_cell(
        queries, "line", query_blocks, "column", candidate_blocks
    ).cogroup(
        _group_by_grid_cell(
            candidates, "column", candidate_blocks, "line", query_blocks
        )
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    matches = grid.applyInArrow(
        search_block_pair, "query_id long, vec_id long, score long"
    )
    return matches.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("vector").cast("array<long>").alias("vector"),
    )
    return df.filter(F.isnotnull("id") & ~F.exists("vector", F.isnull))


def _count_values(df: DataFrame) -> int:
    return df.agg(F.sum(F.size("vector") + 1)).first()[0] or 1


def _group_by_grid_cell(
    df: DataFrame,
    partition_axis: str,
    num_blocks: int,
    replica_axis: str,
    num_replicas: int,
):
    """Hash-partition rows along one axis, replicate them along the other, and group them by grid cell."""
    partitioned = df.withColumn(partition_axis, F.pmod(F.hash("id"), F.lit(num_blocks)))
    replicated = partitioned.withColumn(
        replica_axis, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    return replicated.groupBy("line", "column")


def _to_vectors(table: pa.Table, dimension: int) -> Vectors:
    values = np.zeros((len(table), dimension), np.int64)
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    values[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(table["vector"])
    return Vectors.of(table["id"].to_numpy(), values)
