"""HyperLogLog sketches: mergeable, bounded-size summaries for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%. Small sets are counted exactly.
REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a sketch.

    Values are hashed first, because Spark's sketch supports only a few types and skips empty strings.
    """
    return F.expr(
        f"hll_sketch_agg(nvl2(`{column}`, xxhash64(`{column}`), NULL), {REGISTER_BITS})"
    )


def merged_estimate(sketch: str) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
