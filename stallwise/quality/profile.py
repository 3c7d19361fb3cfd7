"""Column profiling for newly loaded tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.sketches import distinct_sketch


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column in a single scan."""
    profiles = [
        F.struct(
            F.expr(f"'{column}' AS column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count(*) - count(`{column}`) AS null_count"),
            F.hll_sketch_estimate(distinct_sketch(column)).alias("approx_distinct"),
        )
        for column in df.columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
