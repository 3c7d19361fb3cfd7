"""Salted joins that distribute the rows of a hot key across many tasks.

Adaptive query execution detects skewed partitions by compressed size, so it misses duplicate rows, which
compress to almost nothing. This module samples to find keys with thousands of rows on either side, then
counts those keys exactly on both. A key is hot if the product of its left and right row counts exceeds
the capacity of one salt bucket. Salting only affects row distribution; the result equals the plain join.

A salted side must be read directly from files, with no upstream shuffle. That makes it cheap to count
and keeps its salt values deterministic when a lost task is retried.
"""

from math import ceil, sqrt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.operators.frames import literal_frame, stack

ROWS_PER_LANE = 100_000
SAMPLE_FRACTION, MIN_SAMPLED_ROWS = 0.001, 4
# Caps the keys collected and broadcast. If more would be hot, bucket capacity grows until at most this many are.
MAX_LISTED_KEYS = 100_000


class SaltedJoin:
    """A salted join that exposes its inputs as ``left`` and ``right`` and its join keys as ``keys``.

    A hot key split m ways on the left and n ways on the right gets an m-by-n grid of salt buckets. Each left row
    is replicated across one grid row and each right row across one grid column, so every pair matches exactly
    once. Without hot keys, the plan is unchanged. ``split_right`` is only supported for inner and left joins.
    """

    def __init__(
        self, left: DataFrame, right: DataFrame, key: str, split_right: bool = True
    ):
        self._key, self._lane = key, f"_{key}_lane"
        self._grids = _detect_hot_keys(
            key, [left, right.filter(F.isnotnull(key))] if split_right else [left]
        )
        self.left = left
        self.right = right
        self.keys = [key]
        if self._grids:
            grid_rows = F.col("_lines")
            grid_cols = F.col("_columns")
            right_salt = (
                F.pmod(_row_salt(right), grid_cols) if split_right else F.lit(0)
            )
            self.left = self._copies(
                left, F.pmod(_row_salt(left), grid_rows) * grid_cols, grid_cols
            )
            self.right = self._copies(right, right_salt, grid_rows, step=grid_cols)
            self.keys = [key, self._lane]

    def join(self, how: str = "inner", lookup: DataFrame | None = None) -> DataFrame:
        """Join both sides, then left-join the optional ``lookup`` (one row per key) in the same tasks."""
        joined_df = (
            self._left_join()
            if how == "left" and self._grids
            else self.left.join(self.right, self.keys, how)
        )
        if lookup is not None:
            if self._grids:
                lookup = self._copies(lookup, F.lit(0), F.expr("_lines * _columns"))
            joined_df = joined_df.join(lookup, self.keys, "left")
        return joined_df.drop(self._lane)

    def _left_join(self) -> DataFrame:
        # A key salted on the right always has a match there, so drop left replicas that land in an empty bucket.
        joined_df = self.left.join(
            self.right.withColumn("_matched", F.lit(True)), self.keys, "left"
        )
        return (
            self._with_grid(joined_df)
            .filter("_matched OR _columns = 1")
            .drop("_matched", "_lines", "_columns")
        )

    def _with_grid(self, rows: DataFrame) -> DataFrame:
        grids_df = F.broadcast(
            literal_frame(
                rows.sparkSession,
                self._grids,
                "_value string, _lines int, _columns int",
            )
        )
        joined_df = rows.join(
            grids_df, _null_safe_key_string(self._key) == F.col("_value"), "left"
        ).drop("_value")
        return joined_df.fillna({"_lines": 1, "_columns": 1})

    def _copies(
        self,
        rows: DataFrame,
        first_salt: Column,
        num_copies: Column,
        step: Column | int = 1,
    ) -> DataFrame:
        """Replicate each row into ``num_copies`` salt buckets."""
        start = F.col(self._lane)
        salts = F.explode(
            F.sequence(start, start + (num_copies - 1) * step, F.lit(step))
        )
        salted_df = self._with_grid(rows).withColumn(self._lane, first_salt)
        return salted_df.withColumn(self._lane, salts).drop("_lines", "_columns")


def _detect_hot_keys(key: str, sides: list[DataFrame]) -> list[tuple[str, int, int]]:
    """Return each hot key with its left and right salt factors."""
    spark = sides[0].sparkSession
    keys_df = stack(
        df.select(F.lit(side).alias("side"), key) for side, df in enumerate(sides)
    )
    value = _null_safe_key_string(key).alias("value")
    sampled_df = (
        keys_df.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(value)
        .count()
        .filter(F.col("count") >= MIN_SAMPLED_ROWS)
    )
    candidates = sampled_df.orderBy("value").limit(MAX_LISTED_KEYS + 1).collect()
    if not candidates:
        return []
    keys_df = keys_df.select("side", value)
    if len(candidates) <= MAX_LISTED_KEYS:
        keys_df = keys_df.join(
            F.broadcast(literal_frame(spark, candidates, "value string")),
            "value",
            "left_semi",
        )
    counts = (
        F.expr(f"double(greatest(count_if(side = {side}), 1)) AS {name}")
        for side, name in enumerate("mn")
    )
    hot_keys_df = (
        keys_df.groupBy("value").agg(*counts).filter(f"m * n > {ROWS_PER_LANE}")
    )
    hot_keys = (
        hot_keys_df.orderBy(F.expr("m * n").desc()).limit(MAX_LISTED_KEYS + 1).collect()
    )
    bucket_size = (
        hot_keys[-1].m * hot_keys[-1].n
        if len(hot_keys) > MAX_LISTED_KEYS
        else ROWS_PER_LANE
    )
    # Salt buckets hash to arbitrary partitions, so it takes many buckets per partition to balance the load.
    max_buckets = 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return [
        (value, *_choose_salt_grid(m, n, min(ceil(m * n / bucket_size), max_buckets)))
        for value, m, n in hot_keys
    ]


def _choose_salt_grid(
    left_count: float, right_count: float, num_buckets: int
) -> tuple[int, int]:
    """Return the grid dimensions (rows, columns) that provide ``num_buckets`` buckets with the least replication."""
    grid_cols = min(
        max(round(sqrt(num_buckets * right_count / left_count)), 1), num_buckets
    )
    return ceil(num_buckets / grid_cols), grid_cols


def _row_salt(rows: DataFrame) -> Column:
    """Return a hash that distinguishes duplicate rows. File position is preferred, as it allows predicate pushdown."""
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return F.hash(F.monotonically_increasing_id())
    return F.hash(metadata["file_name"], metadata["row_index"])


def _null_safe_key_string(key: str) -> Column:
    """Encode a join key as a non-null string, keeping null distinct from the empty string."""
    return F.coalesce(F.concat(F.col(key).cast("string"), F.lit(".")), F.lit(""))
