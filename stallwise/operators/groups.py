"""Per-group deduplication, aggregation and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.functions.numbers import safe_divide


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in descending ``order_by`` order, with nulls last.

    Spark applies the window group limit before and after the shuffle, so a hot key shuffles one row per task.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order_by))
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column."""
    return df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in df.columns if column not in keys)
    )


def share_within(amount_col: str, *group_cols: str) -> Column:
    """Return each row's fraction of its group total, or null if the total is 0.

    Intended for pre-aggregated data with few rows per group, such as a month's payment types.
    """
    return safe_divide(
        amount_col, F.sum(amount_col).over(Window.partitionBy(*group_cols))
    )


def top_n_by_total(df: DataFrame, key: str, amount_col: str, n: int) -> DataFrame:
    """Return the top ``n`` keys by total amount, with their ``rank``. Ties are broken by ascending key."""
    order = [F.desc_nulls_last(amount_col), F.asc(key)]
    top_df = (
        df.groupBy(key)
        .agg(F.sum(amount_col).alias(amount_col))
        .orderBy(*order)
        .limit(n)
    )
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), key, amount_col
    )
