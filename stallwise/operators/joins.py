"""Skew-aware, broadcast and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.operators.frames import estimated_bytes
from stallwise.operators.salting import SaltedJoin

MAX_BROADCAST_ROWS = 500_000


def join_skewed(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join file-backed ``rows`` to any DataFrame with few rows per key, salting the hot keys in ``rows``."""
    return SaltedJoin(rows, lookup_df, key, split_right=False).join(how)


def join_broadcast_if_small(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast ``lookup_df`` if it is small enough, otherwise fall back to :func:`join_skewed`.

    Broadcasting avoids shuffling ``rows``. ``lookup_df`` should be cheap to count.
    """
    return (
        rows.join(F.broadcast(lookup_df), key, how)
        if is_broadcastable(lookup_df)
        else join_skewed(rows, lookup_df, key, how)
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the row count is within the broadcast limit. Runs a count and assumes narrow rows."""
    return rows.count() <= MAX_BROADCAST_ROWS


def prefilter_by_batch_keys(
    batch: DataFrame, key: str, *tables: DataFrame
) -> tuple[DataFrame, ...]:
    """Semi-join large tables to the keys of a small batch, to reduce the shuffle in later joins to it.

    The tables are returned unfiltered if the batch is not much smaller than they are, or is too large to broadcast.
    """
    is_much_smaller = 10 * estimated_bytes(batch) < sum(map(estimated_bytes, tables))
    if is_much_smaller and is_broadcastable(batch):
        return tuple(
            table.join(F.broadcast(batch.select(key)), key, "left_semi")
            for table in tables
        )
    return tables


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping one copy of each join key column."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.expr(f"`{key}` <=> `{right_key}`") for key, right_key in right_keys.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined_df.drop(*right_keys.values())


def differences(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two versions of a keyed table.

    Returns one row per key that differs: the keys, ``change_type`` ('added', 'removed' or 'changed'), and the
    non-key columns of each version as the structs ``old`` and ``new``. Comparisons are null-safe.
    """
    values = F.struct(*(column for column in old_df.columns if column not in keys))
    joined_df = join_null_safe(
        old_df.select(*keys, values.alias("old")),
        new_df.select(*keys, values.alias("new")),
        keys,
        "full",
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return joined_df.filter("NOT old <=> new").select(
        *keys, change_type.alias("change_type"), "old", "new"
    )
