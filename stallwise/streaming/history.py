"""Key tracking across micro-batches, for exact deduplication and distinct counts without a watermark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.operators.joins import is_broadcastable, join_null_safe
from stallwise.sources.warehouse import Draft, Warehouse


def stage_history_append(
    warehouse: Warehouse, table: str, df: DataFrame, keys: Sequence[str], by_month: str
) -> tuple[Draft, DataFrame, DataFrame]:
    """Stage a batch as an append to a history table. ``df`` must be unique on ``keys``.

    Returns the draft, the staged rows, and their keys that already appeared in an earlier batch.
    A key must always map to the same month, because only the batch's monthly partitions are scanned.
    """
    draft = warehouse.draft(table, df, by_month).appending()
    staged_df = warehouse.preview(draft)
    batch_keys = staged_df.select(*keys)
    if table not in warehouse.tables:
        return draft, staged_df, batch_keys.limit(0)
    existing_keys = warehouse.read(table, draft.months).select(*keys)
    duplicate_keys = join_null_safe(
        existing_keys,
        F.broadcast(batch_keys) if is_broadcastable(batch_keys) else batch_keys,
        keys,
        "left_semi",
    )
    return draft, staged_df, duplicate_keys.distinct()
