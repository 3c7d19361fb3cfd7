"""Upsert into a stored table by rewriting only the affected monthly partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.operators.joins import is_broadcastable, join_null_safe
from stallwise.sources.scratch import temporary_table
from stallwise.sources.warehouse import Draft, Warehouse, collect_month_partitions


def draft_upsert(
    warehouse: Warehouse,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    by_month: str,
    combine: Callable[[DataFrame], DataFrame],
) -> Draft:
    """Draft an upsert of ``changes`` into a table partitioned by month, creating the table if it does not exist.

    ``combine`` reduces the rows of each key, for example to the latest row or to their sum, and receives both stored
    rows and changes. A row may move between partitions. If the changed keys are small enough to broadcast, the
    unchanged rows in the affected partitions are copied without a shuffle.
    """
    if table not in warehouse.tables:
        return warehouse.draft(table, combine(changes), by_month)
    with temporary_table(combine(changes)) as reduced:
        can_broadcast = is_broadcastable(reduced)
        changed_keys = (
            F.broadcast(reduced.select(*keys))
            if can_broadcast
            else reduced.select(*keys)
        )
        affected = reduced.select(by_month)
        if by_month not in keys:
            affected = affected.union(
                join_null_safe(
                    warehouse.read(table), changed_keys, keys, "left_semi"
                ).select(by_month)
            )
        months = collect_month_partitions(affected, by_month)
        existing, unchanged = warehouse.read(table, months), None
        if can_broadcast:
            existing, unchanged = (
                join_null_safe(existing, changed_keys, keys, how)
                for how in ("left_semi", "left_anti")
            )
        return warehouse.draft(
            table, combine(existing.unionByName(reduced)), by_month, unchanged
        ).replacing(months)
