"""SCD Type 2 history of each merchant's location and category, which merchant dimension rebuilds overwrite."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.models.marts import MERCHANT_PROFILE_COLUMNS
from stallwise.operators.frames import empty_frame
from stallwise.operators.joins import join_null_safe
from stallwise.sources.warehouse import Warehouse

CURRENT_TABLE = "merchant_versions_current"
ENDED_TABLE = "merchant_versions_ended"
WATERMARK_KEY = "merchant_history_until"
_SCHEMA = (
    "merchant_id string, valid_from date, valid_to date, merchant_city string, merchant_state string,"
    " primary_category string"
)


def is_merged(warehouse: Warehouse, day: date) -> bool:
    """Check whether ``day`` is on or before the history's watermark."""
    return str(day) <= warehouse.notes.get(WATERMARK_KEY, "")


def merge_merchant_snapshot(
    merchants: DataFrame, day: date, warehouse: Warehouse
) -> None:
    """Merge a day's full merchant snapshot: close the versions that changed or were deleted, and open new ones.

    Closed versions are append-only, so the cost scales with the number of merchants, not the length of the history.
    A day on or before the watermark is a no-op, and an interrupted merge leaves the history unchanged.
    """
    if is_merged(warehouse, day):
        return
    current = _stored(warehouse, CURRENT_TABLE)
    snapshot = merchants.select(
        *MERCHANT_PROFILE_COLUMNS, F.lit(True).alias("is_listed")
    )
    versions = join_null_safe(
        current, snapshot, MERCHANT_PROFILE_COLUMNS, "full"
    ).withColumns(
        {
            "valid_from": F.coalesce("valid_from", F.lit(day)),
            "valid_to": F.when(F.isnull("is_listed"), F.lit(day)),
        }
    )
    target_table = F.when(F.isnull("valid_to"), CURRENT_TABLE).otherwise(ENDED_TABLE)
    columns_by_table = dict.fromkeys((CURRENT_TABLE, ENDED_TABLE), current.columns)
    current_draft, ended_draft = warehouse.draft_split(
        versions.select(*current.columns), target_table, columns_by_table
    )
    warehouse.publish(
        current_draft, ended_draft.appending(), notes={WATERMARK_KEY: str(day)}
    )


def read_history(warehouse: Warehouse) -> DataFrame:
    """Return all merchant versions. ``valid_from`` is inclusive; ``valid_to`` is exclusive, or null if current."""
    return _stored(warehouse, ENDED_TABLE).unionByName(
        _stored(warehouse, CURRENT_TABLE)
    )


def _stored(warehouse: Warehouse, table: str) -> DataFrame:
    return (
        warehouse.read(table)
        if table in warehouse.tables
        else empty_frame(warehouse.spark, _SCHEMA)
    )
