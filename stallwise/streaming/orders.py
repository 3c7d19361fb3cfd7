"""Streams that maintain one row per order: its current status, and its latest review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.incremental.upsert import draft_upsert
from stallwise.models import staging
from stallwise.sources.warehouse import Draft, Warehouse
from stallwise.streaming.history import stage_history_append
from stallwise.streaming.runner import Stream

STATE_TABLE = "order_state"
UPDATES_TABLE = "order_state_updates"
REVIEWS_TABLE = "latest_reviews"
LATE_AFTER_HOURS = 24


def order_state(updates: DataFrame, warehouse: Warehouse) -> Stream:
    """Maintain each order's status and its counts of distinct and late updates from the change feed."""

    def merge_states(states: DataFrame) -> DataFrame:
        merged_df = states.groupBy("order_id").agg(
            F.max(F.struct("last_changed_at", "last_update_id", "order_status")).alias(
                "newest"
            ),
            F.sum("update_count").alias("update_count"),
            F.sum("late_updates").alias("late_updates"),
        )
        return merged_df.select("*", "newest.*").select(*states.columns)

    def stage_batch(batch: DataFrame) -> list[Draft]:
        distinct_updates = batch.distinct()
        history_draft, staged_updates, duplicate_ids = stage_history_append(
            warehouse, UPDATES_TABLE, distinct_updates, ["update_id"], "changed_at"
        )
        states = staged_updates.join(
            duplicate_ids, "update_id", "left_anti"
        ).selectExpr(
            "order_id",
            "order_status",
            "update_id AS last_update_id",
            "changed_at AS last_changed_at",
            "1L AS update_count",
            f"bigint(received_at > changed_at + INTERVAL {LATE_AFTER_HOURS} HOURS) AS late_updates",
        )
        return [
            history_draft,
            draft_upsert(
                warehouse,
                STATE_TABLE,
                states,
                ["order_id"],
                "last_changed_at",
                merge_states,
            ),
        ]

    source_df = updates.select(
        "update_id", "changed_at", "received_at", "order_id", "order_status"
    )
    return Stream(STATE_TABLE, source_df, warehouse, stage_batch)


def latest_reviews(reviews: DataFrame, warehouse: Warehouse) -> Stream:
    """Upsert the most recently answered review of each order, using the staging model's deduplication rule."""

    def stage_batch(batch: DataFrame) -> list[Draft]:
        time_column = "review_answer_timestamp"
        return [
            draft_upsert(
                warehouse,
                REVIEWS_TABLE,
                batch,
                ["order_id"],
                time_column,
                staging.order_reviews,
            )
        ]

    return Stream(
        REVIEWS_TABLE,
        reviews.drop("review_comment_title", "review_comment_message"),
        warehouse,
        stage_batch,
    )
