"""Exactly-once streaming writes to a warehouse.

These jobs must not drop late rows, so a watermark cannot bound their state. They therefore
store it in Parquet tables instead of the executors' state stores and run in ``foreachBatch``, where
adaptive query execution can handle skewed keys as it does in a batch job.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stallwise.operators.frames import empty_frame
from stallwise.sources.warehouse import Draft, Warehouse

# Appends create small files, so a table is compacted after this many batches have appended to it.
BATCHES_PER_COMPACTION = 100

_BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class Stream:
    """A streaming source and a function that stages each micro-batch's changes to the warehouse.

    A batch's drafts are committed atomically with its batch ID. After an interruption at any point, Spark
    replays the batch from its checkpoint, and it is either applied in full or skipped as already committed.
    """

    name: str
    feed: DataFrame
    warehouse: Warehouse
    draft_batch: Callable[[DataFrame], Sequence[Draft]]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that processes new files at each trigger interval until stopped."""
        return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, then return."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        if self.name not in self.warehouse.notes:
            self.apply(
                empty_frame(self.warehouse.spark, self.feed.schema), _BEFORE_FIRST_BATCH
            )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes idempotently, skipping a batch that is already committed."""
        last_batch_id = self.warehouse.notes.get(self.name)
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        drafts = self.draft_batch(batch)
        self.warehouse.publish(*drafts, notes={self.name: batch_id})
        for table in {draft.table for draft in drafts if draft.appends}:
            self.warehouse.compact(table, BATCHES_PER_COMPACTION)

    def _writer(self) -> DataStreamWriter:
        checkpoint = self.warehouse.root / f"_streams/{self.name}"
        return self.feed.writeStream.option(
            "checkpointLocation", checkpoint
        ).foreachBatch(self.apply)
