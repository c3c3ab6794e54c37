"""Exactly-once micro-batch writes to stored tables.

Corrections can arrive arbitrarily late, so no watermark could ever evict state. The stored table is therefore
the only state. It commits each batch ID atomically with that batch's rows, so a batch that Spark replays after
a restart is skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kronefolio.sinks.scratch import scratch_scope
from kronefolio.sinks.table import AccumulatingTable, Marks, StoredTable


@dataclass(frozen=True)
class BatchProgress:
    """Identifies a micro-batch. The stream ID is stored in the checkpoint, so it is stable across restarts."""

    stream_id: str
    batch: int

    def is_new_to(self, table: StoredTable) -> bool:
        """Return whether this batch has yet to be committed to the table.

        Raises ``ValueError`` for a stream with a different checkpoint, which would replay old rows under new batch IDs.
        """
        stream_id, last_batch_id = table.mark("stream") or (self.stream_id, -1)
        if stream_id != self.stream_id:
            raise ValueError(f"{table.path} is fed from another checkpoint")
        return last_batch_id < self.batch

    @property
    def marks(self) -> Marks:
        """The commit metadata that records this batch as applied."""
        return {"stream": (self.stream_id, self.batch)}


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, BatchProgress], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. Without a trigger ``interval`` such as ``"1 minute"``, it stops once caught up."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            process_batch(batch_df, BatchProgress(stream_id, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def add_batch(df: DataFrame, table: AccumulatingTable, progress: BatchProgress) -> None:
    """Add a batch's rows to a table, unless the batch is already committed."""
    if progress.is_new_to(table):
        table.add(df, progress.marks)


def append_rejected_batch(
    rejected_df: DataFrame, table: StoredTable, progress: BatchProgress
) -> None:
    """Append a batch's rejected rows, unless there are none or the batch is already committed."""
    if progress.is_new_to(table) and not rejected_df.isEmpty():
        table.append(rejected_df, progress.marks)
