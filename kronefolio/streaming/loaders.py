"""Streaming ingestion of trades and exchange rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kronefolio.ingest.rates import plan_daily_rates
from kronefolio.ingest.trade_sync import plan_sync_by_day
from kronefolio.sinks.table import StoredTable
from kronefolio.streaming.batches import (
    BatchProgress,
    for_each_batch,
    append_rejected_batch,
)


def stream_transactions(
    exports: DataFrame,
    ledger: StoredTable,
    refused: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Sync sheet exports into the ledger day by day, and append rejected exports to ``refused``.

    Later versions overwrite earlier ones, so each day must arrive complete and in chronological order. A batch
    spanning several days applies them sequentially and commits them together.
    """

    def process_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        if progress.is_new_to(ledger):
            plan = plan_sync_by_day(batch_df, ledger)
            append_rejected_batch(plan.refused, refused, progress)
            plan.commit(ledger, progress.marks)

    return for_each_batch(exports, checkpoint, process_batch, interval)


def stream_rates(
    documents: DataFrame,
    rates: StoredTable,
    rejected: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert rates from daily documents as they arrive, and append invalid documents to ``rejected``.

    Each rate records its source document, so a late or duplicate document never overwrites a newer daily one. Rates
    from other sources, such as a backfill, are overwritten by any daily document, as in a batch sync.
    """

    def process_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        plan = plan_daily_rates(batch_df)
        append_rejected_batch(plan.rejected, rejected, progress)
        plan.commit(rates, only_if=_is_newer)

    return for_each_batch(documents, checkpoint, process_batch, interval)


def _is_newer(offer: Column) -> Column:
    is_later = F.struct(offer["fetched_at"], offer["doc_id"]) > F.struct(
        "fetched_at", "doc_id"
    )
    return ~F.col("feed").eqNullSafe(offer["feed"]) | is_later
