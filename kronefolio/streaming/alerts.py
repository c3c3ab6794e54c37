"""The ledger's foreign key and uniqueness checks, run on streaming trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kronefolio.operators.merge import matching_rows, union_all
from kronefolio.operators.repeats import split_duplicate_candidates
from kronefolio.operators.screen import split_by_bloom_filter
from kronefolio.operators.totals import sum_measures
from kronefolio.quality.links import FOREIGN_KEY_VIOLATIONS, with_failed_links
from kronefolio.schemas import TRADE_KEY, TRADES
from kronefolio.sinks.scratch import materialize
from kronefolio.sinks.table import AccumulatingTable, partition_by_month
from kronefolio.streaming.batches import BatchProgress, add_batch, for_each_batch

_KEY_SCHEMA = StructType([TRADES[name] for name in TRADE_KEY])

ALERTS = StructType([*_KEY_SCHEMA]).add("alert", "string").add("offences", "long")


def alert_table(spark: SparkSession, path: str) -> AccumulatingTable:
    """Return the target table for :func:`stream_trade_alerts`."""
    return AccumulatingTable(
        spark,
        path,
        ALERTS,
        lambda df: sum_measures(df, [*TRADE_KEY, "alert"], ["offences"]),
    )


def stream_trade_alerts(
    trades: DataFrame,
    assets: DataFrame,
    strategies: DataFrame,
    alerts: AccumulatingTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the violation count (``offences``) per trade key and ``alert``.

    A duplicate can arrive arbitrarily late, so every key is stored in a second table, partitioned by trade month. Each
    batch looks up its keys in the matching partitions only, and writes only new keys and new violations. Unique keys
    are shuffled only as hashes.
    """
    seen_keys = AccumulatingTable(
        alerts.spark,
        f"{alerts.path}/keys",
        _KEY_SCHEMA,
        lambda df: df,
        partition_by_month("date"),
    )
    violation_exprs = [
        f"IF(array_contains(failed_links, '{fk}'), 1L, 0L) AS {name}"
        for name, fk in FOREIGN_KEY_VIOLATIONS.items()
    ]

    def process_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        batch_df = materialize(batch_df, "arrived-trades")
        flagged_df = with_failed_links(batch_df, assets, strategies).selectExpr(
            *TRADE_KEY, "1L AS rows", *violation_exprs
        )
        stored_df = seen_keys.read_around(batch_df)
        bloom_hits_df, _ = split_by_bloom_filter(stored_df, batch_df, TRADE_KEY)
        candidates_df, unique_df = split_duplicate_candidates(
            flagged_df, TRADE_KEY, among=union_all([batch_df, bloom_hits_df])
        )
        candidates_df = materialize(candidates_df, "repeated-trades")
        matched_df = matching_rows(stored_df, candidates_df, TRADE_KEY)
        combined_df = union_all(
            [
                candidates_df,
                matched_df.withColumns({"rows": F.lit(1), "earlier": F.lit(1)}),
            ]
        )
        summed_df = materialize(
            sum_measures(
                combined_df, TRADE_KEY, ["rows", "earlier", *FOREIGN_KEY_VIOLATIONS]
            ),
            "tallies",
        )
        counts_df = union_all([summed_df, unique_df])
        # Commit the keys last, so that a replayed batch does not flag its own keys as duplicates.
        add_batch(_build_alerts(counts_df), alerts, progress)
        add_batch(
            counts_df.filter("earlier IS NULL").select(*TRADE_KEY), seen_keys, progress
        )

    return for_each_batch(trades, checkpoint, process_batch, interval)


def _build_alerts(counts_df: DataFrame) -> DataFrame:
    violations_df = counts_df.selectExpr(
        *TRADE_KEY, "rows - 1 AS repeated_key", *FOREIGN_KEY_VIOLATIONS
    )
    return violations_df.unpivot(
        list(TRADE_KEY), ["repeated_key", *FOREIGN_KEY_VIOLATIONS], "alert", "offences"
    ).filter("offences > 0")
