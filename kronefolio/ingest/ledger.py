"""The ledger table, partitioned by trade month.

The date is part of the trade key, so a correction rewrites only that month's partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kronefolio.functions.aggregates import sum_or_zero
from kronefolio.functions.money import LUMP_SUM_SENTINEL
from kronefolio.schemas import TRADES
from kronefolio.sinks.table import StoredTable, partition_by_month


def ledger_table(
    spark: SparkSession, path: str, seed: str | None = None
) -> StoredTable:
    """Return the ledger table at ``path``, optionally seeded from the Parquet trades at ``seed``."""
    return StoredTable(
        spark, path, TRADES, split_by=partition_by_month("date"), seed=seed
    )


def store_ledger_by_month(trades: DataFrame, ledger: StoredTable) -> DataFrame:
    """Overwrite the ledger with ``trades`` and return control totals for the written rows.

    A null in a required column fails the write and leaves the ledger unchanged.
    """
    return control_totals(ledger.overwrite(trades))


def control_totals(trades: DataFrame) -> DataFrame:
    """Compute monthly counts and sums for reconciling two copies of a ledger."""
    is_lump_sum = F.col("amounts") == LUMP_SUM_SENTINEL
    return trades.groupBy(partition_by_month("date").alias("month")).agg(
        F.count("*").alias("trade_count"),
        F.count_if(F.isnull("asset_name")).alias("unnamed_count"),
        F.count_if(is_lump_sum).alias("lump_count"),
        F.count_distinct("asset_name").alias("asset_count"),
        sum_or_zero(F.when(~is_lump_sum, F.col("amounts"))).alias("net_units"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
