"""Approximate trading statistics from mergeable sketches. Each task shuffles a fixed-size summary per group."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.functions.money import market_value
from kronefolio.operators.timeseries import cumulative_window


def approx_trade_value_quantiles(
    stg_transactions: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Estimate p50, p90 and p99 of each strategy's NOK trade sizes, with a relative rank error of ``1 / accuracy``."""
    sizes = stg_transactions.select(
        "strategy_name", F.abs(market_value("amounts", "price")).alias("size")
    ).dropna()
    return (
        sizes.groupBy("strategy_name")
        .agg(
            F.count("*").alias("trade_count"),
            F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("p"),
        )
        .selectExpr(
            "strategy_name", "trade_count", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )


def approx_distinct_assets(trades: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct assets traded by each strategy.

    The cumulative count merges the monthly HyperLogLog sketches, so the ledger is scanned once. With
    ``2 ** precision`` registers the standard error is about ``1 / sqrt(2 ** precision)``.
    """
    # Hash the name first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("asset_name"), precision)
    monthly = (
        trades.filter("asset_name IS NOT NULL")
        .groupBy("strategy_name", F.trunc("date", "month").alias("month"))
        .agg(F.count("*").alias("trade_count"), sketch.alias("sketch"))
    )
    estimates = {
        "month_assets": F.hll_sketch_estimate("sketch"),
        "assets_so_far": F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(
                cumulative_window(["strategy_name"], "month")
            )
        ),
    }
    return monthly.withColumns(estimates).drop("sketch")


def approx_most_traded_assets(
    trades: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find assets with at least ``min_share`` of a year's trades, using a frequent-items sketch.

    Count errors are below ``max_error`` as a fraction of the year's trades, and assets whose true share is below
    ``min_share - max_error`` are never reported.
    """
    # The sketch's error bound is 3.5 / num_counters, so this size keeps it below half of ``max_error``.
    num_counters = math.ceil(8 / max_error)
    k = math.ceil(1 / (min_share - max_error))
    frequent_items = F.expr(f"approx_top_k(asset_name, {k}, {num_counters})")
    return (
        trades.filter("asset_name IS NOT NULL")
        .groupBy(F.year("date").alias("trade_year"))
        .agg(F.count("*").alias("year_trades"), frequent_items.alias("frequent"))
        .selectExpr(
            "trade_year",
            "inline(frequent) AS (asset_name, estimated_trades)",
            "year_trades",
        )
        .filter(
            F.col("estimated_trades")
            >= F.col("year_trades") * (min_share - max_error / 2)
        )
    )
