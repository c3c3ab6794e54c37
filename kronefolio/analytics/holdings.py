"""Current holdings and concentration metrics. A holding is one strategy's position in one asset."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kronefolio.functions.aggregates import has_lump_sum, net_quantity
from kronefolio.functions.money import market_value
from kronefolio.operators.joins import lookup, skewed_join
from kronefolio.operators.tiles import TILE_KEY, assign_tiles
from kronefolio.operators.timeseries import cumulative_window
from kronefolio.schemas import HOLDING_KEY
from kronefolio.sinks.scratch import materialize, materialize_unless_small

_STRATEGY_KEY = ["strategy_name"]


def valued_holdings(trades: DataFrame, current_assets: DataFrame) -> DataFrame:
    """Return holdings with a positive market value, with their ``asset_id`` and NOK ``balance``.

    A lump sum counts as one unit. Regular trades that happen to sum to the sentinel are treated as a real quantity.
    """
    units = F.when(has_lump_sum("amounts"), 1).otherwise(F.sum("amounts"))
    quantities = trades.groupBy(*HOLDING_KEY).agg(units.alias("units"))
    priced = lookup(
        quantities,
        current_assets.select("asset_name", "asset_id", "price_nok"),
        ["asset_name"],
        "inner",
    )
    return priced.selectExpr(
        *HOLDING_KEY, "asset_id", "price_nok * units AS balance"
    ).filter("balance > 0")


def strategy_totals(holdings: DataFrame) -> DataFrame:
    """Return each strategy's ``total`` balance and ``holding_count``."""
    return holdings.groupBy(_STRATEGY_KEY).agg(
        F.sum("balance").alias("total"), F.count("*").alias("holding_count")
    )


def top_holdings(holdings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each strategy's ``top_n`` holdings by balance, with their weight and cumulative weight in the strategy."""
    holdings = materialize(holdings.drop("asset_id"), "holdings")
    return (
        _with_weights(_top_holdings(holdings, top_n), strategy_totals(holdings))
        .withColumn(
            "cumulative_weight",
            F.sum("weight").over(cumulative_window(_STRATEGY_KEY, "place")),
        )
        .selectExpr(
            "strategy_name",
            "place",
            "asset_name",
            "balance",
            "weight",
            "cumulative_weight",
        )
    )


def rebalance_to_weight_cap(holdings: DataFrame, cap: float = 0.05) -> DataFrame:
    """Compute target weights limited to ``cap``, redistributing the excess pro rata to the other holdings.

    Capping the ``m`` largest holdings leaves ``1 - m * cap`` for the rest, and the correct ``m`` maximizes their
    scale factor. Fewer than ``1 / cap`` holdings can be capped, so only that many are ranked per strategy and no
    iteration is needed. A strategy with too few holdings to satisfy the cap falls back to equal weights.
    """
    holdings = materialize(holdings.drop("asset_id"), "holdings")
    max_capped = math.floor(1 / cap)
    largest = _top_holdings(holdings, max_capped)
    # Sum the tail directly: deriving it by subtraction from a very large total would lose precision.
    tail = holdings.join(largest, list(HOLDING_KEY), "anti").withColumn(
        "place", F.lit(max_capped + 1)
    )
    tiers = (
        largest.unionByName(tail)
        .groupBy("strategy_name", "place")
        .agg(F.sum("balance").alias("balance"))
    )
    scale = (1 - (F.col("place") - 1) * cap) / F.sum("balance").over(
        cumulative_window(_STRATEGY_KEY, F.desc("place"))
    )
    strategy_stats = (
        tiers.withColumn("scale", scale)
        .groupBy(_STRATEGY_KEY)
        .agg(
            F.sum("balance").alias("total"),
            F.max("scale").alias("scale"),
            F.max("place").alias("tiers"),
        )
    )
    capped_weight = F.least(F.lit(cap), F.expr("balance * scale"))
    return (
        _with_weights(holdings, strategy_stats)
        .withColumn(
            "target_weight",
            F.when(F.col("tiers") > max_capped, capped_weight).otherwise(
                1 / F.col("tiers")
            ),
        )
        .selectExpr(
            *HOLDING_KEY,
            "balance",
            "weight",
            "target_weight",
            "target_weight * total AS target_balance"
        )
    )


def strategy_overlap(holdings: DataFrame, block_size: int = 256) -> DataFrame:
    """Compute pairwise asset overlap between strategies, by count (``jaccard``) and by weight.

    Pairs are generated only for shared assets, so every pair contributes to the result. They are partially
    aggregated before the shuffle, and widely held assets are split across tasks to limit skew.
    """
    holdings = materialize(holdings.drop("asset_id"), "holdings")
    tiled_holdings = assign_tiles(holdings, ["asset_name"], "strategy_name", block_size)
    holder = F.struct("strategy_name", "weight", "holding_count", "block")
    tiles = (
        _with_weights(tiled_holdings, strategy_totals(holdings))
        .groupBy("asset_name", *TILE_KEY)
        .agg(F.sort_array(F.collect_list(holder)).alias("holders"))
    )
    pairs = (
        tiles.selectExpr("*", "posexplode(holders) AS (place, a)")
        .selectExpr(
            "a", *TILE_KEY, "explode(slice(holders, place + 2, size(holders))) AS b"
        )
        .filter("low_block = high_block OR a.block <> b.block")
    )
    return pairs.groupBy(
        F.expr("a.strategy_name AS strategy_a"), F.expr("b.strategy_name AS strategy_b")
    ).agg(
        F.expr("count(*) AS shared_assets"),
        F.expr(
            "count(*) / (max(a.holding_count + b.holding_count) - count(*)) AS jaccard"
        ),
        F.expr("least(sum(least(a.weight, b.weight)), 1) AS weight_overlap"),
    )


def stale_holdings(
    trades: DataFrame,
    assets: DataFrame,
    current_assets: DataFrame,
    max_age_days: int = 30,
) -> DataFrame:
    """Return held assets whose price lags the latest asset update by over ``max_age_days``, with their market value."""
    age_days = F.datediff(assets.select(F.max("updated_at")).scalar(), "updated_at")
    stale_assets = current_assets.withColumn("age_days", age_days).filter(
        F.col("age_days") > max_age_days
    )
    positions = (
        trades.groupBy("asset_name")
        .agg(net_quantity("amounts").alias("quantity"))
        .filter("quantity <> 0")
    )
    balance = market_value("quantity", "price_nok").alias("balance")
    return positions.join(stale_assets, "asset_name").select(
        "asset_name", "updated_at", "age_days", "quantity", balance
    )


def _top_holdings(holdings: DataFrame, top_n: int) -> DataFrame:
    """Rank holdings by balance and keep the ``top_n`` per strategy.

    Spark applies the ``row_number`` limit in each task before the shuffle, so no task has to collect a whole strategy.
    """
    rank_window = Window.partitionBy(_STRATEGY_KEY).orderBy(
        F.desc("balance"), "asset_name"
    )
    return holdings.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )


def _with_weights(holdings: DataFrame, totals: DataFrame) -> DataFrame:
    with_totals = skewed_join(
        holdings, materialize_unless_small(totals, "strategy-totals"), _STRATEGY_KEY
    )
    return with_totals.withColumn("weight", F.expr("balance / total"))
