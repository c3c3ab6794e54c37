"""Attribution of profit changes in a refresh to exchange rates, trades and prices."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.functions.money import MIN_AMOUNT
from kronefolio.ingest.assets import refresh_asset_prices
from kronefolio.ingest.rates import plan_all_rates
from kronefolio.ingest.trade_sync import sync_transactions
from kronefolio.operators.merge import union_all
from kronefolio.operators.totals import sum_measures
from kronefolio.warehouse import Warehouse


def explain_profit_change(
    sheets: DataFrame, documents: DataFrame, bars: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load rates, trades and prices into the warehouse in order, and return each load's effect on profit by strategy.

    The rate effect includes the restated costs of historical trades. Null profits and effects smaller than
    ``MIN_AMOUNT`` (0.01 NOK) are treated as zero. Pass a trial warehouse for a dry run.
    """

    def snapshot_profits(stage: str) -> DataFrame:
        return warehouse.portfolio().status_by_strategies.select(
            "strategy_name", F.col("profit").alias(stage)
        )

    loaders = {
        "rate": lambda: plan_all_rates(documents).commit(warehouse.rates),
        "trade": lambda: sync_transactions(sheets, warehouse.ledger),
        "price": lambda: refresh_asset_prices(bars, warehouse.assets),
    }
    snapshots = {"profit_before": snapshot_profits("profit_before")}
    for stage, load in loaders.items():
        load()
        snapshots[stage] = snapshot_profits(stage)
    deltas = {
        f"{after}_effect": F.col(after) - F.col(before)
        for before, after in pairwise(snapshots)
    }
    effects = (
        F.when(F.abs(delta) >= MIN_AMOUNT, delta).otherwise(0.0).alias(name)
        for name, delta in deltas.items()
    )
    stage_profits = sum_measures(
        union_all(snapshots.values()), ["strategy_name"], list(snapshots)
    ).fillna(0.0)
    return stage_profits.select(
        "strategy_name", "profit_before", *effects, F.col("price").alias("profit_after")
    )
