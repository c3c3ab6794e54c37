"""Status reports: holdings, cost, market value and profit by asset, asset group and strategy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.functions.aggregates import (
    asset_average_price,
    asset_balance,
    net_quantity,
    strategy_average_price,
)
from kronefolio.functions.money import profit, profit_percentage
from kronefolio.models.positions import enrich_with_asset
from kronefolio.operators.totals import share_of_total, sum_measures
from kronefolio.schemas import CLASSIFICATION

_MEASURES = (
    "purchase_amounts",
    "purchase_sum",
    "balance",
    "profit",
    "profit_percentage",
    "average_purchase_price",
)


def status_by_assets(fct_status: DataFrame, stg_assets: DataFrame) -> DataFrame:
    """Aggregate positions by asset and add each asset's symbol and classification."""
    totals = fct_status.groupBy("asset_name").agg(
        net_quantity("purchase_amounts").alias("purchase_amounts"),
        F.sum("purchase_sum").alias("purchase_sum"),
        asset_balance("balance", "purchase_amounts").alias("balance"),
        asset_average_price("purchase_sum", "purchase_amounts").alias(
            "average_purchase_price"
        ),
    )
    enriched = enrich_with_asset(
        _with_profit(totals), stg_assets, ["asset_id", *CLASSIFICATION]
    )
    return enriched.selectExpr("asset_name", "asset_id", *CLASSIFICATION, *_MEASURES)


def status_by_asset_groups(status_by_assets: DataFrame) -> DataFrame:
    """Aggregate assets by main group, with each group's portfolio share. Unknown assets fall in the null group.

    ``profit`` is the sum of per-asset profits, so it differs from balance minus cost when an asset lacks either value.
    """
    totals = sum_measures(
        status_by_assets, ["main_group"], ["purchase_sum", "balance", "profit"]
    )
    return (
        share_of_total(totals, "balance")
        .selectExpr(
            "main_group AS asset_main_group",
            "purchase_sum",
            "balance",
            "balance_percentage",
            "profit",
        )
        .withColumn(
            "profit_percentage",
            profit_percentage("balance", "purchase_sum", guard="purchase_sum"),
        )
    )


def status_by_strategies(fct_status: DataFrame, unit_price: bool = False) -> DataFrame:
    """Aggregate positions by strategy.

    ``average_purchase_price`` is the quantity-weighted position cost, or the cost per unit if ``unit_price`` is true.
    """
    average_price = asset_average_price if unit_price else strategy_average_price
    totals = fct_status.groupBy("strategy_name").agg(
        net_quantity("purchase_amounts").alias("purchase_amounts"),
        F.sum("purchase_sum").alias("purchase_sum"),
        F.sum("balance").alias("balance"),
        average_price("purchase_sum", "purchase_amounts").alias(
            "average_purchase_price"
        ),
    )
    return _with_profit(totals).selectExpr("strategy_name", *_MEASURES)


def _with_profit(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "profit": profit("balance", "purchase_sum"),
            "profit_percentage": profit_percentage(
                "balance", "purchase_sum", guard="purchase_amounts"
            ),
        }
    )
