"""Position models: trades netted and valued per asset, strategy and strategy details."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from kronefolio.functions.aggregates import (
    net_cost,
    net_quantity,
    position_average_price,
)
from kronefolio.functions.money import market_value
from kronefolio.operators.joins import lookup
from kronefolio.schemas import POSITION_KEY

FCT_STATUS = StructType(
    [
        StructField("asset_name", StringType()),
        StructField("asset_id", StringType()),
        StructField("strategy_name", StringType(), nullable=False),
        StructField("strategy_details", StringType()),
        StructField("purchase_amounts", LongType(), nullable=False),
        StructField("purchase_sum", DoubleType()),
        StructField("balance", DoubleType()),
    ]
)

_POSITION_COLUMNS = [name for name in FCT_STATUS.names if name != "balance"]


def enrich_with_asset(
    df: DataFrame, assets: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join asset columns on ``asset_name``. Unmatched and null names get nulls; duplicate asset names fan out."""
    return lookup(df, assets.selectExpr("asset_name", *columns), ["asset_name"])


def net_positions(stg_transactions: DataFrame) -> DataFrame:
    """Aggregate quantity, net cost and average price per position, including closed and oversold positions."""
    return stg_transactions.groupBy(*POSITION_KEY).agg(
        net_quantity("amounts").alias("purchase_amounts"),
        net_cost("price", "amounts").alias("purchase_sum"),
        position_average_price("price", "amounts").alias("average_purchase_price"),
    )


def int_purchase(stg_transactions: DataFrame, stg_assets: DataFrame) -> DataFrame:
    """Net trades into positions, taking ``asset_id`` from the assets table rather than from the trades."""
    enriched = enrich_with_asset(
        net_positions(stg_transactions), stg_assets, ["asset_id"]
    )
    return enriched.selectExpr(*_POSITION_COLUMNS, "average_purchase_price")


def fct_status(int_purchase: DataFrame, stg_assets: DataFrame) -> DataFrame:
    """Value each position at its asset's current price."""
    priced = enrich_with_asset(int_purchase, stg_assets, ["price"])
    return priced.withColumn(
        "balance", market_value("purchase_amounts", "price")
    ).selectExpr(*FCT_STATUS.names)
