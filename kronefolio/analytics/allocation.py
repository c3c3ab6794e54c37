"""Asset allocation rollups and profit attribution to price and currency effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.functions.money import (
    FOREIGN_CURRENCIES,
    LUMP_SUM_SENTINEL,
    to_base_currency,
)
from kronefolio.models.staging import join_latest_rate, join_trade_date_rate, stg_fx
from kronefolio.operators.totals import share_of_total
from kronefolio.schemas import CLASSIFICATION

LEVELS = {
    "total": (),
    "main_group": ("main_group",),
    "sub_group": ("main_group", "sub_group"),
    "sector": ("main_group", "sub_group", "sector"),
    "region": ("region",),
    "sub_region": ("region", "sub_region"),
}


def allocation_rollup(status_by_assets: DataFrame) -> DataFrame:
    """Roll up the asset report along the asset-class and geographic hierarchies in a single pass."""
    # Grouping sets return no rows for empty input, so add a zero-count placeholder to guarantee a grand total row.
    placeholder = status_by_assets.sparkSession.sql("SELECT 0 AS counts")
    assets = status_by_assets.withColumn("counts", F.lit(1)).unionByName(
        placeholder, allowMissingColumns=True
    )
    level = F.coalesce(
        *(
            F.when(F.grouping_id() == _grouping_id(cols), name)
            for name, cols in LEVELS.items()
        )
    )
    subtotals = (
        assets.groupingSets(list(LEVELS.values()), *CLASSIFICATION)
        .agg(
            level.alias("level"),
            F.sum("counts").alias("asset_rows"),
            *(
                F.sum(name).alias(name)
                for name in ("purchase_sum", "balance", "profit")
            ),
        )
        .selectExpr(
            "level", *CLASSIFICATION, "asset_rows", "purchase_sum", "balance", "profit"
        )
        .filter("asset_rows > 0 OR level = 'total'")
    )
    return share_of_total(subtotals, "balance", counted=F.col("level") == "total")


def currency_profit_split(
    trades: DataFrame, current_assets: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Decompose each foreign asset's NOK profit into a price effect and a currency effect.

    Only trades in the asset's own currency that have an FX rate are included. Lump sums are excluded.
    """
    fx_rate = to_base_currency(F.lit(1.0))
    foreign_trades = trades.filter(
        F.col("currency").isin(*FOREIGN_CURRENCIES)
        & (F.col("amounts") != LUMP_SUM_SENTINEL)
    )
    trades_with_rates = join_trade_date_rate(foreign_trades, stg_fx(fx_rates)).select(
        "asset_name",
        "currency",
        "amounts",
        F.expr("price * amounts AS paid"),
        fx_rate.alias("rate_then"),
    )
    totals = (
        join_latest_rate(trades_with_rates.filter("rate_then IS NOT NULL"), fx_rates)
        .withColumn("rate_now", fx_rate)
        .groupBy("asset_name", "currency", "rate_now")
        .agg(
            F.expr("sum(amounts) AS quantity"),
            F.expr("sum(paid) AS paid"),
            F.expr("sum(paid * (rate_now - rate_then)) AS currency_effect"),
        )
    )
    return (
        totals.join(
            current_assets.select("asset_name", "currency", "price"),
            ["asset_name", "currency"],
        )
        .withColumn("price_effect", F.expr("(quantity * price - paid) * rate_now"))
        .selectExpr(
            "asset_name", "currency", "quantity", "price_effect", "currency_effect"
        )
        .withColumn("profit", F.expr("price_effect + currency_effect"))
    )


def _grouping_id(grouping_set: tuple[str, ...]) -> int:
    """Return Spark's ``grouping_id`` bitmask: one bit per grouping column, set if it is not in the grouping set."""
    return int(
        "".join("0" if name in grouping_set else "1" for name in CLASSIFICATION), 2
    )
