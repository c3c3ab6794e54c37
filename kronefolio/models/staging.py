"""Staging models. All monetary values downstream of this layer are in NOK."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.functions.money import to_base_currency
from kronefolio.operators.timeseries import carry_forward
from kronefolio.schemas import ASSETS, CLASSIFICATION, TRADES

RATE_COLUMNS = ("usdnok", "nokkrw")


def base_assets(assets: DataFrame) -> DataFrame:
    """Select the columns declared in the assets schema."""
    return assets.selectExpr(*ASSETS.names)


def base_transactions(trades: DataFrame) -> DataFrame:
    """Select the columns declared in the trades schema, renaming ``version`` to ``transaction_version``."""
    return trades.selectExpr(*TRADES.names).withColumnRenamed(
        "version", "transaction_version"
    )


def stg_strategies(strategies: DataFrame) -> DataFrame:
    """Select ``name`` as ``strategy_name`` to match the trades table."""
    return strategies.selectExpr("name AS strategy_name")


def stg_fx(fx_rates: DataFrame, fill: bool = True) -> DataFrame:
    """Return one row of exchange rates per day, from the earliest date to the latest.

    Duplicate dates keep the row with the highest rates. Missing dates are forward-filled, or omitted if
    ``fill`` is false.
    """
    daily_rates = (
        fx_rates.groupBy("date")
        .agg(F.max(F.struct(*RATE_COLUMNS)).alias("rates"))
        .selectExpr("date", "rates.*")
    )
    # With one row per date, the series is small enough for a single partition.
    return carry_forward(daily_rates.coalesce(1)).drop("as_of") if fill else daily_rates


def join_trade_date_rate(df: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Left join the output of :func:`stg_fx` on ``date``. Unmatched rows get null rates.

    The rates table has one narrow row per day regardless of data volume, so it is always broadcast.
    """
    return df.join(F.broadcast(daily_rates), "date", "left")


def join_latest_rate(df: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add the latest exchange rates to every row, or nulls if ``fx_rates`` is empty."""
    latest_rates = fx_rates.select(F.max(F.struct("date", *RATE_COLUMNS))).scalar()
    return df.withColumn("_newest", latest_rates).selectExpr(
        *df.columns, *(f"_newest.{rate}" for rate in RATE_COLUMNS)
    )


def stg_transactions(trades: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Convert trade prices to NOK at the trade date's exchange rate. The price is null if no rate applies."""
    return _convert_to_nok(join_trade_date_rate(base_transactions(trades), daily_rates))


def stg_assets(assets: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Convert asset prices to NOK at the latest exchange rate, regardless of when each price was updated."""
    return _convert_to_nok(join_latest_rate(base_assets(assets), fx_rates))


def current_assets(assets: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Deduplicate the manually maintained assets table by name, adding the NOK price and row count (``copies``).

    Keeps the latest row by ``updated_at``. The other columns break ties, so the result is deterministic.
    """
    sort_key = F.struct("updated_at", "price", "currency", "asset_id", *CLASSIFICATION)
    deduplicated = (
        assets.filter("asset_name IS NOT NULL")
        .groupBy("asset_name")
        .agg(F.max(sort_key).alias("entry"), F.count("*").alias("copies"))
        .selectExpr("asset_name", "entry.*", "copies")
    )
    priced = join_latest_rate(deduplicated, fx_rates).withColumn(
        "price_nok", to_base_currency()
    )
    return priced.selectExpr(*ASSETS.names, "price_nok", "copies")


def _convert_to_nok(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("price", to_base_currency())
        .withColumnRenamed("currency", "original_currency")
        .drop(*RATE_COLUMNS)
    )
