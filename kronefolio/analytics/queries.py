"""Entry points that run the analytics queries on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from kronefolio.analytics import (
    allocation,
    cash_flows,
    hindsight,
    holdings,
    lots,
    performance,
    risk,
    sketches,
    valuation,
)
from kronefolio.market.returns import usable_returns
from kronefolio.models.portfolio import Portfolio
from kronefolio.sources.tables import read_source


def allocation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allocation and profit by asset class and geography, with subtotals."""
    return allocation.allocation_rollup(
        Portfolio.read(spark, data_dir).status_by_assets
    )


def currency_profit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each foreign asset's profit into a price effect and a currency effect."""
    portfolio = Portfolio.read(spark, data_dir)
    return allocation.currency_profit_split(
        portfolio.trades, portfolio.current_assets, portfolio.fx_rates
    )


def stale_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held assets whose manually maintained price is over 30 days old."""
    portfolio = Portfolio.read(spark, data_dir)
    return holdings.stale_holdings(
        portfolio.trades, portfolio.assets, portfolio.current_assets
    )


def top_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strategy's ten largest holdings."""
    return holdings.top_holdings(_load_holdings(spark, data_dir))


def strategy_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise asset overlap between strategies."""
    return holdings.strategy_overlap(_load_holdings(spark, data_dir))


def rebalance_to_weight_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute target holdings with each asset capped at 5% of its strategy."""
    return holdings.rebalance_to_weight_cap(_load_holdings(spark, data_dir))


def strategy_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's one-day historical value at risk (VaR) at 95% confidence."""
    returns = usable_returns(read_source(spark, data_dir, "price_bars"))
    return risk.strategy_value_at_risk(_load_holdings(spark, data_dir), returns)


def fifo_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute FIFO realized gains per holding and year."""
    return lots.fifo_realized_gains(Portfolio.read(spark, data_dir).stg_transactions)


def fifo_open_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open FIFO lots with their unrealized gain."""
    portfolio = Portfolio.read(spark, data_dir)
    return lots.fifo_open_lots(portfolio.stg_transactions, portfolio.current_assets)


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's moving average cost and realized gain."""
    return lots.moving_average_cost(Portfolio.read(spark, data_dir).stg_transactions)


def monthly_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cash inflows and outflows per strategy and month."""
    return cash_flows.monthly_cash_flows(
        Portfolio.read(spark, data_dir).stg_transactions
    )


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's annualized money-weighted return (XIRR)."""
    return cash_flows.money_weighted_return(Portfolio.read(spark, data_dir))


def month_end_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of each asset's quantity, cost and value."""
    return valuation.month_end_holdings(
        Portfolio.read(spark, data_dir), read_source(spark, data_dir, "price_bars")
    )


def daily_strategy_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's daily mark-to-market value."""
    return valuation.daily_strategy_value(
        Portfolio.read(spark, data_dir), read_source(spark, data_dir, "price_bars")
    )


def time_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's monthly and cumulative return, excluding the effect of deposits and withdrawals."""
    return performance.time_weighted_return(daily_strategy_value(spark, data_dir))


def strategy_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's maximum drawdown."""
    return performance.strategy_drawdown(daily_strategy_value(spark, data_dir))


def return_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each strategy's monthly excess return into allocation and selection effects."""
    return hindsight.return_attribution(
        Portfolio.read(spark, data_dir), read_source(spark, data_dir, "price_bars")
    )


def backtest_savings_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each strategy's current allocation as a monthly savings plan, with and without rebalancing."""
    return hindsight.backtest_savings_plan(
        Portfolio.read(spark, data_dir), read_source(spark, data_dir, "price_bars")
    )


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile trade values per strategy."""
    return sketches.approx_trade_value_quantiles(
        Portfolio.read(spark, data_dir).stg_transactions
    )


def approx_distinct_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct assets traded by each strategy."""
    return sketches.approx_distinct_assets(read_source(spark, data_dir, "trades"))


def approx_most_traded_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently traded assets per year."""
    return sketches.approx_most_traded_assets(read_source(spark, data_dir, "trades"))


def _load_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    portfolio = Portfolio.read(spark, data_dir)
    return holdings.valued_holdings(portfolio.trades, portfolio.current_assets)
