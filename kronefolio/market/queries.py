"""Market data queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from kronefolio.market import closes, currencies, peers, returns
from kronefolio.sources.tables import read_source


def closing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the closing price for each requested symbol and date."""
    requests = read_source(spark, data_dir, "price_requests")
    return closes.closing_prices(requests, read_source(spark, data_dir, "price_bars"))


def fill_price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the date gaps in each symbol's price series."""
    return closes.fill_price_calendar(read_source(spark, data_dir, "price_bars"))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closing price and log return per symbol and day."""
    return returns.daily_returns(read_source(spark, data_dir, "price_bars"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volatility and growth over a rolling 90-day window."""
    return returns.rolling_volatility(_usable_returns(spark, data_dir))


def market_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's alpha, beta and R-squared against the market."""
    return returns.market_sensitivity(_usable_returns(spark, data_dir)).drop(
        "volatility"
    )


def sector_peer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most correlated sector peers for each symbol."""
    return peers.sector_peer_correlation(
        _usable_returns(spark, data_dir), read_source(spark, data_dir, "assets")
    )


def trades_in_any_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert trade prices to NOK from any currency quoted in the rate feed."""
    trades = read_source(spark, data_dir, "trades")
    return currencies.trades_in_any_currency(
        trades, read_source(spark, data_dir, "rate_feed")
    )


def _usable_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.usable_returns(read_source(spark, data_dir, "price_bars"))
