"""Entry points for running the machine learning models on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from kronefolio.learning import anomalies, asset_groups, clusters, factors, volatility
from kronefolio.market.returns import usable_returns
from kronefolio.models.portfolio import Portfolio
from kronefolio.sources.tables import read_source


def predict_asset_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the main group for each asset name, using the other names as training data."""
    portfolio = Portfolio.read(spark, data_dir)
    return asset_groups.predict_asset_group(portfolio.assets, portfolio.trades)


def score_trade_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank likely data entry errors in price, quantity or currency, most anomalous first."""
    return anomalies.score_trade_anomalies(Portfolio.read(spark, data_dir))


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-month-ahead volatility forecasts and actuals for the last six months."""
    return volatility.forecast_volatility(_load_returns(spark, data_dir))


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into six risk classes."""
    return clusters.cluster_symbols(_load_returns(spark, data_dir))


def return_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three common factors that explain the most variance in daily returns."""
    return factors.return_factor_model(_load_returns(spark, data_dir))


def _load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_returns(read_source(spark, data_dir, "price_bars"))
