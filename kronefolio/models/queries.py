"""Portfolio model queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from kronefolio.models import staging
from kronefolio.models.portfolio import Portfolio
from kronefolio.models.positions import FCT_STATUS
from kronefolio.operators.timeseries import sort_by_date
from kronefolio.sinks.scratch import scratch_folder
from kronefolio.sinks.table import StoredTable
from kronefolio.sources.tables import read_source


def base_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets with only the columns declared in their schema."""
    return staging.base_assets(read_source(spark, data_dir, "assets"))


def base_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades with the column names used by downstream models."""
    return staging.base_transactions(read_source(spark, data_dir, "trades"))


def stg_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strategy names as ``strategy_name`` to match the trades table."""
    return staging.stg_strategies(read_source(spark, data_dir, "strategies"))


def stg_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exchange rates for every calendar day, in ascending date order."""
    return sort_by_date(Portfolio.read(spark, data_dir).stg_fx)


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert trade prices to NOK at the trade date's exchange rate."""
    return Portfolio.read(spark, data_dir).stg_transactions


def stg_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert asset prices to NOK at the latest exchange rate."""
    return Portfolio.read(spark, data_dir).stg_assets


def current_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate assets by name."""
    return Portfolio.read(spark, data_dir).current_assets


def int_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net trades into positions."""
    return Portfolio.read(spark, data_dir).int_purchase


def fct_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value positions at current prices, write them to the fact table and read it back."""
    fact_table = StoredTable(spark, scratch_folder(spark, "facts"), FCT_STATUS)
    return fact_table.overwrite(Portfolio.read(spark, data_dir).fct_status)


def status_by_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdings, cost, value and profit per asset."""
    return Portfolio.read(spark, data_dir).status_by_assets


def status_by_asset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report allocation and profit per main asset group."""
    return Portfolio.read(spark, data_dir).status_by_asset_groups


def status_by_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdings, cost, value and profit per strategy."""
    return Portfolio.read(spark, data_dir).status_by_strategies
