"""Entry points that run the build and full refresh on a directory of Parquet tables, using a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from kronefolio.ingest.assets import load_asset_sheets
from kronefolio.ingest.rates import sync_daily_rates
from kronefolio.ingest.trade_sync import sync_transactions
from kronefolio.plans import build, profit_change, refresh
from kronefolio.sources.tables import read_source
from kronefolio.warehouse import Warehouse


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all models, then return the model inventory."""
    return build.build_models(Warehouse.trial(spark, data_dir)).inventory()


def describe_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all models, then return the catalog's data dictionary."""
    return build.build_models(Warehouse.trial(spark, data_dir)).dictionary()


def models_between_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, load rates, trades and assets, then summarize the published models without rebuilding."""
    warehouse = Warehouse.trial(spark, data_dir)
    build_result = build.build_models(warehouse)
    sync_daily_rates(read_source(spark, data_dir, "rate_feed"), warehouse.rates)
    sync_transactions(read_source(spark, data_dir, "trade_sheet"), warehouse.ledger)
    load_asset_sheets(
        read_source(spark, data_dir, "asset_sheet_files"), warehouse.assets
    )
    return build_result.headlines()


def refresh_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rates and trade sheets, rebuild and test the models, then return the published asset report."""
    warehouse = Warehouse.trial(spark, data_dir)
    sheets = read_source(spark, data_dir, "trade_sheet")
    documents = read_source(spark, data_dir, "rate_feed")
    return refresh.refresh_portfolio(
        sheets, documents, warehouse, run_id="first"
    ).build.published("status_by_assets")


def explain_profit_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each strategy's profit change to new rates, synced trades and new prices."""
    inputs = (
        read_source(spark, data_dir, name)
        for name in ("trade_sheet", "rate_feed", "price_bars")
    )
    return profit_change.explain_profit_change(
        *inputs, Warehouse.trial(spark, data_dir)
    )
