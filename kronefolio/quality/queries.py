"""Data quality checks and audits that run on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from kronefolio.models.portfolio import Portfolio
from kronefolio.quality import (
    asset_names,
    ledger_audits,
    links,
    position_audits,
    price_audits,
    rate_audits,
    repair,
    report,
)
from kronefolio.sources.tables import read_source
from kronefolio.warehouse import Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the sixteen data quality checks."""
    return report.quality_report(
        report.materialize_facts(Portfolio.read(spark, data_dir))
    )


def reconcile_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row if the asset, group and strategy reports disagree on the portfolio's value."""
    return report.reconcile_reports(
        report.materialize_facts(Portfolio.read(spark, data_dir))
    )


def balance_mismatch_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets that cause balance reconciliation to fail."""
    portfolio = Portfolio.read(spark, data_dir)
    return position_audits.balance_mismatch_by_asset(
        portfolio.fct_status, portfolio.assets
    )


def negative_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions with a negative quantity or value."""
    return position_audits.negative_positions(
        Portfolio.read(spark, data_dir).fct_status
    )


def oversold_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a holding was negative, including those resolved by later trades."""
    return position_audits.oversold_periods(read_source(spark, data_dir, "trades"))


def lump_sum_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions whose regular units are masked by the lump-sum marker."""
    return position_audits.lump_sum_conflicts(read_source(spark, data_dir, "trades"))


def duplicate_reference_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the FX rate, strategy and asset tables."""
    portfolio = Portfolio.read(spark, data_dir)
    return ledger_audits.duplicate_reference_keys(
        portfolio.fx_rates, portfolio.strategies, portfolio.assets
    )


def duplicate_trade_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade keys that appear more than once in the ledger."""
    return ledger_audits.duplicate_trade_keys(read_source(spark, data_dir, "trades"))


def orphan_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades whose asset name, symbol or strategy is missing from the reference tables."""
    portfolio = Portfolio.read(spark, data_dir)
    return links.orphan_trades(portfolio.trades, portfolio.assets, portfolio.strategies)


def unconverted_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades whose price cannot be converted to NOK, with the cause."""
    portfolio = Portfolio.read(spark, data_dir)
    return ledger_audits.unconverted_trades(portfolio.trades, portfolio.fx_rates)


def off_market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades priced far from the market close."""
    trades = read_source(spark, data_dir, "trades")
    return ledger_audits.off_market_trades(
        trades, read_source(spark, data_dir, "price_bars")
    )


def edited_trade_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored trades that a sync would leave as stale duplicates of corrected sheet rows."""
    sheets = read_source(spark, data_dir, "trade_sheet")
    return ledger_audits.edited_trade_keys(
        sheets, read_source(spark, data_dir, "trades")
    )


def rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in the weekday FX rates, with the number of foreign-currency trades in each."""
    portfolio = Portfolio.read(spark, data_dir)
    return rate_audits.rate_gaps(portfolio.fx_rates, portfolio.trades)


def stored_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates whose stored rates the feed has since revised, with the cost impact."""
    portfolio = Portfolio.read(spark, data_dir)
    documents = read_source(spark, data_dir, "rate_feed")
    return rate_audits.stored_rate_drift(
        documents, portfolio.fx_rates, portfolio.trades
    )


def price_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality issues in each symbol's downloaded prices."""
    return price_audits.price_feed_health(read_source(spark, data_dir, "price_bars"))


def suggest_asset_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely match for each unknown asset name in the trades."""
    portfolio = Portfolio.read(spark, data_dir)
    return asset_names.suggest_asset_names(portfolio.trades, portfolio.assets)


def asset_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group asset names and symbols connected by renames, ticker changes and data entry errors."""
    portfolio = Portfolio.read(spark, data_dir)
    return asset_names.asset_identity_groups(portfolio.trades, portfolio.assets)


def repair_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trade after name and symbol repair, with its status: accepted or the quarantine reason."""
    warehouse = Warehouse.trial(spark, data_dir)
    return repair.repair_ledger(warehouse.portfolio(), warehouse.repaired_ledger).drop(
        "old_asset_name", "old_asset_id"
    )
