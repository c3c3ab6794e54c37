"""Run the streaming jobs over a directory of Parquet tables until all available data is processed.

Each query writes its table and checkpoint to a new scratch directory and returns the table's final contents.
"""

from pyspark.sql import DataFrame, SparkSession

from kronefolio.models.portfolio import Portfolio
from kronefolio.sinks.scratch import scratch_folder
from kronefolio.sources.tables import stream_source
from kronefolio.streaming import alerts, loaders, prices, trade_totals
from kronefolio.warehouse import Warehouse


def stream_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after applying all sheet exports in date order."""
    warehouse = Warehouse.trial(spark, data_dir)
    exports = stream_source(spark, data_dir, "trade_sheet")
    query = loaders.stream_transactions(
        exports,
        warehouse.ledger,
        warehouse.refused_sheets,
        _create_checkpoint_dir(spark),
    )
    query.awaitTermination()
    return warehouse.ledger.read()


def stream_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate table, with each rate's source document, after processing all daily documents."""
    warehouse = Warehouse.trial(spark, data_dir)
    documents = stream_source(spark, data_dir, "rate_feed")
    query = loaders.stream_rates(
        documents,
        warehouse.rates,
        warehouse.rejected_documents,
        _create_checkpoint_dir(spark),
    )
    query.awaitTermination()
    return warehouse.rates.read().drop("feed", "fetched_at")


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every position after processing all trades."""
    table = trade_totals.live_position_table(spark, scratch_folder(spark, "positions"))
    trades = stream_source(spark, data_dir, "trades")
    fx_calendar = Portfolio.read(spark, data_dir).stg_fx
    trade_totals.stream_positions(
        trades, fx_calendar, table, _create_checkpoint_dir(spark)
    ).awaitTermination()
    return table.read().drop("is_lump")


def stream_weekly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly buy and sell totals after processing all trades."""
    table = trade_totals.turnover_table(spark, scratch_folder(spark, "turnover"))
    trades = stream_source(spark, data_dir, "trades")
    fx_calendar = Portfolio.read(spark, data_dir).stg_fx
    trade_totals.stream_weekly_turnover(
        trades, fx_calendar, table, _create_checkpoint_dir(spark)
    ).awaitTermination()
    return table.read()


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest close and percentage change after processing all bars."""
    table = prices.latest_price_table(spark, scratch_folder(spark, "prices"))
    bars = stream_source(spark, data_dir, "price_bars")
    prices.stream_latest_prices(
        bars, table, _create_checkpoint_dir(spark)
    ).awaitTermination()
    return table.read().drop("ts", "previous_ts")


def stream_trade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key and uniqueness alerts after processing all trades."""
    table = alerts.alert_table(spark, scratch_folder(spark, "alerts"))
    trades = stream_source(spark, data_dir, "trades")
    portfolio = Portfolio.read(spark, data_dir)
    alerts.stream_trade_alerts(
        trades,
        portfolio.assets,
        portfolio.strategies,
        table,
        _create_checkpoint_dir(spark),
    ).awaitTermination()
    return table.read()


def _create_checkpoint_dir(spark: SparkSession) -> str:
    return scratch_folder(spark, "checkpoint")
