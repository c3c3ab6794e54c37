"""Entry points that run the ingestion jobs against a directory of Parquet tables.

The input directory is read-only. A job that modifies a table runs in a temporary warehouse in the scratch directory,
seeded from the input tables. The job writes its report to that warehouse, and its result is read back from there.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kronefolio.ingest import (
    assets,
    cross_rates,
    history,
    ledger,
    position_refresh,
    rates,
    records,
    trade_sheets,
    trade_sync,
)
from kronefolio.ingest.outcome import LoadOutcome, quarantine_rejected
from kronefolio.sinks.scratch import materialize
from kronefolio.sources import rate_feed
from kronefolio.sources.tables import read_source
from kronefolio.warehouse import Warehouse


def type_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and parse the trade sheet rows, flagging the cells that make an export invalid."""
    return trade_sheets.type_transactions(read_source(spark, data_dir, "trade_sheet"))


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a sync by returning the sheet rows that are missing from the ledger or have a different version."""
    incoming = trade_sheets.valid_exports(
        trade_sync.parse_latest_exports(read_source(spark, data_dir, "trade_sheet"))
    )
    return trade_sync.detect_changes(
        incoming, read_source(spark, data_dir, "trades")
    ).drop("exported_on")


def sync_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest export of each sheet into the ledger and return the updated ledger."""
    warehouse = Warehouse.trial(spark, data_dir)
    sheets = read_source(spark, data_dir, "trade_sheet")
    trade_sync.sync_transactions(sheets, warehouse.ledger).report(
        warehouse.refused_sheets
    )
    return warehouse.ledger.read()


def refused_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheets that a sync would reject, each with the row to correct."""
    warehouse = Warehouse.trial(spark, data_dir)
    sheets = read_source(spark, data_dir, "trade_sheet")
    return trade_sync.plan_sync(sheets, warehouse.ledger).refused


def refresh_changed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions affected by a sync, before and after the position table is refreshed."""
    warehouse = Warehouse.trial(spark, data_dir)
    sheets = read_source(spark, data_dir, "trade_sheet")
    before = warehouse.portfolio()
    position_refresh.rebuild_positions(
        before.trades, before.stg_fx, warehouse.positions
    )
    plan = trade_sync.plan_sync(sheets, warehouse.ledger)
    plan.commit(warehouse.ledger)
    return position_refresh.refresh_changed_positions(
        plan, warehouse.ledger.read(), before.stg_fx, warehouse.positions
    )


def trade_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of additions, version changes and removals for each sheet trade."""
    return history.trade_version_history(read_source(spark, data_dir, "trade_sheet"))


def store_ledger_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ledger, rewrite it partitioned by month and return its control totals."""
    return ledger.store_ledger_by_month(
        read_source(spark, data_dir, "trades"), Warehouse.trial(spark).ledger
    )


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid loads of JSON records to the staging table and return its contents."""
    warehouse = Warehouse.trial(spark)
    raw_records = read_source(spark, data_dir, "trade_records")
    records.load_records(raw_records, warehouse.staged_records).report(
        warehouse.refused_loads
    )
    return warehouse.staged_records.read()


def refused_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected loads of JSON records, each with its first invalid record."""
    return records.refused_loads(read_source(spark, data_dir, "trade_records"))


def upsert_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged records into the ledger and return it with the action taken on each row."""
    return records.merge_records(
        load_records(spark, data_dir), Warehouse.trial(spark, data_dir).ledger
    )


def read_rate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quotes from valid rate documents, and quarantine invalid documents with a reason."""
    parsed = materialize(
        rate_feed.parse_feed(read_source(spark, data_dir, "rate_feed")), "parsed-feed"
    )
    quarantine_rejected(
        rate_feed.select_invalid_documents(parsed),
        Warehouse.trial(spark).rejected_documents,
    )
    return rate_feed.explode_quotes(parsed).drop("feed", "fetched_at")


def rejected_rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that yield no rates, each with its rejection reason."""
    return rates.rejected_documents(
        cross_rates.parse_document_rates(read_source(spark, data_dir, "rate_feed"))
    )


def feed_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USD, NOK and KRW quotes and the derived cross rates for each day in the feed."""
    return cross_rates.feed_cross_rates(read_source(spark, data_dir, "rate_feed")).drop(
        "feed", "fetched_at"
    )


def sync_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rates from the daily documents and return the rate table."""
    return _run_rate_load(rates.sync_daily_rates, spark, data_dir)


def backfill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two years of rates from the history documents and return the rate table."""
    return _run_rate_load(rates.backfill_rates, spark, data_dir)


def append_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two years of rates from the latest history document, without a key check, and return the rate table."""
    return _run_rate_load(rates.append_rate_history, spark, data_dir)


def read_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the asset worksheets as text records, regardless of each file's column order."""
    return assets.asset_records(read_source(spark, data_dir, "asset_sheet_files")).drop(
        "exported_at"
    )


def load_asset_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the worksheets into the asset table and return its contents."""
    warehouse = Warehouse.trial(spark)
    files = read_source(spark, data_dir, "asset_sheet_files")
    assets.load_asset_sheets(files, warehouse.assets).report(warehouse.invalid_assets)
    return warehouse.assets.read()


def invalid_asset_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worksheet records that an asset load would quarantine, with file, row and reason."""
    return assets.invalid_asset_records(
        assets.parse_assets(read_source(spark, data_dir, "asset_sheet_files"))
    )


def refresh_asset_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the asset table with the latest closing prices and return its contents."""
    warehouse = Warehouse.trial(spark, data_dir)
    bars = read_source(spark, data_dir, "price_bars")
    return assets.refresh_asset_prices(bars, warehouse.assets).drop("file_id")


def asset_class_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each asset's classifications."""
    return history.asset_class_history(
        read_source(spark, data_dir, "asset_sheet_files")
    )


def _run_rate_load(
    load_fn: Callable[..., LoadOutcome], spark: SparkSession, data_dir: str
) -> DataFrame:
    warehouse = Warehouse.trial(spark, data_dir)
    documents = read_source(spark, data_dir, "rate_feed")
    load_fn(documents, warehouse.rates).report(warehouse.rejected_documents)
    return warehouse.portfolio().fx_rates
