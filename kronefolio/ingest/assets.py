"""Load the asset and strategy tables from worksheets and refresh asset prices from market data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kronefolio.functions.text import parse_date, parse_decimal
from kronefolio.ingest.outcome import LoadOutcome
from kronefolio.market.closes import latest_closes
from kronefolio.operators.columns import normalize_text_columns, parse_columns
from kronefolio.operators.joins import skewed_join
from kronefolio.operators.merge import latest_per_key
from kronefolio.operators.sizing import ensure_parallelism
from kronefolio.operators.timeseries import latest_rows
from kronefolio.schemas import ASSETS, STRATEGIES, required_columns
from kronefolio.sinks.scratch import materialize
from kronefolio.sinks.table import StoredTable
from kronefolio.sources.sheets import read_sheet

# ``file_id`` identifies the worksheet export that a record came from.
STORED_ASSETS_SCHEMA = StructType([*ASSETS]).add("file_id", "long")

INVALID_RECORDS_SCHEMA = (
    StructType()
    .add("file_id", "long")
    .add("row_no", "long")
    .add("asset_name", "string")
    .add("reason", "string")
)


def asset_table(spark: SparkSession, path: str, seed: str | None = None) -> StoredTable:
    """Return the asset table at ``path``, optionally seeded from the Parquet data at ``seed``."""
    return StoredTable(spark, path, STORED_ASSETS_SCHEMA, seed=seed)


def asset_records(files: DataFrame) -> DataFrame:
    """Read raw string records from exported asset worksheets."""
    return read_sheet(ensure_parallelism(files, "file_id"), ASSETS.names)


def parse_assets(files: DataFrame) -> DataFrame:
    """Clean and parse asset records. ``bad_column`` names the first column that fails validation."""
    parsers = {
        "price": parse_decimal(F.col("price")),
        "updated_at": parse_date(F.col("updated_at"), "/"),
    }
    cleaned = normalize_text_columns(asset_records(files), ASSETS.names)
    return parse_columns(
        cleaned,
        ASSETS.names,
        parsers,
        required=["asset_name", *required_columns(ASSETS)],
    )


def invalid_asset_records(parsed: DataFrame) -> DataFrame:
    """Return the source location and rejection reason of each invalid record."""
    return parsed.filter("bad_column IS NOT NULL").selectExpr(
        "file_id", "row_no", "asset_name", "concat('invalid ', bad_column) AS reason"
    )


def load_asset_sheets(files: DataFrame, target_table: StoredTable) -> LoadOutcome:
    """Overwrite the asset table with the latest valid record per asset name.

    Invalid records are rejected individually, so the rest of their file and older valid records can still load.
    """
    parsed = materialize(parse_assets(files), "typed-assets")
    latest = latest_per_key(
        parsed.filter("bad_column IS NULL"),
        ["asset_name"],
        ["exported_at", "file_id", "row_no"],
    )
    loaded = target_table.overwrite(latest.selectExpr(*STORED_ASSETS_SCHEMA.names))
    return LoadOutcome(loaded.count(), invalid_asset_records(parsed))


def load_strategy_sheets(files: DataFrame, target_table: StoredTable) -> int:
    """Overwrite the strategy table with the non-blank names from the latest export and return the row count."""
    records = read_sheet(
        latest_rows(files, date="exported_at"), STRATEGIES.names
    ).selectExpr(*STRATEGIES.names)
    return target_table.overwrite(
        normalize_text_columns(records, STRATEGIES.names).dropna()
    ).count()


def with_market_prices(assets: DataFrame, bars: DataFrame) -> DataFrame:
    """Update each asset's price to its symbol's latest close if newer, flagging updated rows as ``refreshed``."""
    closes = latest_closes(bars).selectExpr(
        "symbol AS asset_id", "date AS close_date", "close"
    )
    is_newer = F.expr("coalesce(close_date > updated_at, false)")
    updates = {
        "price": F.when(is_newer, F.col("close")).otherwise(F.col("price")),
        "updated_at": F.greatest("updated_at", "close_date"),
        "refreshed": is_newer,
    }
    return (
        skewed_join(assets, closes, ["asset_id"])
        .withColumns(updates)
        .drop("close_date", "close")
    )


def refresh_asset_prices(bars: DataFrame, target_table: StoredTable) -> DataFrame:
    """Update the stored prices atomically and return the rows with their ``refreshed`` flag."""
    version = target_table.version
    return target_table.overwrite(
        with_market_prices(target_table.read(), bars), based_on=version
    )
