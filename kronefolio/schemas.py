"""Explicit schemas for the source tables. Nothing in the library infers a schema from data."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRADES = StructType(
    [
        StructField("date", DateType(), nullable=False),
        StructField("asset_name", StringType()),
        StructField("asset_id", StringType()),
        StructField("price", DoubleType(), nullable=False),
        StructField("currency", StringType(), nullable=False),
        StructField("amounts", LongType(), nullable=False),
        StructField("strategy_name", StringType(), nullable=False),
        StructField("strategy_details", StringType()),
        StructField("version", LongType()),
    ]
)

ASSETS = StructType(
    [
        StructField("asset_name", StringType()),
        StructField("asset_id", StringType()),
        StructField("main_group", StringType(), nullable=False),
        StructField("sub_group", StringType()),
        StructField("sector", StringType()),
        StructField("region", StringType()),
        StructField("sub_region", StringType()),
        StructField("price", DoubleType(), nullable=False),
        StructField("currency", StringType(), nullable=False),
        StructField("updated_at", DateType(), nullable=False),
    ]
)

STRATEGIES = StructType([StructField("name", StringType())])

# The two rates are quoted in opposite directions: NOK per USD, but KRW per NOK.
FX_RATES = StructType(
    [
        StructField("date", DateType(), nullable=False),
        StructField("usdnok", DoubleType(), nullable=False),
        StructField("nokkrw", DoubleType(), nullable=False),
    ]
)

TRADE_SHEET = StructType(
    [
        StructField("sheet_id", LongType(), nullable=False),
        StructField("exported_on", DateType(), nullable=False),
        StructField("row_no", LongType(), nullable=False),
        *(StructField(name, StringType()) for name in TRADES.names),
    ]
)

TRADE_RECORDS = StructType(
    [
        StructField("record_id", LongType(), nullable=False),
        StructField("load_id", LongType(), nullable=False),
        StructField("body", StringType()),
    ]
)

ASSET_SHEET_FILES = StructType(
    [
        StructField("file_id", LongType(), nullable=False),
        StructField("exported_at", TimestampNTZType(), nullable=False),
        StructField("body", StringType()),
    ]
)

RATE_FEED = StructType(
    [
        StructField("doc_id", LongType(), nullable=False),
        StructField("feed", StringType(), nullable=False),
        StructField("fetched_at", TimestampNTZType(), nullable=False),
        StructField("body", StringType()),
    ]
)

PRICE_BARS = StructType(
    [
        StructField("symbol", StringType(), nullable=False),
        StructField("ts", TimestampNTZType(), nullable=False),
        StructField("close", DoubleType()),
    ]
)

PRICE_REQUESTS = StructType(
    [
        StructField("request_id", LongType(), nullable=False),
        StructField("symbol", StringType()),
        StructField("date_str", StringType()),
    ]
)

SOURCES = {
    "trades": TRADES,
    "assets": ASSETS,
    "strategies": STRATEGIES,
    "fx_rates": FX_RATES,
    "trade_sheet": TRADE_SHEET,
    "trade_records": TRADE_RECORDS,
    "asset_sheet_files": ASSET_SHEET_FILES,
    "rate_feed": RATE_FEED,
    "price_bars": PRICE_BARS,
    "price_requests": PRICE_REQUESTS,
}

TRADE_KEY = ("date", "asset_name", "price", "amounts")
EXPORT_KEY = ("sheet_id", "exported_on")
POSITION_KEY = ("asset_name", "strategy_name", "strategy_details")
HOLDING_KEY = ("strategy_name", "asset_name")
CLASSIFICATION = ("main_group", "sub_group", "sector", "region", "sub_region")


def required_columns(schema: StructType) -> list[str]:
    """Return the names of the non-nullable columns."""
    return [field.name for field in schema if not field.nullable]
