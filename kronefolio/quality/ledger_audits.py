"""Audits of individual trades and their reference tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.functions.money import (
    FOREIGN_CURRENCIES,
    LUMP_SUM_SENTINEL,
    to_base_currency,
)
from kronefolio.ingest.trade_sheets import valid_exports
from kronefolio.ingest.trade_sync import (
    CHANGE_KEY,
    with_change_key,
    detect_changes,
    parse_latest_exports,
)
from kronefolio.market.closes import daily_closes
from kronefolio.models.staging import join_trade_date_rate, stg_fx
from kronefolio.operators.joins import skewed_join, sparse_join
from kronefolio.operators.merge import union_all
from kronefolio.operators.timeseries import carry_forward, date_bounds
from kronefolio.quality.checks import check_unique, repeated_keys
from kronefolio.schemas import TRADE_KEY
from kronefolio.sinks.scratch import materialize, materialize_unless_small


def duplicate_reference_keys(
    fx_rates: DataFrame, strategies: DataFrame, assets: DataFrame
) -> DataFrame:
    """Return duplicate keys in the reference tables, which cause join fan-out."""
    reference_keys = [
        ("fx_rates", fx_rates, "date"),
        ("strategies", strategies, "name"),
        ("assets", assets, "asset_name"),
        ("assets", assets, "asset_id"),
    ]
    return union_all(
        repeated_keys(table.dropna(subset=column), [column]).selectExpr(
            f"'{relation}' AS relation",
            f"'{column}' AS column_name",
            f"CAST({column} AS STRING) AS key_value",
            "copies",
            "variants",
        )
        for relation, table, column in reference_keys
    )


def duplicate_trade_keys(trades: DataFrame) -> DataFrame:
    """Return duplicate trade keys. One variant indicates exact duplicates; more indicate conflicting rows.

    Most keys are unique, so the first pass shuffles only key hashes. Full rows are shuffled only for duplicate hashes.
    """
    hashed_trades = trades.withColumn("key_hash", F.xxhash64(*TRADE_KEY))
    duplicate_hashes = materialize_unless_small(
        check_unique(hashed_trades, "key_hash"), "repeated-hashes"
    )
    return repeated_keys(
        sparse_join(hashed_trades, duplicate_hashes, ["key_hash"], "semi"), TRADE_KEY
    )


def unconverted_trades(trades: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Return trades without a NOK price, with the ``cause``. They add quantity but no cost, which distorts profit."""
    rate_date_range = date_bounds(fx_rates).select(F.struct("lo", "hi")).scalar()
    cause = (
        F.when(~F.col("currency").isin(*FOREIGN_CURRENCIES), "unknown_currency")
        .when(F.expr("span.lo IS NULL"), "no_rates")
        .when(F.expr("date < span.lo"), "before_first_rate")
        .when(F.expr("date > span.hi"), "after_last_rate")
        .otherwise("zero_rate")
    )
    unconverted = join_trade_date_rate(trades, stg_fx(fx_rates)).filter(
        to_base_currency().isNull()
    )
    return (
        unconverted.withColumn("span", rate_date_range)
        .withColumn("cause", cause)
        .selectExpr(*trades.columns, "cause")
    )


def off_market_trades(
    trades: DataFrame,
    bars: DataFrame,
    min_ratio: float = 0.8,
    max_ratio: float = 1.25,
    max_age_days: int = 7,
) -> DataFrame:
    """Return trades whose ratio of price to the symbol's latest close is below ``min_ratio`` or above ``max_ratio``.

    Lump sums and trades with no close in the ``max_age_days`` up to the trade date are skipped.
    """
    closes = carry_forward(
        daily_closes(bars), by=["symbol"], until=F.date_add("date", max_age_days)
    ).selectExpr("symbol AS asset_id", "date", "as_of AS close_date", "close")
    eligible_trades = trades.filter(
        F.isnotnull("asset_id") & (F.col("amounts") != LUMP_SUM_SENTINEL)
    ).selectExpr("date", "asset_name", "asset_id", "strategy_name", "price", "amounts")
    joined = skewed_join(
        eligible_trades,
        materialize(closes, "recent-closes"),
        ["asset_id", "date"],
        "inner",
    )
    return joined.withColumn("ratio", F.expr("price / close")).filter(
        ~F.col("ratio").between(min_ratio, max_ratio)
    )


def edited_trade_keys(sheets: DataFrame, trades: DataFrame) -> DataFrame:
    """Find stored trades that a sync would leave as stale duplicates after a price or quantity correction.

    Such an edit changes the key, so the sheet row is classified as new. It is paired with stored trades that have the
    same date, asset and strategy, match no sheet row, and differ from it in either price or quantity but not both.
    """
    join_keys = ["date", "asset_name", "strategy_name"]
    parsed_rows = parse_latest_exports(sheets)
    new_rows = detect_changes(valid_exports(parsed_rows), trades).filter(
        "change_kind = 'new' AND asset_name IS NOT NULL"
    )
    edits = materialize(
        new_rows.selectExpr("sheet_id", "row_no", *join_keys, "price", "amounts"),
        "new-rows",
    )

    candidate_trades = (
        sparse_join(trades, edits, join_keys, "semi")
        .groupBy(*join_keys, "price", "amounts")
        .count()
    )
    sheet_keys = (
        with_change_key(parsed_rows.filter("bad_column IS NULL"))
        .select(*CHANGE_KEY)
        .distinct()
    )
    unmatched_trades = (
        with_change_key(candidate_trades)
        .join(sheet_keys, list(CHANGE_KEY), "anti")
        .selectExpr(
            *join_keys,
            "price AS stored_price",
            "amounts AS stored_amounts",
            "count AS stored_rows",
        )
    )
    # Join on the unchanged price or quantity as well, to avoid a cross product on days with many trades.
    pairs = skewed_join(
        _explode_partial_keys(edits, "price", "amounts"),
        _explode_partial_keys(unmatched_trades, "stored_price", "stored_amounts"),
        [*join_keys, "half"],
        "inner",
    )
    return pairs.drop("half")


def _explode_partial_keys(
    df: DataFrame, price_column: str, amounts_column: str
) -> DataFrame:
    price_key = f"struct({price_column} AS price, CAST(NULL AS BIGINT) AS amounts)"
    amounts_key = f"struct(CAST(NULL AS DOUBLE) AS price, {amounts_column} AS amounts)"
    return df.withColumn("half", F.expr(f"explode(array({price_key}, {amounts_key}))"))
