"""Conversion to NOK from every currency in the rate feed, not only the two in the rate table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.functions.money import BASE_CURRENCY
from kronefolio.operators.joins import skewed_join
from kronefolio.operators.timeseries import carry_forward
from kronefolio.sinks.scratch import materialize
from kronefolio.sources.rate_feed import read_rate_feed


def euro_rates(documents: DataFrame) -> DataFrame:
    """Return the latest positive quote per currency and date, joined with that date's ``nok_rate``. EUR has rate 1."""
    latest = F.max(F.struct("fetched_at", "doc_id", "day_pos", "quote_pos", "rate"))
    quotes = read_rate_feed(documents).filter("rate > 0 AND currency <> 'EUR'")
    daily_rates = materialize(
        quotes.groupBy("date", "currency").agg(latest["rate"].alias("rate")),
        "euro-rates",
    )
    nok_rates = daily_rates.filter(F.col("currency") == BASE_CURRENCY).selectExpr(
        "date", "rate AS nok_rate"
    )
    eur_rates = nok_rates.selectExpr("date", "'EUR' AS currency", "1d AS rate")
    # There is only one NOK rate per day, so the table is small enough to broadcast.
    return daily_rates.unionByName(eur_rates).join(F.broadcast(nok_rates), "date")


def trades_in_any_currency(
    trades: DataFrame, documents: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Convert trade prices to NOK using the latest rates as of the trade date, if at most ``max_age_days`` old.

    Currency codes are trimmed and uppercased. Trades in NOK need no conversion and have a null ``rate_date``.
    """
    foreign_rates = euro_rates(documents).filter(F.col("currency") != BASE_CURRENCY)
    filled_rates = carry_forward(
        foreign_rates, by=["currency"], until=F.date_add("date", max_age_days)
    )
    normalized = trades.selectExpr(
        "date",
        "asset_name",
        "strategy_name",
        "price",
        "upper(trim(currency)) AS currency",
        "amounts",
    )
    with_rates = skewed_join(
        normalized, materialize(filled_rates, "rate-calendar"), ["currency", "date"]
    )
    price_nok = F.when(F.col("currency") == BASE_CURRENCY, F.col("price")).otherwise(
        F.expr("price / rate * nok_rate")
    )
    return with_rates.select(
        *normalized.columns,
        F.col("as_of").alias("rate_date"),
        price_nok.alias("price_nok")
    )
