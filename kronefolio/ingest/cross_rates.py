"""Derive the portfolio's two NOK cross rates from EUR-based quotes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kronefolio.sources.rate_feed import DOCUMENT_COLUMNS, parse_feed

CURRENCIES = ("USD", "NOK", "KRW")

# (base, quote) pairs: each rate is the price of the base currency in the quote currency.
PAIRS = {"usdnok": ("usd", "nok"), "nokkrw": ("nok", "krw")}


def pivot_rates(
    daily_quotes: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Pivot ``quotes`` into one column per currency, flagging days where all rates are present and positive.

    Duplicate quotes for a currency resolve to the last one. The pivot uses each row's array, so it needs no shuffle.
    """
    rates = {currency.lower(): _last_quote(currency) for currency in currencies}
    all_positive = F.expr(" AND ".join(f"`{name}` > 0" for name in rates))
    return (
        daily_quotes.withColumns(rates)
        .drop("quotes")
        .withColumn("complete", all_positive.eqNullSafe(True))
    )


def cross_rates(
    daily_rates: DataFrame, pairs: Mapping[str, tuple[str, str]] = PAIRS
) -> DataFrame:
    """Compute each pair's cross rate via EUR. Rates are null on incomplete days."""
    return daily_rates.withColumns(
        {
            name: F.when(F.col("complete"), (1 / F.col(base)) * F.col(quote))
            for name, (base, quote) in pairs.items()
        }
    )


def filter_complete_days(daily_rates: DataFrame) -> DataFrame:
    """Keep the days that have all the quotes needed to derive cross rates."""
    return daily_rates.filter("complete")


def parse_document_rates(documents: DataFrame) -> DataFrame:
    """Return cross rates per document and day. A document with no days keeps one row to report its ``problem``."""
    daily_quotes = parse_feed(documents).select(
        *DOCUMENT_COLUMNS, "problem", F.inline_outer("days")
    )
    return cross_rates(
        pivot_rates(daily_quotes.withColumn("quoted", F.expr("array_size(quotes) > 0")))
    )


def feed_cross_rates(documents: DataFrame) -> DataFrame:
    """Return cross rates for each day with quotes. Quotes are never combined across days or documents."""
    return parse_document_rates(documents).filter("quoted").drop("problem", "quoted")


def first_complete_day(daily_rates: DataFrame) -> DataFrame:
    """Return each document's first complete day in document order."""
    first = F.min(F.struct("day_pos", "date", *PAIRS))
    return (
        filter_complete_days(daily_rates)
        .groupBy(*DOCUMENT_COLUMNS)
        .agg(first.alias("day"))
        .selectExpr(*DOCUMENT_COLUMNS, "day.*")
    )


def latest_rates_per_date(candidate_rates: DataFrame) -> DataFrame:
    """Deduplicate by date, preferring the latest fetch, then the highest ``doc_id``, then the lowest ``day_pos``."""
    latest = F.max(
        F.struct(
            "fetched_at",
            "doc_id",
            (-F.col("day_pos")).alias("earliness"),
            "feed",
            *PAIRS,
        )
    )
    deduplicated = (
        candidate_rates.groupBy("date")
        .agg(latest.alias("offer"))
        .selectExpr("date", "offer.*")
    )
    return deduplicated.selectExpr("date", *PAIRS, *DOCUMENT_COLUMNS)


def _last_quote(currency: str) -> Column:
    return F.try_element_at(
        F.filter("quotes", lambda quote: quote["currency"] == currency), F.lit(-1)
    )["rate"]
