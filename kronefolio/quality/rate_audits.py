"""Audits of the FX rate table. Trades are aggregated by day before being joined to it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.functions.aggregates import sum_or_zero
from kronefolio.functions.money import (
    FOREIGN_CURRENCIES,
    market_value,
    to_base_currency,
)
from kronefolio.ingest.cross_rates import (
    filter_complete_days,
    feed_cross_rates,
    latest_rates_per_date,
)
from kronefolio.models.staging import stg_fx
from kronefolio.operators.timeseries import align_to_calendar, date_spine, forward_fill


def rate_gaps(fx_rates: DataFrame, trades: DataFrame) -> DataFrame:
    """Return gaps in the stored rates that include a weekday, with the number of foreign-currency trades in each."""
    stored_dates = fx_rates.select("date").distinct()
    calendar = align_to_calendar(
        date_spine(stored_dates), stored_dates.withColumn("last_stored", F.col("date"))
    )
    missing_dates = forward_fill(calendar, ["last_stored"]).filter("date > last_stored")
    return (
        missing_dates.join(
            _filter_foreign_currency(trades).groupBy("date").count(), "date", "left"
        )
        .groupBy("last_stored")
        .agg(
            F.min("date").alias("gap_start"),
            F.max("date").alias("gap_end"),
            F.count("*").cast("int").alias("missing_days"),
            F.count_if(F.weekday("date") < 5).cast("int").alias("missing_weekdays"),
            sum_or_zero("count").alias("foreign_trades"),
        )
        .filter("missing_weekdays > 0")
        .drop("last_stored")
    )


def stored_rate_drift(
    documents: DataFrame,
    fx_rates: DataFrame,
    trades: DataFrame,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return dates whose effective rates differ from the feed's latest, with the NOK cost impact of a correction."""
    feed_rates = latest_rates_per_date(
        filter_complete_days(feed_cross_rates(documents))
    ).selectExpr("date", "usdnok AS feed_usdnok", "nokkrw AS feed_nokkrw")
    has_usd_drift, has_krw_drift = (
        F.expr(f"abs(feed_{rate} - {rate})") > F.col(f"feed_{rate}") * tolerance
        for rate in ("usdnok", "nokkrw")
    )
    drifted_rates = (
        stg_fx(fx_rates).join(feed_rates, "date").filter(has_usd_drift | has_krw_drift)
    )
    daily_totals = (
        _filter_foreign_currency(trades)
        .groupBy("date", "currency")
        .agg(
            F.count("*").alias("trades"),
            F.sum(market_value("amounts", "price")).alias("value"),
        )
    )
    cost_change = to_base_currency(
        "value", usdnok="feed_usdnok", nokkrw="feed_nokkrw"
    ) - to_base_currency("value")
    return (
        drifted_rates.join(daily_totals, "date", "left")
        .groupBy(*drifted_rates.columns)
        .agg(
            sum_or_zero("trades").alias("foreign_trades"),
            sum_or_zero(cost_change).alias("cost_change"),
        )
    )


def _filter_foreign_currency(trades: DataFrame) -> DataFrame:
    return trades.filter(F.col("currency").isin(*FOREIGN_CURRENCIES))
