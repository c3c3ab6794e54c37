"""Aggregate raw price bars to one close per symbol and day.

The daily close comes from the day's earliest bar, with timestamp ties broken by lowest close. Selecting it with an
aggregation reduces the bars map-side before the shuffle, however many a symbol has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kronefolio.functions.text import parse_date
from kronefolio.operators.joins import skewed_join
from kronefolio.operators.timeseries import carry_forward

# Spark orders NaN above infinity, so this excludes both.
IS_VALID_PRICE = "close > 0 AND close < double('infinity')"


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a finite, positive close and add a ``date`` column."""
    return _with_date(bars).filter(IS_VALID_PRICE)


def select_daily_bars(dated_bars: DataFrame) -> DataFrame:
    """Select the earliest bar per symbol and day, breaking ties by lowest close."""
    first_bar = F.min(F.struct("ts", "close"))
    return (
        dated_bars.groupBy("symbol", "date")
        .agg(first_bar.alias("bar"))
        .selectExpr("symbol", "date", "bar.*")
    )


def daily_closes(bars: DataFrame) -> DataFrame:
    """Return ``symbol``, ``date`` and ``close`` for each day on which a symbol has a valid price."""
    return select_daily_bars(filter_valid_bars(bars)).drop("ts")


def latest_closes(bars: DataFrame, *periods: Column) -> DataFrame:
    """Return each symbol's latest daily close, overall or per period, using a single aggregation."""
    sort_key = F.expr("struct(-unix_date(date) AS age, ts, close, date)")
    latest_bars = (
        filter_valid_bars(bars)
        .groupBy("symbol", *periods)
        .agg(F.min(sort_key).alias("bar"))
    )
    return latest_bars.selectExpr("*", "bar.date", "bar.close").drop("bar")


def fill_price_calendar(bars: DataFrame) -> DataFrame:
    """Forward-fill each symbol's daily closes between its first and last dates, adding each close's age in days."""
    filled = carry_forward(daily_closes(bars), by=["symbol"])
    return filled.selectExpr(
        "symbol", "date", "close", "datediff(date, as_of) AS age_days"
    )


def closing_prices(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Look up the close for each request's exact date, never falling back to another day's price.

    ``status`` is ``ok``, ``no_data`` or ``bad_request``. Prices are reported as received, so zero is a valid result.
    """
    parsed = requests.select(
        "request_id", "symbol", parse_date(F.col("date_str"), "-").alias("date")
    )
    join_keys = ["symbol", "date"]
    priced_bars = _with_date(bars).filter("close IS NOT NULL AND NOT isnan(close)")
    requested_bars = skewed_join(
        priced_bars, parsed.select(*join_keys).distinct(), join_keys, "semi"
    )
    status = (
        F.when(F.isnull("symbol") | F.isnull("date"), "bad_request")
        .when(F.isnull("close"), "no_data")
        .otherwise("ok")
    )
    return skewed_join(
        parsed, select_daily_bars(requested_bars).drop("ts"), join_keys
    ).withColumn("status", status)


def _with_date(bars: DataFrame) -> DataFrame:
    return bars.selectExpr("symbol", "CAST(ts AS DATE) AS date", "ts", "close")
