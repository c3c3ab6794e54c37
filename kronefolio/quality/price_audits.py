"""Audits of downloaded market prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.market.closes import IS_VALID_PRICE
from kronefolio.market.returns import MAX_LOG_RETURN, daily_returns


def price_feed_health(bars: DataFrame) -> DataFrame:
    """Return feed health metrics per symbol, to identify prices that should be downloaded again.

    Metrics include the number of bars without a valid close, the number of outlier returns (``jumps``) and the longest
    gap in days between closes. ``days_behind`` is the lag from the symbol's last close to the latest bar in the feed.
    """
    bar_counts = bars.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.expr(f"count(*) - count_if({IS_VALID_PRICE}) AS unusable_bars"),
    )
    returns_by_symbol = daily_returns(bars).groupBy("symbol")
    close_stats = returns_by_symbol.agg(
        F.count("*").alias("priced_days"),
        F.count_if(F.abs("log_return") > MAX_LOG_RETURN).alias("jumps"),
        F.expr("max(datediff(date, previous_date) - 1) AS longest_gap_days"),
        F.max("date").alias("last_close_date"),
    )
    latest_bar_date = bars.select(F.max("ts").cast("date")).scalar()
    return (
        bar_counts.join(close_stats, "symbol", "left")
        .fillna(0, ["priced_days", "jumps"])
        .withColumn("days_behind", F.datediff(latest_bar_date, "last_close_date"))
    )
