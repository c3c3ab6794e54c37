"""Daily returns and derived statistics."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kronefolio.market.closes import daily_closes

TRADING_DAYS = 252

# Returns beyond these limits are more likely to be data quality issues than real market moves.
MAX_GAP_DAYS = 7
MAX_LOG_RETURN = 0.5

# Minimum number of observations needed to estimate a correlation or regression.
MIN_RETURNS = 60


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute log returns between consecutive daily closes. ``usable`` is false for long gaps and outliers."""
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    returns = daily_closes(bars).withColumns(
        {
            "previous_date": F.lag("date").over(symbol_window),
            "log_return": F.log(F.col("close") / F.lag("close").over(symbol_window)),
        }
    )
    is_usable = (F.datediff("date", "previous_date") <= MAX_GAP_DAYS) & (
        F.abs("log_return") <= MAX_LOG_RETURN
    )
    return returns.withColumn("usable", is_usable.eqNullSafe(True))


def usable_returns(bars: DataFrame) -> DataFrame:
    """Select ``symbol``, ``date`` and ``log_return`` for usable returns. All statistics take this as input."""
    return (
        daily_returns(bars).filter("usable").selectExpr("symbol", "date", "log_return")
    )


def return_series(returns: DataFrame, min_returns: int = 1) -> DataFrame:
    """Collect each symbol's ``returns`` and ``days`` (since the Unix epoch) into parallel arrays.

    Array size is bounded by the number of calendar days.
    """
    array_aggs = F.collect_list(F.unix_date("date")).alias("days"), F.collect_list(
        "log_return"
    ).alias("returns")
    return (
        returns.groupBy("symbol").agg(*array_aggs).filter(F.size("days") >= min_returns)
    )


def annualise(daily_stddev: Column) -> Column:
    """Annualise a daily standard deviation."""
    return daily_stddev * math.sqrt(TRADING_DAYS)


def has_variation(column: str) -> Column:
    """Check whether a column varies within a group, avoiding the rounding error of a ``variance > 0`` test."""
    return F.min(column) < F.max(column)


def rolling_volatility(
    returns: DataFrame, window_days: int = 90, min_returns: int = 20
) -> DataFrame:
    """Compute annualised volatility and cumulative growth over a trailing window of calendar days.

    Spark re-aggregates a sliding frame for every row, so rolling sums are computed as the difference of two
    cumulative sums instead. This stays accurate because returns are small and centred near zero.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    cumulative_window = symbol_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lagged_window = symbol_window.rangeBetween(Window.unboundedPreceding, -window_days)

    def rolling_sum(value: Column) -> Column:
        return F.sum(value).over(cumulative_window) - F.coalesce(
            F.sum(value).over(lagged_window), F.lit(0)
        )

    value = F.col("log_return")
    rolling_sums = {
        "return_count": rolling_sum(F.lit(1)),
        "total": rolling_sum(value),
        "squares": rolling_sum(value * value),
    }
    variance = F.expr(
        "try_divide(greatest(squares - total * total / return_count, 0), return_count - 1)"
    )
    has_min_returns = F.col("return_count") >= min_returns
    return (
        returns.withColumn("day", F.unix_date("date"))
        .withColumns(rolling_sums)
        .select(
            "symbol",
            "date",
            "return_count",
            F.when(has_min_returns, annualise(F.sqrt(variance))).alias("volatility"),
            F.when(has_min_returns, F.exp("total")).alias("growth"),
        )
    )


def market_sensitivity(returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Regress each symbol's returns on the equal-weighted market return, and compute the symbol's ``volatility``."""
    market_returns = returns.groupBy("date").agg(F.avg("log_return").alias("market"))
    market_varies = has_variation("market")
    # Safe to broadcast: market returns have only one row per day.
    return (
        returns.join(F.broadcast(market_returns), "date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.when(market_varies, F.regr_intercept("log_return", "market")).alias(
                "alpha"
            ),
            F.when(market_varies, F.regr_slope("log_return", "market")).alias("beta"),
            F.when(
                market_varies & has_variation("log_return"),
                F.regr_r2("log_return", "market"),
            ).alias("r_squared"),
            annualise(F.stddev_samp("log_return")).alias("volatility"),
        )
        .filter(F.col("return_count") >= min_returns)
    )
