"""Strategy performance metrics from daily values. Window partitions are bounded at one row per strategy per day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kronefolio.functions.money import MIN_AMOUNT
from kronefolio.operators.timeseries import cumulative_window

_STRATEGY_KEY = ["strategy_name"]

# Tolerance for comparing index levels and drawdowns when selecting peak, trough and recovery dates.
_TIE_TOLERANCE = 1e-9


def daily_factors(daily_values: DataFrame) -> DataFrame:
    """Compute the daily growth ``factor`` of the opening balance due to market movements.

    A day is ``active`` if the balance is at least ``MIN_AMOUNT`` before and after the gain; other days have factor 1.
    """
    opening_balance = F.lag("balance").over(
        Window.partitionBy(_STRATEGY_KEY).orderBy("date")
    )
    is_active = (F.least("opening", F.expr("opening + gain")) >= MIN_AMOUNT).eqNullSafe(
        True
    )
    return (
        daily_values.withColumn("opening", opening_balance)
        .withColumn("active", is_active)
        .selectExpr(
            "strategy_name",
            "date",
            "active",
            "IF(active, 1 + gain / opening, 1) AS factor",
        )
    )


def time_weighted_return(daily_values: DataFrame) -> DataFrame:
    """Compute each strategy's monthly return and cumulative ``growth``, excluding the effect of cash flows."""
    return (
        daily_factors(daily_values)
        .groupBy("strategy_name", F.trunc("date", "month").alias("month"))
        .agg(
            F.count_if("active").cast("int").alias("active_days"),
            F.product("factor").alias("factor"),
        )
        .withColumn(
            "growth",
            F.product("factor").over(cumulative_window(_STRATEGY_KEY, "month")),
        )
        .selectExpr(
            "strategy_name",
            "month",
            "active_days",
            "100 * (factor - 1) AS return_percentage",
            "growth",
        )
    )


def strategy_drawdown(daily_values: DataFrame) -> DataFrame:
    """Compute each strategy's maximum drawdown, with its peak, trough and recovery dates."""
    running_window = cumulative_window(_STRATEGY_KEY, "date")
    strategy_window = Window.partitionBy(_STRATEGY_KEY)
    is_trough = (F.col("max_drawdown") > _TIE_TOLERANCE) & (
        F.col("drawdown") >= F.col("max_drawdown") - _TIE_TOLERANCE
    )
    drawdowns = (
        daily_factors(daily_values)
        .withColumn("index", F.product("factor").over(running_window))
        .withColumn("peak", F.max("index").over(running_window))
        .withColumn("drawdown", F.expr("1 - index / peak"))
        .withColumn("max_drawdown", F.max("drawdown").over(strategy_window))
        .withColumn(
            "trough",
            F.min(F.when(is_trough, F.struct("date", "peak", "max_drawdown"))).over(
                strategy_window
            ),
        )
    )

    def first_date_at_peak(predicate: str) -> Column:
        return F.min(
            F.when(
                F.expr(predicate)
                & (F.col("index") >= F.col("trough.peak") - _TIE_TOLERANCE),
                F.col("date"),
            )
        )

    return drawdowns.groupBy(_STRATEGY_KEY).agg(
        F.expr("coalesce(max(trough.max_drawdown), 0) AS max_drawdown"),
        first_date_at_peak("date <= trough.date").alias("peak_date"),
        F.expr("max(trough.date) AS trough_date"),
        first_date_at_peak("date > trough.date").alias("recovery_date"),
    )
