"""Monthly cash flows and money-weighted returns."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kronefolio.functions.aggregates import flow_totals
from kronefolio.functions.money import LUMP_SUM_SENTINEL, market_value
from kronefolio.models.portfolio import Portfolio
from kronefolio.operators.columns import evaluate_once
from kronefolio.operators.timeseries import (
    MONTH,
    align_to_calendar,
    date_spine,
    cumulative_window,
)
from kronefolio.sinks.scratch import materialize

# Bisection bounds and tolerance for the annualized money-weighted return.
MIN_RATE = -0.99
MAX_RATE = 10.0
RATE_PRECISION = 1e-7


def monthly_cash_flows(stg_transactions: DataFrame) -> DataFrame:
    """Compute NOK inflows, outflows and cumulative ``invested`` capital per strategy and month, filling any gaps."""
    monthly = stg_transactions.groupBy(
        "strategy_name", F.trunc("date", "month").alias("month")
    ).agg(*flow_totals(market_value("amounts", "price"), "paid_in", "paid_out"))
    monthly = materialize(monthly, "monthly-flows")
    gap_filled = align_to_calendar(
        date_spine(monthly, ["strategy_name"], "month", MONTH), monthly
    ).fillna(0)
    invested = F.sum(F.expr("paid_in - paid_out")).over(
        cumulative_window(["strategy_name"], "month")
    )
    return gap_filled.withColumn("invested", invested)


def money_weighted_return(portfolio: Portfolio) -> DataFrame:
    """Compute each asset's annualized internal rate of return (XIRR) from its cash flows and current balance.

    Flows are netted per day, so each asset's array is bounded by the number of days, and the rate is solved by
    bisection within a single row. It is ``solvable`` if the residuals at the two rate bounds have opposite signs.
    """
    as_of_date = portfolio.trades.select(F.max("date")).scalar()
    assets = (
        portfolio.stg_transactions.filter(
            F.isnotnull("price") & (F.col("amounts") != LUMP_SUM_SENTINEL)
        )
        .groupBy("asset_name", "date")
        .agg(
            F.expr("count(*) AS trades"),
            F.expr("sum(amounts) AS units"),
            F.expr("sum(price * amounts) AS paid"),
        )
        .withColumn("years", F.datediff(as_of_date, "date") / 365)
        .groupBy("asset_name")
        .agg(
            F.expr("sum(trades) AS trade_count"),
            F.expr("sum(paid) AS purchase_sum"),
            F.expr("sum(units) AS units"),
            F.expr("sort_array(collect_list(struct(years, paid))) AS flows"),
        )
        .join(
            portfolio.current_assets.select("asset_name", "price_nok").dropna(),
            "asset_name",
        )
        .withColumn("balance", F.expr("price_nok * units"))
    )
    signs = F.struct(
        _residual_sign(F.lit(MIN_RATE)).alias("low"),
        _residual_sign(F.lit(MAX_RATE)).alias("high"),
    )
    is_solvable = F.expr("signs.low * signs.high < 0")
    return evaluate_once(assets, "signs", signs).select(
        "asset_name",
        "trade_count",
        "purchase_sum",
        "balance",
        is_solvable.alias("solvable"),
        F.when(is_solvable, _bisect(F.col("signs.low"))).alias("annual_rate"),
    )


def _residual_sign(rate: Column) -> Column:
    """Return the sign of the balance minus the future value of the cash flows at ``rate``."""
    future_value = F.aggregate(
        "flows",
        F.lit(0.0),
        lambda acc, flow: acc + flow["paid"] * F.pow(1 + rate, flow["years"]),
    )
    return F.signum(F.col("balance") - future_value)


def _bisect(lower_bound_sign: Column) -> Column:
    """Find the root by bisection, advancing from ``MIN_RATE`` by each halved step that keeps the residual's sign."""
    span = MAX_RATE - MIN_RATE
    steps = [
        span / 2**i for i in range(1, math.ceil(math.log2(span / RATE_PRECISION)) + 1)
    ]
    return F.aggregate(
        F.lit(steps),
        F.lit(MIN_RATE),
        lambda rate, step: F.when(
            _residual_sign(rate + step) == lower_bound_sign, rate + step
        ).otherwise(rate),
        lambda rate: rate + steps[-1] / 2,
    )
