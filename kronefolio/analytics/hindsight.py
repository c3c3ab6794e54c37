"""Monthly return attribution and strategy backtesting on historical prices.

Trades and price bars are first aggregated by month, so rows per asset are bounded by the number of strategies
and months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kronefolio.analytics.holdings import valued_holdings
from kronefolio.functions.money import LUMP_SUM_SENTINEL, to_base_currency
from kronefolio.market.closes import latest_closes
from kronefolio.models.portfolio import Portfolio
from kronefolio.models.staging import RATE_COLUMNS
from kronefolio.operators.joins import lookup, skewed_join
from kronefolio.operators.timeseries import MONTH, carry_forward, cumulative_window
from kronefolio.operators.totals import sum_measures
from kronefolio.schemas import HOLDING_KEY
from kronefolio.sinks.scratch import materialize

# Effects within this tolerance of zero are treated as floating-point noise.
_EFFECT_TOLERANCE = 1e-9


def return_attribution(portfolio: Portfolio, bars: DataFrame) -> DataFrame:
    """Attribute each strategy's monthly excess return over the portfolio to asset groups (Brinson and Fachler, 1985).

    ``allocation_effect`` comes from differences in group weights, and ``selection_effect`` from asset selection within
    a group. Returns are based on start-of-month quantities; lump sums and oversold holdings are excluded.
    """
    next_price = F.lead("unit_price").over(
        Window.partitionBy("asset_name").orderBy("month")
    )
    prices = _unit_prices(portfolio, bars, days_before=1).withColumn(
        "closing_price", next_price
    )
    holdings = _opening_quantities(portfolio).join(prices, ["asset_name", "month"])
    values = holdings.filter(
        "quantity > 0 AND unit_price > 0 AND closing_price > 0"
    ).withColumns(
        {
            "opening": F.expr("quantity * unit_price"),
            "closing": F.expr("quantity * closing_price"),
        }
    )
    segments = materialize(
        sum_measures(
            values, ["strategy_name", "month", "main_group"], ["opening", "closing"]
        ),
        "cells",
    )

    opening_total, closing_total = (
        F.sum(name).over(Window.partitionBy("month")) for name in ("opening", "closing")
    )
    benchmark = sum_measures(
        segments, ["month", "main_group"], ["opening", "closing"]
    ).select(
        "month",
        "main_group",
        (F.col("opening") / opening_total).alias("portfolio_weight"),
        F.expr("closing / opening AS group_growth"),
        (closing_total / opening_total).alias("growth"),
    )
    strategy_totals = segments.groupBy("strategy_name", "month").agg(
        F.sum("opening").alias("total")
    )
    joined = strategy_totals.join(benchmark, "month").join(
        segments, ["strategy_name", "month", "main_group"], "left"
    )
    effects = {
        "allocation_effect": F.expr(
            "(weight - portfolio_weight) * (group_growth - growth)"
        ),
        "selection_effect": F.expr("weight * (closing / opening - group_growth)"),
    }
    return joined.withColumn("weight", F.expr("zeroifnull(opening / total)")).select(
        *("strategy_name", "month", "main_group", "weight", "portfolio_weight"),
        *(
            F.when(F.abs(effect) > _EFFECT_TOLERANCE, effect).otherwise(0.0).alias(name)
            for name, effect in effects.items()
        ),
    )


def backtest_savings_plan(
    portfolio: Portfolio, bars: DataFrame, payment: float = 1000.0
) -> DataFrame:
    """Backtest investing ``payment`` NOK at each strategy's current weights on the first of every month.

    ``held_value`` is the buy-and-hold value, and ``rebalanced_value`` the value with monthly rebalancing.
    An asset is included once it has a price. Months without valid FX rates are skipped.
    """
    prices = _unit_prices(portfolio, bars, days_before=0).filter(
        "usdnok > 0 AND nokkrw > 0"
    )
    targets = valued_holdings(portfolio.trades, portfolio.current_assets).join(
        prices, "asset_name"
    )
    targets = materialize(
        targets.selectExpr(*HOLDING_KEY, "month AS date", "balance", "unit_price"),
        "targets",
    )
    grain = ["strategy_name", "date"]
    totals = materialize(
        targets.groupBy(*grain).agg(F.sum("balance").alias("total")), "mix-totals"
    )
    units_per_nok = F.expr("balance / total / unit_price")
    prev_units_per_nok = F.lag(units_per_nok).over(
        Window.partitionBy(*HOLDING_KEY).orderBy("date")
    )
    measures = {
        "asset_count": F.lit(1),
        "held_value": payment
        * F.sum(units_per_nok).over(cumulative_window(HOLDING_KEY, "date"))
        * F.col("unit_price"),
        "factor": prev_units_per_nok * F.col("unit_price"),
    }
    monthly = sum_measures(
        skewed_join(targets, totals, grain).withColumns(measures), grain, list(measures)
    )
    running_window = cumulative_window(["strategy_name"], "date")
    # With rebalancing, each payment compounds by the growth factors of all subsequent months.
    return monthly.withColumn(
        "growth", F.product(F.coalesce("factor", F.lit(1.0))).over(running_window)
    ).select(
        *grain,
        "asset_count",
        F.sum(F.lit(float(payment))).over(running_window).alias("paid_in"),
        "held_value",
        (
            payment * F.col("growth") * F.sum(1 / F.col("growth")).over(running_window)
        ).alias("rebalanced_value"),
    )


def _unit_prices(portfolio: Portfolio, bars: DataFrame, days_before: int) -> DataFrame:
    """Return each asset's latest close in NOK as of ``days_before`` days before the start of each ``month``.

    Months whose as-of date is missing from the FX calendar are dropped.
    """
    closes = latest_closes(bars, _next_month(F.date_add("date", days_before - 1))).drop(
        "date"
    )
    filled = carry_forward(
        closes, ["symbol"], "month", MONTH, until=_month_after_rates(portfolio)
    )
    with_rates = filled.withColumn("date", F.date_sub("month", days_before)).join(
        F.broadcast(portfolio.stg_fx), "date"
    )
    assets = portfolio.current_assets.selectExpr(
        "asset_name", "asset_id AS symbol", "currency", "main_group"
    )
    prices = lookup(
        assets, materialize(with_rates, "monthly-closes"), ["symbol"], "inner"
    )
    return prices.select(
        "asset_name",
        "main_group",
        "month",
        *RATE_COLUMNS,
        to_base_currency("close").alias("unit_price"),
    )


def _opening_quantities(portfolio: Portfolio) -> DataFrame:
    unit_trades = portfolio.trades.filter(F.col("amounts") != LUMP_SUM_SENTINEL)
    monthly_deltas = sum_measures(
        unit_trades, [*HOLDING_KEY, _next_month(F.col("date"))], ["amounts"]
    )
    quantities = monthly_deltas.withColumn(
        "quantity", F.sum("amounts").over(cumulative_window(HOLDING_KEY, "month"))
    )
    return carry_forward(
        quantities, HOLDING_KEY, "month", MONTH, until=_month_after_rates(portfolio)
    )


def _next_month(date_col: Column) -> Column:
    return F.add_months(F.trunc(date_col, "month"), 1).alias("month")


def _month_after_rates(portfolio: Portfolio) -> Column:
    return portfolio.fx_rates.select(_next_month(F.max("date"))).scalar()
