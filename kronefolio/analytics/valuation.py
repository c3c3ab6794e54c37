"""Historical portfolio valuation using point-in-time prices and FX rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kronefolio.functions.money import (
    BASE_CURRENCY,
    FOREIGN_CURRENCIES,
    LUMP_SUM_SENTINEL,
    to_base_currency,
)
from kronefolio.market.closes import daily_closes, latest_closes
from kronefolio.models.portfolio import Portfolio
from kronefolio.models.staging import RATE_COLUMNS, join_trade_date_rate
from kronefolio.operators.joins import skewed_join
from kronefolio.operators.timeseries import (
    MONTH,
    align_to_calendar,
    carry_forward,
    date_bounds,
    forward_fill,
    cumulative_window,
)
from kronefolio.operators.totals import sum_measures
from kronefolio.schemas import HOLDING_KEY

_EXPOSURE_KEY = ("symbol", "strategy_name", "currency")


def month_end_holdings(portfolio: Portfolio, bars: DataFrame) -> DataFrame:
    """Return quantity, cost and value per asset for each month end with a nonzero holding, excluding lump sums.

    ``balance`` is null when no closing price or FX rate is available.
    """
    month = F.trunc("date", "month").alias("month")
    monthly_totals = (
        portfolio.stg_transactions.filter(
            F.isnotnull("asset_name") & (F.col("amounts") != LUMP_SUM_SENTINEL)
        )
        .groupBy("asset_name", month)
        .agg(
            F.expr("sum(amounts) AS quantity"),
            F.expr("sum(price * amounts) AS purchase_sum"),
        )
    )
    closes = skewed_join(
        _listings(portfolio),
        latest_closes(bars, month).drop("date"),
        ["symbol"],
        "inner",
    )
    events = monthly_totals.join(closes, ["asset_name", "month"], "full")
    cumulative = forward_fill(
        events, ["close", "currency"], order="month", by=["asset_name"]
    ).withColumns(
        {
            name: F.sum(name).over(cumulative_window(["asset_name"], "month"))
            for name in ("quantity", "purchase_sum")
        }
    )
    last_month = portfolio.trades.select(F.trunc(F.max("date"), "month")).scalar()
    holdings = carry_forward(
        cumulative, ["asset_name"], "month", MONTH, until=last_month
    ).filter("quantity <> 0")
    rate_date = F.least(
        F.last_day("month"), portfolio.fx_rates.select(F.max("date")).scalar()
    )
    return join_trade_date_rate(
        holdings.withColumn("date", rate_date), portfolio.stg_fx
    ).select(
        "asset_name",
        F.last_day("month").alias("month_end"),
        "quantity",
        "purchase_sum",
        to_base_currency(F.expr("quantity * close")).alias("balance"),
    )


def daily_strategy_value(portfolio: Portfolio, bars: DataFrame) -> DataFrame:
    """Return each strategy's market value (``balance``) for every FX calendar date since its first trade.

    ``gain`` is the price and FX P&L on the previous day's holdings, so it excludes cash flows.
    Unlisted assets and lump sums are excluded.

    Only one row per holding and trade date is shuffled, along with one array of closes per symbol.
    Daily holding rows far outnumber trades, so they are exploded and aggregated within the same task.
    """
    first_day, last_day = (
        F.lit(day).cast("date") for day in date_bounds(portfolio.fx_rates).first()
    )
    eligible_trades = portfolio.trades.filter(
        (F.col("amounts") != LUMP_SUM_SENTINEL) & (F.col("date") <= last_day)
    )
    deltas = eligible_trades.select(
        *HOLDING_KEY, F.greatest("date", first_day).alias("moved_on"), "amounts"
    )
    # Netting limits skew: an asset has at most one row per strategy and date, regardless of trade volume.
    net_deltas = sum_measures(deltas, [*HOLDING_KEY, "moved_on"], ["amounts"]).join(
        _listings(portfolio), "asset_name"
    )
    holding_bounds = date_bounds(deltas, HOLDING_KEY, "moved_on").join(
        _listings(portfolio), "asset_name", "semi"
    )

    spans = _quantity_spans(
        net_deltas.filter(F.col("currency").isin(BASE_CURRENCY, *FOREIGN_CURRENCIES)),
        last_day,
    )
    closes = _daily_close_arrays(bars, first_day, last_day)
    daily_values = _convert_to_nok(
        _daily_totals(spans.join(closes.hint("merge"), "symbol")), portfolio.stg_fx
    )
    date_spine = date_bounds(holding_bounds, ["strategy_name"], "lo").select(
        "strategy_name", F.explode(F.sequence("lo", last_day)).alias("date")
    )
    return align_to_calendar(date_spine, daily_values).fillna(0.0)


def _listings(portfolio: Portfolio) -> DataFrame:
    return portfolio.current_assets.selectExpr(
        "asset_name", "asset_id AS symbol", "currency"
    )


def _quantity_spans(net_deltas: DataFrame, last_day: Column) -> DataFrame:
    """Return the date ranges over which a strategy held a constant quantity of a symbol.

    Repartitioning by symbol lets the aggregation, the window and the later join to closes share one shuffle.
    """
    changes = (
        net_deltas.repartition("symbol")
        .groupBy(*_EXPOSURE_KEY, "moved_on")
        .agg(F.sum("amounts").alias("change"))
    )
    span_end = F.date_sub(
        F.lead("moved_on").over(Window.partitionBy(*_EXPOSURE_KEY).orderBy("moved_on")),
        1,
    )
    quantity = F.sum("change").over(cumulative_window(_EXPOSURE_KEY, "moved_on"))
    # A zero-quantity span can only have a gain on its first day.
    held_through = F.when(quantity == 0, F.col("moved_on")).otherwise(
        F.coalesce(span_end, last_day)
    )
    return changes.withColumns({"quantity": quantity, "held_through": held_through})


def _daily_close_arrays(
    bars: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Collect each symbol's forward-filled daily closes into a date-ordered array starting at ``since``."""
    filled = carry_forward(daily_closes(bars), by=["symbol"], until=last_day).filter(
        F.col("date") >= first_day
    )
    return filled.groupBy("symbol").agg(
        F.expr("min(date) AS since"),
        F.expr("sort_array(collect_list(struct(date, close))).close AS closes"),
    )


def _daily_totals(spans: DataFrame) -> DataFrame:
    """Aggregate market value, previous-day value and price P&L by strategy, currency and date."""
    days = spans.selectExpr(
        "*",
        "explode(sequence(datediff(moved_on, since), datediff(held_through, since))) AS nth",
    )
    priced_holdings = days.selectExpr(
        "strategy_name",
        "currency",
        "since + nth AS date",
        "quantity",
        "IF(since + nth = moved_on, quantity - change, quantity) AS quantity_before",
        "get(closes, nth) AS close",
        "get(closes, nth - 1) AS close_before",
    )
    return priced_holdings.groupBy("strategy_name", "currency", "date").agg(
        F.expr("sum(quantity * close) AS value"),
        F.expr("sum(quantity_before * close_before) AS value_before"),
        F.expr("sum(quantity_before * (close - close_before)) AS move"),
    )


def _convert_to_nok(totals: DataFrame, fx_calendar: DataFrame) -> DataFrame:
    prev_rates = {
        f"{rate}_before": F.lag(rate).over(Window.orderBy("date"))
        for rate in RATE_COLUMNS
    }
    unit = F.lit(1.0)
    return (
        join_trade_date_rate(totals, fx_calendar.withColumns(prev_rates))
        .withColumns(
            {
                "rate": to_base_currency(unit),
                "rate_before": to_base_currency(unit, "currency", *prev_rates),
            }
        )
        .groupBy("strategy_name", "date")
        .agg(
            F.expr("sum(value * rate) AS balance"),
            F.expr("sum(move * rate + value_before * (rate - rate_before)) AS gain"),
        )
    )
