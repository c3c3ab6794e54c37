"""Aggregate measures built from sums, counts and min/max, so Spark can partially aggregate before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kronefolio.functions.money import LUMP_SUM_SENTINEL, as_column, market_value


def has_lump_sum(quantity: Column | str) -> Column:
    """Check whether any row in the group has the lump-sum sentinel."""
    return F.count_if(as_column(quantity) == LUMP_SUM_SENTINEL) > 0


def net_quantity(quantity: Column | str) -> Column:
    """Return the net units held, or the lump-sum sentinel if the group contains a lump sum."""
    return F.when(has_lump_sum(quantity), LUMP_SUM_SENTINEL).otherwise(F.sum(quantity))


def net_cost(price: Column | str, quantity: Column | str) -> Column:
    """Return purchase costs minus sale proceeds, ignoring trades with a null price."""
    return F.sum(market_value(quantity, price))


def asset_average_price(cost: Column | str, quantity: Column | str) -> Column:
    """Return the net cost per unit held, or null for lump sums or a zero net quantity."""
    return F.when(~has_lump_sum(quantity), F.try_divide(F.sum(cost), F.sum(quantity)))


def position_average_price(price: Column | str, quantity: Column | str) -> Column:
    """Return the quantity-weighted average trade price, or null for lump sums or a zero net quantity."""
    return asset_average_price(as_column(price) * as_column(quantity), quantity)


def strategy_average_price(cost: Column | str, quantity: Column | str) -> Column:
    """Return the quantity-weighted average of total position costs. This is not a unit price."""
    return position_average_price(cost, quantity)


def asset_balance(balance: Column | str, quantity: Column | str) -> Column:
    """Aggregate an asset's value across its positions.

    Each lump-sum position holds the asset's total value, so those are averaged rather than summed.
    Otherwise, a balance equal to the lump-sum sentinel propagates to the result.
    """
    return (
        F.when(has_lump_sum(quantity), F.avg(balance))
        .when(has_lump_sum(balance), LUMP_SUM_SENTINEL)
        .otherwise(F.sum(balance))
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning zero if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def flow_totals(value: Column, inflow_alias: str, outflow_alias: str) -> list[Column]:
    """Return aggregates for total and unpriced trade counts, inflows and outflows. Both flows are non-negative."""
    return [
        F.count("*").alias("trade_count"),
        F.count_if(value.isNull()).alias("unpriced_count"),
        sum_or_zero(F.when(value > 0, value)).alias(inflow_alias),
        sum_or_zero(F.when(value < 0, -value)).alias(outflow_alias),
    ]
