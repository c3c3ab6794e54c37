"""Row-level money expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel quantity for a lump sum: the row's price is the total amount rather than a unit price.
LUMP_SUM_SENTINEL = 999999

# Amounts below 0.01 NOK are treated as zero.
MIN_AMOUNT = 0.01

BASE_CURRENCY = "NOK"
FOREIGN_CURRENCIES = ("USD", "KRW")


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value


def to_base_currency(
    price: Column | str = "price",
    currency: Column | str = "currency",
    usdnok: Column | str = "usdnok",
    nokkrw: Column | str = "nokkrw",
) -> Column:
    """Convert a price to NOK. Return null for an unsupported currency, a missing rate or a zero divisor."""
    price = as_column(price)
    currency = as_column(currency)
    return (
        F.when(currency == BASE_CURRENCY, price)
        .when(currency == "USD", price * as_column(usdnok))
        .when(currency == "KRW", F.try_divide(price, nokkrw))
    )


def market_value(quantity: Column | str, price: Column | str) -> Column:
    """Return price times quantity, or the price itself for a lump sum."""
    quantity = as_column(quantity)
    price = as_column(price)
    return F.when(quantity == LUMP_SUM_SENTINEL, price).otherwise(price * quantity)


def profit(balance: Column | str, cost: Column | str) -> Column:
    """Return current value minus net cost."""
    return as_column(balance) - as_column(cost)


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator) * 100


def profit_percentage(
    balance: Column | str, cost: Column | str, guard: Column | str
) -> Column:
    """Return profit as a percentage of cost.

    The result is null for a closed position (``guard`` is zero), a negligible balance or zero cost.
    """
    is_closed = (as_column(guard) == 0) | (F.abs(balance) < MIN_AMOUNT)
    return F.when(~is_closed, percentage(profit(balance, cost), cost))
