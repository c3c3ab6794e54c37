"""Audits of positions and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.functions.aggregates import asset_balance, has_lump_sum
from kronefolio.functions.money import LUMP_SUM_SENTINEL, MIN_AMOUNT
from kronefolio.operators.timeseries import cumulative_window
from kronefolio.schemas import HOLDING_KEY, POSITION_KEY


def negative_positions(fct_status: DataFrame) -> DataFrame:
    """Return positions with a negative quantity or balance, with a flag for each condition."""
    flagged = fct_status.selectExpr(
        "*",
        "coalesce(purchase_amounts < 0, false) AS negative_amounts",
        "coalesce(balance < 0, false) AS negative_balance",
    )
    return flagged.filter("negative_amounts OR negative_balance")


def oversold_periods(trades: DataFrame) -> DataFrame:
    """Return the periods in which a strategy's end-of-day quantity of an asset was negative.

    This detects missing or late-dated purchases even after subsequent trades have covered the shortfall.
    ``covered_on`` is null while the shortfall is ongoing. Lump sums are excluded.
    """
    running_window = cumulative_window(["asset_name", "strategy_name"], "date")
    is_short = F.expr("quantity < 0")
    was_short = F.expr("quantity - change < 0")
    return (
        trades.filter(
            F.isnotnull("asset_name") & (F.col("amounts") != LUMP_SUM_SENTINEL)
        )
        .groupBy(*HOLDING_KEY, "date")
        .agg(F.sum("amounts").alias("change"))
        .withColumn("quantity", F.sum("change").over(running_window))
        .filter(is_short | was_short)
        .withColumn(
            "short_from", F.max(F.when(~was_short, F.col("date"))).over(running_window)
        )
        .groupBy(*HOLDING_KEY, "short_from")
        .agg(
            F.max(F.when(~is_short, F.col("date"))).alias("covered_on"),
            (-F.min("quantity")).alias("missing_units"),
        )
    )


def lump_sum_conflicts(trades: DataFrame) -> DataFrame:
    """Return positions that the reports value as a lump sum even though they hold ordinary ``units``.

    The ``cause`` is ``mixed_trades`` if a lump-sum trade masks those units, or ``adds_up_to_marker`` if they happen to
    sum to ``LUMP_SUM_SENTINEL``.
    """
    is_lump_sum = F.col("amounts") == LUMP_SUM_SENTINEL
    cause = F.when(F.col("lump_trades") > 0, "mixed_trades").when(
        F.col("units") == LUMP_SUM_SENTINEL, "adds_up_to_marker"
    )
    return (
        trades.groupBy(*POSITION_KEY)
        .agg(
            F.count_if(is_lump_sum).alias("lump_trades"),
            F.count_if(~is_lump_sum).alias("ordinary_trades"),
            F.sum(F.when(~is_lump_sum, F.col("amounts"))).alias("units"),
        )
        .withColumn("cause", cause)
        .filter("cause IS NOT NULL AND units <> 0")
    )


def balance_mismatch_by_asset(
    fct_status: DataFrame, assets: DataFrame, tolerance: float = MIN_AMOUNT
) -> DataFrame:
    """Return the assets that fail balance reconciliation, with the ``difference`` and the ``cause``.

    The strategy report sums an asset's positions. The asset report applies its own valuation rules and repeats
    the asset once per matching row in the asset table.
    """
    balances = fct_status.groupBy("asset_name").agg(
        F.sum("balance").alias("position_balance"),
        asset_balance("balance", "purchase_amounts").alias("asset_balance"),
        has_lump_sum("purchase_amounts").alias("is_lump"),
        has_lump_sum("balance").alias("has_marker"),
    )
    cause = (
        F.when(F.col("count") > 1, "repeated_asset")
        .when(F.col("is_lump"), "lump_sum")
        .when(F.col("has_marker"), "marker_balance")
    )
    return (
        balances.join(assets.groupBy("asset_name").count(), "asset_name")
        .withColumns(
            {"report_balance": F.expr("asset_balance * count"), "cause": cause}
        )
        .withColumn("difference", F.expr("report_balance - position_balance"))
        .filter(F.isnotnull("cause") & (F.abs("difference") >= tolerance))
        .selectExpr(
            "asset_name", "position_balance", "report_balance", "difference", "cause"
        )
    )
