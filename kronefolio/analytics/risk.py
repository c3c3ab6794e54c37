"""Risk metrics for current holdings, based on historical simulation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.market.returns import return_series
from kronefolio.operators.totals import sum_measures
from kronefolio.sinks.scratch import materialize


def strategy_value_at_risk(
    holdings: DataFrame, returns: DataFrame, exceedance_period: int = 20
) -> DataFrame:
    """Compute each strategy's one-day value at risk (VaR) and expected shortfall in NOK.

    The tail is the worst ``1 / exceedance_period`` of days, so 20 corresponds to 95% confidence.
    Only holdings whose symbol has returns are covered, and FX rates are held constant. Each symbol's returns are
    shuffled as a single row, and losses are summed per strategy and day before ranking, so both arrays are
    bounded by the number of days.
    """
    series = materialize(return_series(returns), "return-series")
    market_days = (
        series.selectExpr("explode(days) AS day")
        .select(F.count_distinct("day"))
        .scalar()
    )

    exposures = sum_measures(
        holdings, ["strategy_name", F.col("asset_id").alias("symbol")], ["balance"]
    )
    # Add each exposure's balance to ``covered`` on its first day only, to avoid double counting.
    daily_losses = (
        exposures.join(
            series.withColumn("moves", F.transform("returns", F.expm1)).hint("merge"),
            "symbol",
        )
        .selectExpr(
            "strategy_name", "balance", "moves", "posexplode(days) AS (nth, day)"
        )
        .groupBy("strategy_name", "day")
        .agg(
            F.expr("sum(-balance * moves[nth]) AS loss"),
            F.expr("sum(IF(nth = 0, balance, 0)) AS covered"),
        )
    )
    return (
        daily_losses.groupBy("strategy_name")
        .agg(
            F.expr("sum(covered) AS covered_balance"),
            F.expr("collect_list(loss) AS losses"),
        )
        .withColumn("market_days", market_days)
        .withColumn(
            "quiet_days", F.expr("array_repeat(0d, int(market_days - size(losses)))")
        )
        .withColumn(
            "tail_days", F.ceil(F.col("market_days") / exceedance_period).cast("int")
        )
        .withColumn(
            "worst",
            F.expr(
                "slice(sort_array(concat(losses, quiet_days), false), 1, tail_days)"
            ),
        )
        .selectExpr(
            "strategy_name",
            "covered_balance",
            "market_days",
            "array_min(worst) AS value_at_risk",
            "aggregate(worst, 0d, (total, loss) -> total + loss) / tail_days AS expected_shortfall",
        )
    )
