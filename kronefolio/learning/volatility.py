"""One-month-ahead volatility forecasts per symbol.

Volatility is mean-reverting. A least-squares model, pooled across all symbols, estimates how far the previous month's
log volatility reverts toward its long-run and recent means within one month.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kronefolio.market.returns import annualise, has_variation
from kronefolio.sinks.scratch import materialize

_RECENT_MONTHS = 3

# Prior weights: the fallback when there is no training data, and the shrinkage target when history is short.
_DEFAULT_WEIGHTS = {"constant": 0.0, "to_long_run": 0.5, "to_recent": 0.0}
_RIDGE_PENALTY = 1.0


def forecast_volatility(
    returns: DataFrame, test_months: int = 6, min_returns: int = 10
) -> DataFrame:
    """Train on all but the last ``test_months`` and return ``forecast`` and ``actual`` for the held-out months.

    Each forecast uses only data from before its month. ``previous`` is the naive baseline.
    """
    features = materialize(
        _monthly_features(returns, min_returns), "monthly-volatility"
    )
    is_test = F.col("month") > F.add_months(
        features.select(F.max("month")).scalar(), -test_months
    )
    examples = features.dropna(subset=["previous", "actual"])
    weights = _fit(examples.filter(~is_test))
    log_change = sum(F.col(feature) * weight for feature, weight in weights.items())
    forecast = (F.col("previous") * F.exp(log_change)).alias("forecast")
    return examples.filter(is_test).select(
        "symbol", "month", "previous", "actual", forecast
    )


def _monthly_features(returns: DataFrame, min_returns: int) -> DataFrame:
    """Compute monthly volatility per symbol (null if data is insufficient) and lagged features from prior months."""
    is_measurable = (F.count("*") >= min_returns) & has_variation("log_return")
    monthly = returns.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(
        F.when(is_measurable, annualise(F.stddev_samp("log_return"))).alias("actual")
    )
    window = Window.partitionBy("symbol").orderBy(
        F.year("month") * 12 + F.month("month")
    )

    def distance_to_mean(frame_start: int) -> Column:
        return F.avg(F.log("actual")).over(
            window.rangeBetween(frame_start, -1)
        ) - F.log("previous")

    return monthly.withColumn(
        "previous", F.max("actual").over(window.rangeBetween(-1, -1))
    ).withColumns(
        {
            "constant": F.lit(1.0),
            "to_long_run": distance_to_mean(Window.unboundedPreceding),
            "to_recent": distance_to_mean(-_RECENT_MONTHS),
        }
    )


def _fit(examples: DataFrame) -> dict[str, float]:
    """Fit a ridge regression by aggregating the twelve normal-equation sums in Spark and solving on the driver."""
    features = list(_DEFAULT_WEIGHTS)
    sum_exprs = (
        f"coalesce(sum({x} * {y}), 0)"
        for x in features
        for y in [*features, "ln(actual / previous)"]
    )
    sums = np.array(examples.selectExpr(*sum_exprs).first()).reshape(len(features), -1)
    prior = np.array(list(_DEFAULT_WEIGHTS.values()))
    weights = np.linalg.solve(
        sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)),
        sums[:, -1] + _RIDGE_PENALTY * prior,
    )
    # Round because the trailing digits depend on floating-point summation order.
    return dict(zip(features, weights.round(8).tolist()))
