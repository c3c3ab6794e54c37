"""Rank likely data entry errors by detecting outliers within the ledger, without requiring market prices.

Three profiles are fitted from quartiles and counts, which are robust to occasional errors:

* the price per asset, currency and month,
* the units per trade for each asset, strategy and side (buy or sell),
* the currencies in which each asset is traded.

A trade's scores measure its deviation from these profiles, scaled so that 1 is the outlier threshold.

Each profile also records which value bins (``bands``) its trades fall in. A trade's score is bounded by the higher of
the scores at its bin edges, so only trades in the few candidate bins need to be shuffled for the profile joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kronefolio.functions.money import LUMP_SUM_SENTINEL, market_value, to_base_currency
from kronefolio.models.portfolio import Portfolio
from kronefolio.models.staging import join_trade_date_rate
from kronefolio.operators.joins import skewed_join
from kronefolio.operators.merge import union_all
from kronefolio.operators.screen import split_by_bloom_filter
from kronefolio.schemas import TRADES
from kronefolio.sinks.scratch import materialize, materialize_unless_small

# Minimum number of trades for a group's own quartiles to be considered reliable.
_MIN_SAMPLES = 5

# Outlier tolerance: a minimum deviation on the natural log scale, plus a multiple of the interquartile range (IQR).
_PRICE_FLOOR, _PRICE_RANGES = 0.35, 4.0
_UNITS_FLOOR, _UNITS_RANGES = 2.0, 2.0

# Extra tolerance when the expected price falls back to other months or the asset list.
_FALLBACK_PRICE_TOLERANCE = 0.5

# Extra tolerance, about a factor of five, for sales that are covered by the holding's purchases.
_LIQUIDATION_TOLERANCE = 1.6

# A currency is an outlier for an asset when the most common one is this many times as frequent.
_CURRENCY_ODDS = 10.0

# Lower bound on logarithm inputs, to avoid log(0).
_EPSILON = 1e-6

_PRICE_KEY = ("asset_name", "currency", "month")
_UNITS_KEY = ("asset_name", "strategy_name", "is_sale")

# Powers of two keep the bin edges exact in floating point. The widths do not affect the results.
_BAND_WIDTHS = {"log_price": 0.125, "log_units": 0.5}


def score_trade_anomalies(portfolio: Portfolio, threshold: float = 1.0) -> DataFrame:
    """Return the trades that score at least ``threshold``, ordered by ``rank``. Tied scores share a rank.

    ``suspect`` names the field to check, and the ``usual_`` columns hold the expected values. ``value_nok`` is the
    trade's value as entered. Trades with no baseline, such as those without an asset name, sort last, with a null
    rank and score and with ``suspect`` set to ``unjudged``.
    """
    anomalies = materialize(score_trades(portfolio, threshold), "suspect-trades")
    # Scores are on a log scale and rounded to two decimals, so their cardinality stays low for any number of trades.
    higher_scores_window = Window.orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("count").over(higher_scores_window), F.lit(0)) + 1
    ranks = (
        anomalies.dropna(subset="score")
        .groupBy("score")
        .count()
        .select("score", rank.alias("rank"))
    )
    ranked = skewed_join(anomalies, materialize_unless_small(ranks, "ranks"), ["score"])
    return ranked.select("rank", *anomalies.columns).orderBy(
        F.asc_nulls_last("rank"), *TRADES.names
    )


def score_trades(portfolio: Portfolio, threshold: float | None = None) -> DataFrame:
    """Compute anomaly scores for each trade, dropping trades that score below ``threshold`` if one is given.

    A score is null when there is no baseline to compare against, as with lump-sum prices.
    """
    has_unit_count = F.col("amounts") != LUMP_SUM_SENTINEL
    trades = portfolio.trades.withColumns(
        {
            "month": F.expr("year(date) * 12 + month(date)"),
            "is_sale": F.expr("amounts < 0"),
            "log_price": F.when(has_unit_count, _safe_log(F.col("price"))),
            "log_units": F.when(has_unit_count, _safe_log(F.abs("amounts"))),
        }
    )
    price_profiles = materialize(
        _price_profiles(trades, portfolio.current_assets), "price-profiles"
    )
    unit_profiles = materialize(_unit_profiles(trades), "unit-profiles")
    if threshold is not None:
        trades = materialize(
            _candidate_anomalies(trades, price_profiles, unit_profiles, threshold),
            "doubtful-trades",
        )
    with_price_profile = skewed_join(trades, price_profiles.drop("bands"), _PRICE_KEY)
    with_profiles = skewed_join(
        with_price_profile, unit_profiles.drop("bands"), _UNITS_KEY, keys_from=trades
    )
    with_fx = join_trade_date_rate(with_profiles, portfolio.stg_fx)
    scores = _score_columns()
    score_structs = ", ".join(
        f"struct({name} AS score, '{name.removesuffix('_score')}' AS suspect)"
        for name in scores
    )
    scored = (
        with_fx.withColumns(scores)
        .withColumns(
            {
                "worst": F.expr(f"greatest({score_structs})"),
                "value_nok": market_value("amounts", to_base_currency()),
            }
        )
        .selectExpr(
            "worst.score",
            "IF(worst.score IS NULL, 'unjudged', worst.suspect) AS suspect",
            *TRADES.names,
            "value_nok",
            "exp(usual_log_price) AS usual_price",
            "exp(usual_log_units) AS usual_units",
            "usual_currency",
            *scores,
        )
    )
    return (
        scored
        if threshold is None
        else scored.filter(F.isnull("score") | (F.col("score") >= threshold))
    )


def _score_columns() -> dict[str, Column]:
    distances = {
        "price_score": F.expr("abs(log_price - usual_log_price) / price_room"),
        "amounts_score": F.expr("abs(log_units - usual_log_units) / units_room"),
        "currency_score": F.log(_CURRENCY_ODDS, "currency_odds"),
    }
    return {name: F.rint(distance * 100) / 100 for name, distance in distances.items()}


def _candidate_anomalies(
    trades: DataFrame,
    price_profiles: DataFrame,
    unit_profiles: DataFrame,
    threshold: float,
) -> DataFrame:
    """Prefilter to a small superset of the trades that reach the threshold or have no score, with no ledger shuffle."""

    def split_candidates(
        df: DataFrame,
        profiles: DataFrame,
        key: Sequence[str],
        measure: str,
        score: Column,
    ) -> list[DataFrame]:
        bands = profiles.withColumn("band", F.explode("bands")).withColumn(
            "side", F.explode(F.lit([0, 1]))
        )
        edges = bands.withColumn(
            measure, (F.col("band") + F.col("side")) * _BAND_WIDTHS[measure]
        )
        splits = split_by_bloom_filter(
            df.withColumn("band", _band(measure)),
            edges.filter(score >= threshold),
            [*key, "band"],
        )
        return [split.drop("band") for split in splits]

    scores = _score_columns()
    # A trade with a price profile always has at least a currency score. Non-finite prices cannot be binned.
    can_prefilter = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in _PRICE_KEY)
    ) & F.expr("log_price IS NULL OR log_price < double('inf')")
    price_or_currency = F.greatest(scores["price_score"], scores["currency_score"])
    price_candidates, remaining = split_candidates(
        trades.filter(can_prefilter),
        price_profiles,
        _PRICE_KEY,
        "log_price",
        price_or_currency,
    )
    unit_candidates, _ = split_candidates(
        remaining, unit_profiles, _UNITS_KEY, "log_units", scores["amounts_score"]
    )
    return union_all([price_candidates, unit_candidates, trades.filter(~can_prefilter)])


def _price_profiles(trades: DataFrame, current_assets: DataFrame) -> DataFrame:
    """Compute the expected price, price tolerance and currency odds per asset, currency and month.

    Months with too few samples fall back to the surrounding months, then to the price in the asset list.
    """
    listed = current_assets.selectExpr(
        "asset_name", "currency AS listed_currency", "price AS listed_price"
    )
    asset_window = Window.partitionBy("asset_name")
    currency_window = Window.partitionBy("asset_name", "currency")
    rolling_window = currency_window.orderBy("month").rangeBetween(-3, 3)
    is_listed_currency = F.expr("currency <=> listed_currency")
    has_min_samples = F.col("known") >= _MIN_SAMPLES
    expected_log_price = (
        F.when(has_min_samples, F.col("median"))
        .when(
            F.count("median").over(rolling_window) >= 3,
            F.percentile_approx("median", 0.5).over(rolling_window),
        )
        .when(is_listed_currency, F.log("listed_price"))
    )
    tolerance = _PRICE_FLOOR + F.when(
        has_min_samples, F.col("range") * _PRICE_RANGES
    ).otherwise(_FALLBACK_PRICE_TOLERANCE)
    # The listed currency gets a pseudocount large enough to flag a single trade in another currency.
    currency_weight = F.sum("trades").over(currency_window) + F.when(
        is_listed_currency, _CURRENCY_ODDS
    ).otherwise(0)
    return (
        _quartiles(trades, _PRICE_KEY, "log_price")
        .join(listed, "asset_name", "left")
        .withColumns(
            {
                "usual_log_price": expected_log_price,
                "price_room": tolerance,
                "votes": currency_weight,
            }
        )
        .withColumn("leader", F.max(F.struct("votes", "currency")).over(asset_window))
        .selectExpr(
            *_PRICE_KEY,
            "bands",
            "usual_log_price",
            "price_room",
            "leader.currency AS usual_currency",
            "leader.votes / votes AS currency_odds",
        )
    )


def _unit_profiles(trades: DataFrame) -> DataFrame:
    """Compute the expected number of units and its tolerance per holding and side.

    Groups with too few samples fall back to a weighted average for the asset. Liquidating a holding takes far more
    units than a typical trade, so sales get extra tolerance unless the holding is oversold.
    """
    holding_stats = _quartiles(trades, _UNITS_KEY, "log_units")
    weight = F.when(F.col("known") >= _MIN_SAMPLES, F.col("known"))
    asset_window = Window.partitionBy("asset_name")

    def stat_with_fallback(name: str) -> Column:
        asset_average = F.sum(weight * F.col(name)).over(asset_window) / F.sum(
            weight
        ).over(asset_window)
        return F.when(weight.isNotNull(), F.col(name)).otherwise(asset_average)

    is_covered = F.col("is_sale") & (
        F.sum("units").over(Window.partitionBy("asset_name", "strategy_name")) >= 0
    )
    tolerance = (
        _UNITS_FLOOR
        + stat_with_fallback("range") * _UNITS_RANGES
        + F.when(is_covered, _LIQUIDATION_TOLERANCE).otherwise(0)
    )
    expected = stat_with_fallback("median")
    return holding_stats.select(
        *_UNITS_KEY,
        "bands",
        expected.alias("usual_log_units"),
        tolerance.alias("units_room"),
    )


def _quartiles(trades: DataFrame, key: Sequence[str], measure: str) -> DataFrame:
    """Compute each group's size, median, IQR and occupied bins (``bands``). A null bin marks missing values."""
    counts = (
        F.expr("count(*) AS trades"),
        F.count(measure).alias("known"),
        F.expr("sum(amounts) AS units"),
    )
    quartiles = F.percentile_approx(measure, [0.25, 0.5, 0.75], 200).alias("q")
    bands = "IF(known < trades, array_append(bands, NULL), bands) AS bands"
    return (
        trades.filter("asset_name IS NOT NULL")
        .groupBy(*key)
        .agg(*counts, quartiles, F.collect_set(_band(measure)).alias("bands"))
        .selectExpr(
            *key,
            "trades",
            "known",
            "units",
            "q[1] AS median",
            "q[2] - q[0] AS range",
            bands,
        )
    )


def _band(measure: str) -> Column:
    return F.floor(F.col(measure) / _BAND_WIDTHS[measure]).try_cast("short")


def _safe_log(value: Column) -> Column:
    return F.log(F.greatest(value, F.lit(_EPSILON)))
