"""Tests for the ML models, evaluated on held-out data or against an exact decomposition."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kronefolio import Portfolio
from kronefolio.learning import queries
from kronefolio.learning.anomalies import score_trade_anomalies, score_trades
from kronefolio.learning.asset_groups import predict_asset_group
from kronefolio.learning.clusters import cluster_symbols, assign_risk_classes
from kronefolio.learning.factors import return_factor_model
from kronefolio.learning.volatility import forecast_volatility
from kronefolio.market.returns import usable_returns
from kronefolio.sinks.scratch import materialize
from kronefolio.sources.tables import read_source
from tests.brute_force import group_rows
from tests.compare import assert_tables_equal
from tests.golden import make_nok_trade, portfolio
from tests.tables import read_rows, collect_rows, run_reference_sql, write_tables
from tests.work import measure


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def returns(spark, large_dir):
    return materialize(
        usable_returns(read_source(spark, large_dir, "price_bars")), "returns"
    )


def get_reference_returns(data_dir):
    return run_reference_sql("daily_returns", data_dir).to_pandas().query("usable")


def test_group_predictions_beat_majority_class_baseline(spark, large_dir):
    labelled_rows = [
        row
        for row in collect_rows(queries.predict_asset_group(spark, large_dir))
        if row["known_group"]
    ]
    correct_count = sum(
        row["predicted_group"] == row["known_group"] for row in labelled_rows
    )
    majority_count = max(Counter(row["known_group"] for row in labelled_rows).values())
    assert (correct_count - majority_count) / len(labelled_rows) >= 0.15


def test_predicts_group_for_every_asset_name(spark, data_dir):
    groups_by_asset = {
        row["asset_name"]: set() for row in read_rows(data_dir, "trades")
    }
    for asset in read_rows(data_dir, "assets"):
        groups_by_asset.setdefault(asset["asset_name"], set()).add(asset["main_group"])
    labels = {
        name: min(groups) if len(groups) == 1 else None
        for name, groups in groups_by_asset.items()
        if name is not None
    }
    result = collect_rows(queries.predict_asset_group(spark, data_dir))
    assert (
        len(result) == len(labels)
        and {row["asset_name"]: row["known_group"] for row in result} == labels
    )
    assert all(
        row["predicted_group"] in set(labels.values()) - {None}
        and 0 < row["confidence"] <= 1
        for row in result
    )


def test_group_prediction_has_no_label_leakage(spark, awkward_dir):
    source = Portfolio.read(spark, awkward_dir)

    def predict_with_label(label):
        assets_df = source.assets.withColumn(
            "main_group", F.expr(f"IF(asset_name = 'Gran A', '{label}', main_group)")
        )
        return (
            predict_asset_group(assets_df, source.trades)
            .where("asset_name = 'Gran A'")
            .first()[2:]
        )

    assert (
        predict_with_label("equity")
        == predict_with_label("bond")
        == predict_with_label("a group of its own")
    )


def test_forecasts_cover_last_six_months(spark, data_dir):
    returns_pdf = get_reference_returns(data_dir).assign(
        month=lambda pdf: pd.to_datetime(pdf["date"]).dt.to_period("M")
    )
    monthly_stats = returns_pdf.groupby(["symbol", "month"])["log_return"].agg(
        ["std", "count", "nunique"]
    )
    realized_volatility = (
        monthly_stats.query("count >= 10 and nunique > 1")["std"] * math.sqrt(252)
    ).to_dict()
    last_month = returns_pdf["month"].max()
    expected = [
        (
            symbol,
            month.start_time.date(),
            realized_volatility[symbol, month - 1],
            volatility,
        )
        for (symbol, month), volatility in realized_volatility.items()
        if month > last_month - 6 and (symbol, month - 1) in realized_volatility
    ]
    forecasts_df = queries.forecast_volatility(spark, data_dir).where(
        "forecast > 0 AND forecast < double('infinity')"
    )
    assert_tables_equal(forecasts_df.drop("forecast"), expected)


def test_forecasts_beat_naive_baseline_without_lookahead(returns):
    forecasts_df = forecast_volatility(returns)
    errors = forecasts_df.selectExpr(
        "avg(pow(ln(forecast / actual), 2))", "avg(pow(ln(previous / actual), 2))"
    ).first()
    assert errors[0] < errors[1]

    first_month = forecasts_df.select(F.min("month")).first()[0]
    scaled_return = F.when(F.col("date") >= first_month, 3).otherwise(1) * F.col(
        "log_return"
    )
    perturbed_df = forecast_volatility(
        returns.withColumn("log_return", scaled_return).repartition(5)
    )
    assert_tables_equal(
        *(
            df.where(F.col("month") == first_month).drop("actual")
            for df in (forecasts_df, perturbed_df)
        )
    )


def compute_unexplained_variance_ratio(clustered_pdf):
    """Return the ratio of the within-cluster sum of squares to the total sum of squares.

    Also assert that clusters are numbered 1-6 by increasing mean volatility and that
    at least 98% of points are assigned to their nearest centroid.
    """
    points = pd.DataFrame(
        {"x": clustered_pdf["beta"], "y": np.log(clustered_pdf["volatility"])}
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(clustered_pdf["cluster"]).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), clustered_pdf["cluster"] - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert clustered_pdf.groupby("cluster")["volatility"].mean().is_monotonic_increasing
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.98
    return assigned_sq_distances.sum() / (points.to_numpy() ** 2).sum()


def test_every_fitted_symbol_is_clustered(spark, data_dir):
    clustered = queries.cluster_symbols(spark, data_dir).toArrow()
    volatility = get_reference_returns(data_dir).groupby("symbol")[
        "log_return"
    ].std() * math.sqrt(252)
    fits = [
        row
        for row in run_reference_sql("market_sensitivity", data_dir).to_pylist()
        if row["r_squared"] is not None
    ]
    assert_tables_equal(
        clustered.drop_columns("cluster"),
        [{**fit, "volatility": volatility[fit["symbol"]]} for fit in fits],
    )
    assert compute_unexplained_variance_ratio(clustered.to_pandas()) <= 0.15


def test_clusters_are_compact_and_independent_of_partitioning(returns):
    clustered = cluster_symbols(returns).toArrow()
    assert compute_unexplained_variance_ratio(clustered.to_pandas()) <= 0.15
    assert_tables_equal(cluster_symbols(returns.repartition(3)), clustered)


def test_identical_points_form_one_cluster(spark):
    fits_df = spark.range(9).selectExpr("0.1d AS beta", "0.3d AS volatility")
    assert_tables_equal(
        assign_risk_classes(fits_df, clusters=6).select("cluster"), [(1,)] * 9
    )


def test_clustering_raises_when_not_converged(spark):
    fits_df = spark.range(500).selectExpr(
        "sin(id) AS beta", "2 + cos(3 * id) AS volatility"
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        assign_risk_classes(fits_df, clusters=6, max_steps=1)


def assert_leading_factors(result_pdf, returns_pdf):
    returns_pdf = returns_pdf[
        returns_pdf.groupby("symbol")["date"].transform("size") >= 60
    ]
    matrix = returns_pdf.pivot(index="symbol", columns="date", values="log_return")
    matrix = matrix.sub(matrix.mean(axis=1), axis=0).fillna(0)
    singular_values = np.linalg.svd(matrix, compute_uv=False)
    scores = result_pdf.pivot(index="date", columns="factor", values="score")
    assert list(scores.index) == list(matrix.columns) and list(scores.columns) == [
        1,
        2,
        3,
    ]
    np.testing.assert_allclose(scores.T @ scores, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(
        np.linalg.norm(matrix @ scores, axis=0), singular_values[:3], rtol=1e-9
    )
    explained_variance_ratios = result_pdf.groupby("factor")["explained_share"].max()
    np.testing.assert_allclose(
        explained_variance_ratios,
        singular_values[:3] ** 2 / (singular_values**2).sum(),
        rtol=1e-9,
    )


def test_factors_match_full_svd(spark, data_dir):
    assert_leading_factors(
        queries.return_factor_model(spark, data_dir).toPandas(),
        get_reference_returns(data_dir),
    )


def test_factors_match_full_svd_for_long_noise_series(spark):
    noise_df = spark.range(80 * 1600).selectExpr(
        "string(id % 80) AS symbol",
        "DATE '2020-01-01' + int(id DIV 80) AS date",
        "hash(id) / 1e11 AS log_return",
    )
    assert_leading_factors(
        return_factor_model(noise_df).toPandas(), noise_df.toArrow().to_pandas()
    )


def test_zero_variance_factors_are_dropped(spark):
    collinear_df = spark.range(400).selectExpr(
        "string(id % 4) AS symbol",
        "DATE '2025-01-01' + int(id DIV 4) AS date",
        "sin(id DIV 4) * (id % 4) AS log_return",
    )
    assert_tables_equal(
        return_factor_model(collinear_df)
        .select("factor", "explained_share")
        .distinct(),
        [(1, 1.0)],
    )


def test_injected_errors_are_detected_and_attributed_to_correct_column(
    spark, data_root, tmp_path
):
    # Tag synthetic data entry errors in strategy_details, a free-text column the model does not read.
    corruptions = [
        ("price", lambda price: price * 10),
        ("price", lambda price: price / 100),
        ("amounts", lambda units: units * 1000),
        ("currency", lambda code: "KRW" if code != "KRW" else "USD"),
    ]
    tables = {
        name: read_rows(f"{data_root}/sf0.01", name)
        for name in ("trades", "assets", "fx_rates")
    }
    eligible_trades = [
        trade for trade in tables["trades"] if trade["amounts"] != 999999
    ]
    for trade, (column, corrupt) in zip(
        random.Random(1).sample(eligible_trades, 400), corruptions * 100
    ):
        trade.update(
            {column: corrupt(trade[column]), "strategy_details": f"planted {column}"}
        )

    anomalies = collect_rows(
        queries.score_trade_anomalies(spark, write_tables(tmp_path, **tables))
    )
    true_positives = Counter(
        row["suspect"]
        for row in anomalies
        if row["strategy_details"] == f"planted {row['suspect']}"
    )
    assert (
        true_positives["price"] >= 190
        and true_positives["amounts"] >= 90
        and true_positives["currency"] >= 95
    )
    assert len(anomalies) - true_positives.total() < 0.01 * len(tables["trades"])


def test_anomalies_are_ranked_by_score_and_null_asset_names_are_unscored(
    spark, awkward_dir
):
    result = collect_rows(queries.score_trade_anomalies(spark, awkward_dir))
    null_name_count = sum(
        trade["asset_name"] is None for trade in read_rows(awkward_dir, "trades")
    )
    ranked_rows = result[:-null_name_count]
    unscored_rows = result[-null_name_count:]
    assert set(group_rows(unscored_rows, "asset_name", "suspect", "score", "rank")) == {
        (None, "unjudged", None, None)
    }
    assert ranked_rows and [row["rank"] for row in ranked_rows] == sorted(
        row["rank"] for row in ranked_rows
    )
    for score, rank in group_rows(ranked_rows, "score", "rank"):
        assert score >= 1 and rank == 1 + sum(
            row["score"] > score for row in ranked_rows
        )


def test_profile_join_does_not_shuffle_normal_trades(spark, no_broadcast):
    trades = [make_nok_trade("Fund", 1500 + i / 1000, 10) for i in range(5000)]
    sample_portfolio = portfolio(
        spark,
        trades=[
            *trades,
            make_nok_trade("Fund", 15.0, 10),
            make_nok_trade("Fund", 1500.0, 10_000),
        ],
    )
    with measure(spark) as metrics:
        assert_tables_equal(
            score_trade_anomalies(sample_portfolio).select("suspect"),
            [("price",), ("amounts",)],
        )
    assert metrics.shuffled_rows < len(trades) / 10


def test_scoring_with_threshold_matches_filtering_all_scores(spark):
    rng = random.Random(4)
    trades = [
        make_nok_trade("Fund", 1500 * rng.paretovariate(2), int(rng.paretovariate(0.7)))
        for _ in range(150)
    ]
    trades += [make_nok_trade("Gone", 70.0, 1)] * 20 + [
        make_nok_trade(None, 1.0, 1),
        make_nok_trade("Unlisted", 1.0, 0),
    ]
    trades += [
        make_nok_trade("Gone", price, 1) for price in (math.nan, math.inf, 0.0, -1.0)
    ]
    lump_sum = make_nok_trade("Gone", 500.0, 999999)
    sample_portfolio = portfolio(
        spark,
        trades=[
            *trades,
            *((*lump_sum[:4], code, *lump_sum[5:]) for code in ("NOK", "USD", None)),
        ],
    )
    all_scores_df = materialize(score_trades(sample_portfolio), "scores")
    for threshold in (0.3, 1.0):
        actual_and_expected = score_trades(
            sample_portfolio, threshold
        ), all_scores_df.where(f"score IS NULL OR score >= {threshold}")
        # Compare rows as JSON strings so that NaN values are treated as equal.
        assert_tables_equal(
            *(
                df.selectExpr("to_json(struct(*)) AS trade")
                for df in actual_and_expected
            )
        )
