"""Tests for analytics with no SQL reference, plus hand-calculated cases for those that have one."""

import bisect
import random
from collections import Counter

import pytest

from kronefolio import Portfolio
from kronefolio.analytics import holdings, lots, performance, queries, sketches
from kronefolio.analytics.cash_flows import money_weighted_return
from kronefolio.market.peers import sector_peer_correlation
from kronefolio.market.returns import usable_returns
from kronefolio.sources.tables import read_source
from tests.brute_force import group_rows
from tests.compare import assert_tables_equal
from tests.golden import make_nok_asset, make_nok_trade, portfolio
from tests.tables import (
    day,
    june,
    read_rows,
    collect_rows,
    run_reference_sql,
    write_tables,
)


def priced_trades(data_dir):
    return [
        trade
        for trade in run_reference_sql("priced_trades", data_dir).to_pylist()
        if trade["price_nok"] is not None
    ]


def compute_average_costs(data_dir):
    eligible_trades = [
        t
        for t in priced_trades(data_dir)
        if t["asset_name"] is not None and t["amounts"] not in (0, 999999)
    ]
    for holding, trades in group_rows(
        eligible_trades, "strategy_name", "asset_name"
    ).items():
        held_units = avg_cost = realized_gain = uncovered_units = 0
        for trade in sorted(
            trades, key=lambda t: (t["date"], t["amounts"] < 0, t["price_nok"])
        ):
            units = abs(trade["amounts"])
            price = trade["price_nok"]
            if trade["amounts"] > 0:
                held_units, avg_cost = held_units + units, (
                    held_units * avg_cost + units * price
                ) / (held_units + units)
            else:
                sold_units = min(units, held_units)
                held_units = held_units - sold_units
                realized_gain = realized_gain + sold_units * (price - avg_cost)
                uncovered_units = uncovered_units + units - sold_units
        yield (
            *holding,
            held_units,
            avg_cost if held_units else None,
            realized_gain,
            uncovered_units,
        )


def test_moving_average_cost_matches_python_reference(spark, data_dir):
    assert_tables_equal(
        queries.moving_average_cost(spark, data_dir), compute_average_costs(data_dir)
    )


def test_lot_matching_is_exact_for_nearly_equal_prices(spark, tmp_path):
    rng = random.Random(5)
    prices = [
        100 + cents / 100 + epsilon for cents in range(20) for epsilon in (0, 1e-6)
    ]
    dates = [day(f"{year}-03-03") for year in (2022, 2023, 2024)]
    trades = [
        make_nok_trade(
            f"A{rng.randrange(30)}", rng.choice(prices), rng.randint(-9, 9), date=date
        )
        for date in rng.choices(dates, k=1200)
    ]
    data_dir = write_tables(tmp_path, trades=trades)
    assert_tables_equal(
        queries.fifo_realized_gains(spark, data_dir),
        run_reference_sql("fifo_realized_gains", data_dir),
    )
    assert_tables_equal(
        queries.fifo_open_lots(spark, data_dir),
        run_reference_sql("fifo_open_lots", data_dir),
    )
    assert_tables_equal(
        queries.moving_average_cost(spark, data_dir), compute_average_costs(data_dir)
    )


def test_fifo_and_moving_average_cost_match_hand_calculated_values(spark):
    trades = [
        make_nok_trade("A", price, units, date=june(n))
        for n, price, units in [(1, 10, 5), (2, 20, 5), (3, 30, -6)]
    ]
    sample_portfolio = portfolio(
        spark, trades=trades, assets=[make_nok_asset("A", 25.0)]
    )
    assert_tables_equal(
        lots.fifo_realized_gains(sample_portfolio.stg_transactions),
        [("core", "A", 2025, 6, 0, 180, 70, 110)],
    )
    open_lots_df = lots.fifo_open_lots(
        sample_portfolio.stg_transactions, sample_portfolio.current_assets
    )
    assert_tables_equal(open_lots_df, [("core", "A", june(2), 4, 80, 100, 20)])
    assert_tables_equal(
        lots.moving_average_cost(sample_portfolio.stg_transactions),
        [("core", "A", 4, 15, 90, 0)],
    )


def test_money_weighted_return_solves_irr_equation(spark, data_dir):
    prices = {
        row["asset_name"]: row["price_nok"]
        for row in run_reference_sql("current_assets", data_dir).to_pylist()
    }
    eligible_trades = [
        t
        for t in priced_trades(data_dir)
        if t["amounts"] != 999999 and prices.get(t["asset_name"]) is not None
    ]
    valuation_date = max(trade["date"] for trade in read_rows(data_dir, "trades"))

    def compute_residual(trades, rate):
        future_value = sum(
            t["value_nok"] * (1 + rate) ** ((valuation_date - t["date"]).days / 365)
            for t in trades
        )
        return (
            prices[trades[0]["asset_name"]] * sum(t["amounts"] for t in trades)
            - future_value
        )

    trades_by_asset = {
        name: trades
        for (name,), trades in group_rows(eligible_trades, "asset_name").items()
    }
    expected = [
        (
            name,
            len(ts),
            cost := sum(t["value_nok"] for t in ts),
            compute_residual(ts, 0) + cost,
            compute_residual(ts, -0.99) * compute_residual(ts, 10) < 0,
        )
        for name, ts in trades_by_asset.items()
    ]
    result = queries.money_weighted_return(spark, data_dir).toArrow()
    assert_tables_equal(result.drop_columns("annual_rate"), expected)
    for row in result.to_pylist():
        trades, rate = trades_by_asset[row["asset_name"]], row["annual_rate"]
        assert (
            compute_residual(trades, rate - 1e-6)
            * compute_residual(trades, rate + 1e-6)
            <= 0
            if row["solvable"]
            else rate is None
        )


def test_money_weighted_return_is_annualized(spark):
    trades = [
        make_nok_trade("A", 100.0, 1, date=day("2021-01-01")),
        make_nok_trade("B", 1.0, 1, date=day("2023-01-01")),
    ]
    result_df = money_weighted_return(
        portfolio(spark, trades=trades, assets=[make_nok_asset("A", 121.0)])
    )
    assert_tables_equal(result_df, [("A", 1, 100, 121, True, 0.1)])


def test_deposit_does_not_count_as_return_or_drawdown_recovery(spark):
    daily_values = [
        (1, 100.0, 0.0),
        (2, 120.0, 20.0),
        (3, 120.0, 0.0),
        (4, 60.0, -60.0),
        (5, 1000.0, 0.0),
        (6, 2000.0, 1000.0),
    ]
    rows = [("fell", june(n), balance, gain) for n, balance, gain in daily_values] + [
        ("flat", june(1), 5.0, 0.0)
    ]
    values_df = spark.createDataFrame(
        rows, "strategy_name string, date date, balance double, gain double"
    )
    assert_tables_equal(
        performance.time_weighted_return(values_df),
        [("fell", june(1), 5, 20, 1.2), ("flat", june(1), 0, 0, 1)],
    )
    expected_drawdowns = [
        ("fell", 0.5, june(2), june(4), june(6)),
        ("flat", 0, None, None, None),
    ]
    assert_tables_equal(performance.strategy_drawdown(values_df), expected_drawdowns)


def test_drawdown_is_not_recovered_just_below_high_peak(spark):
    daily_values = [
        (1, 1.0, 0.0),
        (2, 1000.0, 999.0),
        (3, 500.0, -500.0),
        (4, 999.9999995, 499.9999995),
    ]
    rows = [("fell", june(n), balance, gain) for n, balance, gain in daily_values]
    values_df = spark.createDataFrame(
        rows, "strategy_name string, date date, balance double, gain double"
    )
    assert_tables_equal(
        performance.strategy_drawdown(values_df),
        [("fell", 0.5, june(2), june(3), None)],
    )


def test_weight_cap_holds_when_redistribution_cascades(spark):
    skewed_df = spark.range(60).selectExpr(
        "'s' AS strategy_name", "string(id) AS asset_name", "pow(7, id) AS balance"
    )
    target_weights = sorted(
        row.target_weight
        for row in holdings.rebalance_to_weight_cap(skewed_df).collect()
    )
    assert target_weights[-19:] == [0.05] * 19 and sum(target_weights) == pytest.approx(
        1, abs=1e-12
    )
    assert target_weights[-20] / target_weights[-21] == pytest.approx(7)


def test_tiling_preserves_overlap_and_peer_correlation(spark, awkward_dir):
    source = Portfolio.read(spark, awkward_dir)
    overlap_df = holdings.strategy_overlap(
        holdings.valued_holdings(source.trades, source.current_assets), block_size=2
    )
    assert_tables_equal(overlap_df, run_reference_sql("strategy_overlap", awkward_dir))
    returns_df = usable_returns(read_source(spark, awkward_dir, "price_bars"))
    peers_df = sector_peer_correlation(returns_df, source.assets, block_size=2)
    assert_tables_equal(
        peers_df, run_reference_sql("sector_peer_correlation", awkward_dir)
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    trades_by_strategy = group_rows(priced_trades(data_dir), "strategy_name")
    result = collect_rows(queries.approx_trade_value_quantiles(spark, data_dir))
    assert len(result) == len(trades_by_strategy)
    for row in result:
        trade_values = sorted(
            abs(trade["value_nok"])
            for trade in trades_by_strategy[row["strategy_name"],]
        )
        assert row["trade_count"] == len(trade_values)
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = bisect.bisect_left(trade_values, row[column]) + 1
            max_rank = bisect.bisect_right(trade_values, row[column])
            tolerance = 0.001 * len(trade_values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(trade_values)
                <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    named_trades = [
        trade
        for trade in read_rows(data_dir, "trades")
        if trade["asset_name"] is not None
    ]
    monthly_trades = group_rows(
        [{**trade, "month": trade["date"].replace(day=1)} for trade in named_trades],
        "strategy_name",
        "month",
    )
    result = group_rows(
        collect_rows(queries.approx_distinct_assets(spark, data_dir)),
        "strategy_name",
        "month",
    )
    assert result.keys() == monthly_trades.keys()
    cumulative_assets = {}
    for (strategy, month), (row,) in sorted(result.items()):
        asset_names = {trade["asset_name"] for trade in monthly_trades[strategy, month]}
        cumulative_assets[strategy] = (
            cumulative_assets.get(strategy, set()) | asset_names
        )
        assert row["trade_count"] == len(monthly_trades[strategy, month])
        assert row["month_assets"] == pytest.approx(len(asset_names), rel=0.05)
        assert row["assets_so_far"] == pytest.approx(
            len(cumulative_assets[strategy]), rel=0.05
        )


def assert_heavy_hitters(result_df, exact_counts):
    reported = {
        (row["trade_year"], row["asset_name"]): row for row in collect_rows(result_df)
    }
    yearly_totals = Counter(year for year, _ in exact_counts.elements())
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * yearly_totals[key[0]]
    } <= reported.keys()
    for (year, name), row in reported.items():
        assert (
            row["year_trades"] == yearly_totals[year]
            and exact_counts[year, name] >= 0.004 * yearly_totals[year]
        )
        assert (
            abs(row["estimated_trades"] - exact_counts[year, name])
            <= 0.001 * yearly_totals[year]
        )


def test_approx_most_traded_assets_finds_heavy_hitters(spark, data_dir):
    year_asset_pairs = [
        (t["date"].year, t["asset_name"])
        for t in read_rows(data_dir, "trades")
        if t["asset_name"] is not None
    ]
    assert_heavy_hitters(
        queries.approx_most_traded_assets(spark, data_dir), Counter(year_asset_pairs)
    )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    name_expr = "IF(id % 3 = 0, 'hot', IF(id % 132 = 1, 'in', IF(id % 255 = 2, 'out', string(id)))) AS asset_name"
    trades_df = spark.range(300_000).selectExpr(
        "DATE '2025-01-01' AS date", "'s' AS strategy_name", name_expr
    )
    exact_counts = Counter(
        (2025, name) for name in trades_df.toArrow()["asset_name"].to_pylist()
    )
    assert_heavy_hitters(sketches.approx_most_traded_assets(trades_df), exact_counts)
    assert sketches.approx_distinct_assets(
        trades_df
    ).first().assets_so_far == pytest.approx(len(exact_counts), rel=0.03)
