"""Tests for the models, using the hand-calculated golden portfolio and single-change variants of it."""

import pytest

from kronefolio.models import queries
from kronefolio.models.reports import status_by_strategies
from kronefolio.models.staging import stg_fx
from kronefolio.quality.report import reconcile_reports
from tests.compare import assert_tables_equal
from tests.golden import (
    ASSETS,
    RATES,
    TRADES,
    make_nok_asset,
    make_nok_trade,
    portfolio,
)
from tests.tables import june

POSITION_COLUMNS = ("purchase_amounts", "purchase_sum", "balance")
REPORT_COLUMNS = (
    *POSITION_COLUMNS,
    "profit",
    "profit_percentage",
    "average_purchase_price",
)
ALPHA_IN_CORE = "asset_name = 'Alpha' AND strategy_name = 'core'"


def test_rates_are_forward_filled_over_weekend(spark):
    filled_df = portfolio(spark).stg_fx
    assert_tables_equal(
        filled_df, [*RATES, (june(7), 8.0, 128.0), (june(8), 8.0, 128.0)]
    )
    assert_tables_equal(stg_fx(filled_df), filled_df)


def test_rates_are_sorted_by_date_ascending(spark, awkward_dir):
    dates = [row.date for row in queries.stg_fx(spark, awkward_dir).collect()]
    assert dates == sorted(dates)


def test_trades_use_trade_date_fx_rate_and_assets_use_latest(spark):
    golden_portfolio = portfolio(spark)
    assert_tables_equal(
        golden_portfolio.stg_transactions.select("price"),
        zip([200, 240, 240, 100, 600, 400, 50, 60]),
    )
    assert_tables_equal(
        golden_portfolio.stg_assets.select("price"), zip([300, 200, 1500, 70])
    )


def test_positions(spark):
    golden_portfolio = portfolio(spark)
    net_positions = [
        ("Alpha", "ALP", "core", None, 5, 800),
        ("Alpha", "ALP", "growth", "monthly", 5, 1200),
        ("Beta", "001234", "core", None, 15, 1500),
        ("Fund", None, "pension", None, 999999, 1000),
        ("Gone", "GON", "growth", None, 0, -40),
    ]
    assert_tables_equal(
        golden_portfolio.int_purchase,
        [
            (*row, price)
            for row, price in zip(net_positions, [160, 240, 100, None, None])
        ],
    )
    assert_tables_equal(
        golden_portfolio.fct_status,
        [
            (*row, balance)
            for row, balance in zip(net_positions, [1500, 1500, 3000, 1500, 0])
        ],
    )


def test_asset_report(spark):
    expected = [
        ("Alpha", "stock", 10, 2000, 3000, 1000, 50, 200),
        ("Beta", "stock", 15, 1500, 3000, 1500, 100, 100),
        ("Fund", "bond", 999999, 1000, 1500, 500, 50, None),
        ("Gone", "commodity", 0, -40, 0, 40, None, None),
    ]
    assert_tables_equal(
        portfolio(spark).status_by_assets.select(
            "asset_name", "main_group", *REPORT_COLUMNS
        ),
        expected,
    )


def test_group_report(spark):
    expected = [
        ("stock", 3500, 6000, 80, 2500, 71.428571),
        ("bond", 1000, 1500, 20, 500, 50),
        ("commodity", -40, 0, 0, 40, None),
    ]
    assert_tables_equal(portfolio(spark).status_by_asset_groups, expected)


@pytest.mark.parametrize(
    ("unit_price", "core", "growth"), [(False, 1325, 1200), (True, 115, 232)]
)
def test_strategy_report(spark, unit_price, core, growth):
    expected = [
        ("core", 20, 2300, 4500, 2200, 95.652174, core),
        ("growth", 5, 1160, 1500, 340, 29.310345, growth),
        ("pension", 999999, 1000, 1500, 500, 50, None),
    ]
    assert_tables_equal(
        status_by_strategies(portfolio(spark).fct_status, unit_price), expected
    )


def test_quantities_summing_to_sentinel_are_valued_as_lump_sum(spark):
    trades = [make_nok_trade("New", 1.0, 999998), make_nok_trade("New", 1.0, 1)]
    status_df = portfolio(
        spark, trades=trades, assets=[make_nok_asset("New", 2.0)]
    ).fct_status
    assert_tables_equal(status_df.select(*POSITION_COLUMNS), [(999999, 999999, 2)])


def test_position_balance_equal_to_sentinel_overrides_asset_balance(spark):
    trades = [make_nok_trade("New", 1.0, 3), make_nok_trade("New", 1.0, 1, "growth")]
    report_df = portfolio(
        spark, trades=trades, assets=[make_nok_asset("New", 333333.0)]
    ).status_by_assets
    assert_tables_equal(report_df.select("balance"), [(999999,)])


def test_weekend_trade_has_no_cost_without_forward_fill(spark):
    unfilled_portfolio = portfolio(spark)
    unfilled_portfolio.stg_fx = stg_fx(unfilled_portfolio.fx_rates, fill=False)
    assert_tables_equal(
        unfilled_portfolio.fct_status.filter(ALPHA_IN_CORE).select(*POSITION_COLUMNS),
        [(5, 2000, 1500)],
    )


def test_trade_after_latest_rate_adds_quantity_without_cost(spark):
    sample_portfolio = portfolio(
        spark,
        trades=[
            *TRADES,
            (june(10), "Alpha", "ALP", 20.0, "USD", 5, "core", None, None),
        ],
    )
    assert_tables_equal(
        sample_portfolio.fct_status.filter(ALPHA_IN_CORE).select(*POSITION_COLUMNS),
        [(10, 800, 3000)],
    )


def test_unpriced_asset_adds_cost_but_no_profit_to_group(spark):
    assets = [
        (*asset[:8], "EUR", asset[9]) if asset[0] == "Beta" else asset
        for asset in ASSETS
    ]
    stock_df = portfolio(spark, assets=assets).status_by_asset_groups.filter(
        "asset_main_group = 'stock'"
    )
    assert_tables_equal(
        stock_df.drop("balance_percentage"), [("stock", 3500, 3000, 1000, -14.285714)]
    )


def test_lump_sum_in_two_strategies_fails_reconciliation(spark):
    sample_portfolio = portfolio(
        spark, trades=[*TRADES, make_nok_trade("Fund", 100.0, 999999)]
    )
    assert_tables_equal(
        sample_portfolio.status_by_assets.filter("asset_name = 'Fund'").select(
            *POSITION_COLUMNS
        ),
        [(999999, 1100, 1500)],
    )
    assert_tables_equal(
        reconcile_reports(sample_portfolio),
        [("Sum mismatch between balance views", 7500, 7500, 9000)],
    )


def test_zero_cost_holding_has_profit_but_null_percentage(spark):
    zero_cost_portfolio = portfolio(
        spark,
        trades=[make_nok_trade("New", 0.0, 1)],
        assets=[make_nok_asset("New", 10.0)],
    )
    assert_tables_equal(
        zero_cost_portfolio.status_by_assets.select("profit", "profit_percentage"),
        [(10, None)],
    )


def test_duplicate_asset_causes_join_fanout_in_reports(spark):
    sample_portfolio = portfolio(spark, assets=[*ASSETS, ASSETS[0]])
    assert sample_portfolio.fct_status.filter("asset_name = 'Alpha'").count() == 8
    assert_tables_equal(
        sample_portfolio.status_by_assets.filter("asset_name = 'Alpha'").select(
            *POSITION_COLUMNS
        ),
        [(40, 8000, 12000)] * 2,
    )


def test_assets_are_retained_when_fx_rates_are_empty(spark):
    assert_tables_equal(
        portfolio(spark, fx_rates=[]).stg_assets.select("price"),
        zip([None, None, 1500, 70]),
    )


def test_unknown_asset_is_reported_in_null_group(spark):
    groups_df = portfolio(
        spark, trades=[*TRADES, make_nok_trade("Unknown", 5.0, 2)]
    ).status_by_asset_groups
    assert_tables_equal(
        groups_df.filter("asset_main_group IS NULL"),
        [(None, 10, None, None, None, None)],
    )
