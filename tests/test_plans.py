"""Tests for building and publishing the models, and for the full refresh."""

from itertools import pairwise

import pytest
from kronefolio.ingest.queries import load_asset_sheets
from kronefolio.plans import queries
from kronefolio.plans.build import build_models
from kronefolio.plans.refresh import refresh_portfolio
from kronefolio.warehouse import Warehouse
from tests import brute_force, golden
from tests.compare import assert_tables_equal
from tests.tables import read_rows, run_reference_sql, write_tables


def build_refreshed_tables(data_dir):
    backfilled_rates = brute_force.upsert_rates(
        read_rows(data_dir, "fx_rates"), brute_force.get_history_rate_updates(data_dir)
    )
    return {
        "fx_rates": brute_force.upsert_rates(
            backfilled_rates, brute_force.get_daily_rate_updates(data_dir)
        ),
        "trades": run_reference_sql("sync_transactions", data_dir).to_pylist(),
    }


@pytest.fixture
def published(spark, own_catalog, tmp_path):
    warehouse = Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        write_tables(tmp_path / "seed", **golden.TABLES),
    )
    build_models(warehouse)
    return warehouse


def test_profit_change_is_attributed_per_load(spark, awkward_dir):
    refreshed_tables = build_refreshed_tables(awkward_dir) | {
        "assets": run_reference_sql("refresh_asset_prices", awkward_dir).to_pylist()
    }
    reports = (
        run_reference_sql(
            "status_by_strategies",
            awkward_dir,
            **dict(list(refreshed_tables.items())[:load_count])
        )
        for load_count in range(4)
    )
    profit_snapshots = [
        {row["strategy_name"]: row["profit"] for row in report.to_pylist()}
        for report in reports
    ]
    expected = []
    for strategy in set().union(*profit_snapshots):
        profits = [snapshot.get(strategy) or 0 for snapshot in profit_snapshots]
        profit_deltas = (
            after - before if abs(after - before) >= 0.01 else 0
            for before, after in pairwise(profits)
        )
        expected.append((strategy, profits[0], *profit_deltas, profits[-1]))
    assert_tables_equal(queries.explain_profit_change(spark, awkward_dir), expected)
