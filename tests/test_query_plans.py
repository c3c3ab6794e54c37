"""Tests for the physical plan properties that queries need to scale."""

import re

import pytest
from pyspark.sql import functions as F

from kronefolio import Portfolio
from kronefolio.analytics.valuation import daily_strategy_value
from kronefolio.operators.joins import skewed_join
from kronefolio.registry import all_queries
from kronefolio.session import settings
from kronefolio.sources.tables import read_source
from tests.work import measure

QUERIES = all_queries()

LARGE_QUERIES = [
    "sync_transactions",
    "upsert_versioned",
    "refresh_changed_positions",
    "stream_trade_alerts",
    "stg_transactions",
    "stg_assets",
    "status_by_assets",
    "status_by_asset_groups",
    "status_by_strategies",
    "read_sheet",
    "feed_cross_rates",
    "trade_version_history",
    "closing_prices",
    "off_market_trades",
    "rolling_volatility",
    "market_sensitivity",
    "month_end_holdings",
    "money_weighted_return",
    "strategy_drawdown",
]


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", LARGE_QUERIES)
def test_large_queries_avoid_python_udfs_and_broadcast_only_calendars_and_filters(
    spark, awkward_dir, no_broadcast, name
):
    with measure(spark) as metrics:
        QUERIES[name](spark, awkward_dir).collect()
    assert not re.search("Cartesian|NestedLoop|EvalPython|Pandas", metrics.plans)
    broadcast_keys = re.findall(r"BroadcastHashJoin \[.*?], \[(\w+)", metrics.plans)
    assert set(broadcast_keys) <= {"date", "_word"}


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("quality_report", "trades", 3),
        ("status_by_assets", "trades", 1),
        ("load_records", "trade_records", 1),
        ("type_transactions", "trade_sheet", 1),
        ("trade_version_history", "trade_sheet", 1),
    ],
)
def test_large_inputs_have_no_redundant_scans(
    spark, awkward_dir, no_broadcast, name, table, scans
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}), measure(
        spark
    ) as metrics:
        QUERIES[name](spark, awkward_dir).collect()
    assert len(re.findall(rf"FileScan .*/{table}\.parquet", metrics.plans)) == scans


def test_daily_strategy_value_does_not_shuffle_raw_trades(
    spark, awkward_dir, no_broadcast
):
    portfolio = Portfolio.read(spark, awkward_dir)
    portfolio.trades = portfolio.trades.withColumn(
        "copy", F.expr("explode(sequence(1, 1000))")
    ).drop("copy")
    with measure(spark) as metrics:
        daily_strategy_value(
            portfolio, read_source(spark, awkward_dir, "price_bars")
        ).collect()
    assert metrics.shuffled_rows < portfolio.trades.count() / 10


def test_fx_conversion_pushes_down_filters_and_does_not_shuffle_trades(
    spark, awkward_dir, plan
):
    plan_text = plan(
        Portfolio.read(spark, awkward_dir).stg_transactions.where(
            "date >= '2024-06-01'"
        )
    )
    assert "GreaterThanOrEqual(date,2024-06-01)" in plan_text
    assert not re.search(r"\) Exchange\nInput .*asset_name", plan_text)


def test_skewed_join_broadcasts_only_the_lookup_table(spark, plan):
    fact_df = spark.range(10).selectExpr("id AS key")
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS value")
    assert "Inner, BuildRight" in plan(
        skewed_join(fact_df, lookup_df, ["key"], "inner"), "simple"
    )


def test_aqe_splits_partitions_still_skewed_after_salting(spark, no_broadcast, plan):
    fact_df = spark.range(0, 4_000_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS key", "hash(id) AS x"
    )
    lookup_df = spark.range(500).groupBy(F.col("id").alias("key")).count()
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, scaled_down_conf):
        totals_df = (
            skewed_join(fact_df, lookup_df, ["key"]).groupBy("key").sum("x", "count")
        )
        totals_df.collect()
    assert "SortMergeJoin(skew=true)" in plan(totals_df, "simple")


def test_stale_holdings_prunes_unused_columns(spark, awkward_dir, plan):
    plan_text = plan(QUERIES["stale_holdings"](spark, awkward_dir))
    assert "ReadSchema: struct<asset_name:string,amounts:bigint>" in plan_text


def test_top_holdings_applies_window_group_limit_before_shuffle(
    spark, awkward_dir, plan
):
    assert re.search(
        r"WindowGroupLimit .*10, Partial",
        plan(QUERIES["top_holdings"](spark, awkward_dir), "simple"),
    )
