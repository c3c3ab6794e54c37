"""Tests for data quality checks and asset name audits."""

import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest

from kronefolio.quality import queries
from kronefolio.quality.asset_names import suggest_asset_names
from kronefolio.quality.ledger_audits import unconverted_trades
from kronefolio.quality.links import FOREIGN_KEY_VIOLATIONS, orphan_trades
from kronefolio.quality.repair import repair_ledger, repaired_table
from kronefolio.quality.report import (
    all_checks_passed,
    portfolio_checks,
    quality_report,
)
from kronefolio.schemas import TRADE_KEY
from tests.brute_force import edit_distance, group_rows
from tests.compare import assert_tables_equal
from tests.golden import (
    RATES,
    TABLES,
    TRADES,
    make_nok_asset,
    make_nok_trade,
    portfolio,
)
from tests.tables import june, read_rows, run_reference_sql, write_tables
from tests.work import measure


def test_clean_portfolio_passes_all_checks(spark):
    report = quality_report(portfolio(spark))
    assert report.count() == 16 and all_checks_passed(report)


def test_each_violation_fails_corresponding_check(spark):
    oversold_trade = make_nok_trade("Gone", 60.0, -1, "unlisted")
    invalid_portfolio = portfolio(
        spark,
        trades=[*TRADES, oversold_trade, oversold_trade],
        fx_rates=[(june(3), None, 1.0), *RATES, RATES[0]],
    )
    report = quality_report(invalid_portfolio)
    expected_failures = [
        ("not_null", "fx_rates", "usdnok", 1),
        ("not_null", "stg_fx", "usdnok", 2),
        ("unique", "fx_rates", "date", 1),
        ("relationship", "trades", "strategy_name", 2),
        ("unique_combination", "trades", "trade_key", 1),
        ("non_negative", "fct_status", "purchase_amounts", 1),
        ("non_negative", "fct_status", "balance", 1),
    ]
    assert_tables_equal(report.filter("failures > 0"), expected_failures)
    assert not all_checks_passed(report)


def test_foreign_trades_are_unconverted_without_fx_rates(spark):
    source = portfolio(spark, fx_rates=[])
    assert_tables_equal(
        unconverted_trades(source.trades, source.fx_rates).select("cause"),
        [("no_rates",)] * 4,
    )


def suggestions(data_dir):
    def normalize(name):
        return " ".join(unicodedata.normalize("NFC", name).lower().split())

    known_names = {row["asset_name"] for row in read_rows(data_dir, "assets")} - {None}
    expected = []
    for name, count in Counter(
        row["asset_name"] for row in read_rows(data_dir, "trades")
    ).items():
        if name is not None and name not in known_names:
            distance, best_match = min(
                (edit_distance(normalize(name), normalize(candidate)), candidate)
                for candidate in known_names
            )
            expected.append(
                (name, count, best_match, distance)
                if distance <= 2
                else (name, count, None, None)
            )
    return expected


def test_suggestions_match_brute_force_search(spark, data_dir):
    assert_tables_equal(
        queries.suggest_asset_names(spark, data_dir), suggestions(data_dir)
    )


def test_repair_matches_python_reference(spark, data_dir):
    assets = read_rows(data_dir, "assets")
    suggested_names = {
        name: suggestion for name, _, suggestion, _ in suggestions(data_dir)
    }
    asset_id_by_name = {
        row["asset_name"]: row["asset_id"]
        for row in run_reference_sql("current_assets", data_dir).to_pylist()
    }
    valid_values = {
        column: {None, *(row[column] for row in assets)}
        for column in ("asset_name", "asset_id")
    }
    valid_values["strategy_name"] = {
        row["name"] for row in read_rows(data_dir, "strategies")
    }
    expected = []
    for trade in read_rows(data_dir, "trades"):
        row = dict(trade)
        if suggested_names.get(row["asset_name"]) is not None:
            row["asset_name"] = suggested_names[row["asset_name"]]
        if row["asset_id"] not in valid_values["asset_id"]:
            row["asset_id"] = asset_id_by_name.get(row["asset_name"], row["asset_id"])
        violations = (
            violation
            for violation, column in FOREIGN_KEY_VIOLATIONS.items()
            if row[column] not in valid_values[column]
        )
        expected.append(
            row
            | {
                "mended": row != trade,
                "intact": row == trade,
                "status": next(violations, "repeated_key"),
            }
        )
    sort_columns = (
        "version",
        "strategy_name",
        "strategy_details",
        "asset_id",
        "currency",
        "intact",
    )
    for candidates in group_rows(
        (row for row in expected if row["status"] == "repeated_key"), *TRADE_KEY
    ).values():
        max(
            candidates,
            key=lambda row: [
                (row[column] is not None, row[column]) for column in sort_columns
            ],
        )["status"] = "accepted"
    assert_tables_equal(queries.repair_ledger(spark, data_dir), expected)


def test_repair_writes_each_trade_once_and_shuffles_only_hashes(
    spark, no_broadcast, tmp_path
):
    trades = [make_nok_trade("Fund", float(i), 1) for i in range(5000)]
    data_dir = write_tables(
        tmp_path,
        **TABLES | {"trades": [*trades, trades[1], make_nok_trade("Fnd", -0.0, 1)]},
    )
    with measure(spark) as metrics:
        repaired_df = queries.repair_ledger(spark, data_dir)
    assert_tables_equal(
        repaired_df.groupBy("status").count(), [("accepted", 5000), ("repeated_key", 2)]
    )
    # Keys are counted twice: once to detect duplicates and once to validate the accepted rows.
    assert metrics.written_rows < 1.1 * len(
        trades
    ) and metrics.shuffled_rows < 2.2 * len(trades)


@pytest.fixture
def widely_traded(spark):
    """Return a portfolio with 16 trade partitions per core, each trading 500 assets once. One asset is unknown."""
    num_partitions = 16 * spark.sparkContext.defaultParallelism
    source = portfolio(
        spark, assets=[make_nok_asset(chr(0xAC00 + i), 1.0) for i in range(1, 500)]
    )
    trades = [
        make_nok_trade(chr(0xAC00 + i % 500), float(i), 1)
        for i in range(500 * num_partitions)
    ]
    trades_rdd = spark.sparkContext.parallelize(trades, num_partitions)
    source.trades = spark.createDataFrame(
        trades_rdd, source.trades.schema
    ).localCheckpoint()
    return source


def test_repair_does_not_shuffle_every_asset_from_every_partition(
    spark, no_broadcast, widely_traded, tmp_path
):
    with measure(spark) as metrics:
        repaired_df = repair_ledger(widely_traded, repaired_table(spark, str(tmp_path)))
    trade_count = widely_traded.trades.count()
    expected = [
        ("accepted", True, trade_count // 500),
        ("accepted", False, trade_count - trade_count // 500),
    ]
    assert_tables_equal(repaired_df.groupBy("status", "mended").count(), expected)
    # Allow two key hashes per trade, plus a fixed number of rows per name for fuzzy matching and lookups.
    assert metrics.shuffled_rows < 2.25 * trade_count + 30 * 500


def test_foreign_key_checks_do_not_shuffle_every_asset_from_every_partition(
    spark, no_broadcast, widely_traded
):
    trade_count = widely_traded.trades.count()
    widely_traded.fct_status = portfolio(spark).fct_status.localCheckpoint()
    with measure(spark) as orphan_metrics:
        orphans_df = orphan_trades(
            widely_traded.trades, widely_traded.assets, widely_traded.strategies
        )
        assert orphans_df.count() == trade_count // 500
    with measure(spark) as check_metrics:
        (asset_name_check,) = (
            check
            for check in portfolio_checks(widely_traded)
            if check.column == "asset_name"
        )
        assert_tables_equal(
            asset_name_check.offenders.select("asset_name", "count"),
            [("가", trade_count // 500)],
        )
    assert (
        max(orphan_metrics.shuffled_rows, check_metrics.shuffled_rows)
        < trade_count / 8 + 4 * 500
    )


def test_repaired_table_dictionary_encodes_high_cardinality_names(spark, tmp_path):
    table = repaired_table(spark, str(tmp_path))
    names_df = spark.range(0, 400_000, numPartitions=1).selectExpr(
        "md5(string(id DIV 2 % 50000)) AS asset_name"
    )
    base_trade_df = (
        portfolio(spark, trades=TRADES[:1]).trades.drop("asset_name").hint("broadcast")
    )
    audit_exprs = (
        "false AS mended",
        "'accepted' AS status",
        "asset_name AS old_asset_name",
        "asset_id AS old_asset_id",
    )
    table.overwrite(names_df.crossJoin(base_trade_df).selectExpr("*", *audit_exprs))
    (path,) = tmp_path.rglob("*.parquet")
    assert (
        pq.read_metadata(path).row_group(0).column(0).total_uncompressed_size
        < 50_000 * 36 + 400_000 * 3
    )


def test_old_names_are_stored_only_for_repaired_rows_and_filled_on_read(
    spark, tmp_path
):
    trades = [make_nok_trade("Fund", 1.0, 1), make_nok_trade("Fnd", 2.0, 1)]
    table = repaired_table(spark, str(tmp_path))
    for df in (repair_ledger(portfolio(spark, trades=trades), table), table.read()):
        assert_tables_equal(
            df.select("old_asset_name", "asset_name"),
            [("Fund", "Fund"), ("Fnd", "Fund")],
        )
    assert_tables_equal(
        spark.read.parquet(*table.folders()).select("old_asset_name"),
        [(None,), ("Fnd",)],
    )


def test_long_names_are_compared_without_truncation(spark):
    prefix = "Evergreen Feeder Units, " * 400
    source = portfolio(
        spark,
        trades=[
            make_nok_trade(prefix + "Clas B", 1.0, 1),
            make_nok_trade(prefix + "Other C", 1.0, 1),
        ],
        assets=[
            make_nok_asset(prefix + "Class A", 1.0),
            make_nok_asset(prefix + "Class B", 1.0),
        ],
    )
    suggestions_df = suggest_asset_names(source.trades, source.assets).select(
        "suggested_name", "distance"
    )
    assert_tables_equal(suggestions_df, [(prefix + "Class B", 1), (None, None)])
