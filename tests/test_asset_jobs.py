"""Tests for parsing asset worksheets and maintaining the asset table."""

from itertools import groupby, zip_longest
from operator import itemgetter

from kronefolio.ingest import assets, queries
from kronefolio.sources.sheets import read_sheet
from tests import brute_force, golden
from tests.compare import assert_tables_equal
from tests.tables import at, make_source_df, june, write_tables


def test_read_sheet_matches_csv_parser(spark, data_dir):
    assert_tables_equal(
        queries.read_sheet(spark, data_dir), brute_force.read_sheet_records(data_dir)
    )


def test_loads_latest_valid_record_per_asset(spark, data_dir):
    latest_by_asset = {
        record["asset_name"]: record
        for record in brute_force.read_valid_asset_records(data_dir)
    }
    assert_tables_equal(
        queries.load_asset_sheets(spark, data_dir), latest_by_asset.values()
    )


def test_invalid_records_are_rejected(spark, data_dir):
    get_record_key = itemgetter("file_id", "row_no")
    valid_keys = set(
        map(get_record_key, brute_force.read_valid_asset_records(data_dir))
    )
    invalid_keys = (
        set(map(get_record_key, brute_force.read_sheet_records(data_dir))) - valid_keys
    )
    assert_tables_equal(
        queries.invalid_asset_records(spark, data_dir).select("file_id", "row_no"),
        invalid_keys,
    )


def test_asset_class_history_matches_scd2_reference(spark, data_dir):
    expected = []
    for records in brute_force.group_rows(
        brute_force.read_valid_asset_records(data_dir), "asset_name"
    ).values():
        snapshots = {record["exported_at"]: record for record in records}.values()
        versions = [
            next(group)
            for _, group in groupby(
                snapshots, itemgetter("main_group", "sub_group", "sector", "region")
            )
        ]
        for version, next_version in zip_longest(versions, versions[1:], fillvalue={}):
            expected.append(
                {
                    **version,
                    "valid_from": version["exported_at"],
                    "valid_to": next_version.get("exported_at"),
                }
            )
    assert_tables_equal(queries.asset_class_history(spark, data_dir), expected)


def test_read_sheet_handles_long_quoted_and_empty_cells(spark):
    long_cell = 'say "hi",\r\n' * 50_000
    escaped_cell = long_cell.replace('"', '""')
    body = f'\n"b",a\r\n"{escaped_cell}", 007 \n\n,\n""\n5" disk,"""",surplus'
    records_df = read_sheet(
        spark.createDataFrame([(body,)], "body string"), ["a", "b", "c"]
    )
    expected = [
        (1, " 007 ", long_cell, None),
        (2, None, None, None),
        (3, None, None, None),
        (4, '"', '5" disk', None),
    ]
    assert_tables_equal(records_df, expected)


def test_invalid_record_is_rejected_with_reason_and_older_record_is_loaded(
    spark, tmp_path
):
    header = "asset_name,main_group,price,currency,updated_at\n"
    files = [
        (1, at("2025-06-01"), header + "Alpha,stock,25,USD,2025/6/1"),
        (2, at("2025-06-02"), header + "Alpha,stock,#N/A,USD,2025/6/2"),
    ]
    table = assets.asset_table(spark, str(tmp_path))
    load_result = assets.load_asset_sheets(
        make_source_df(spark, "asset_sheet_files", files), table
    )
    assert_tables_equal(load_result.rejected, [(2, 1, "Alpha", "invalid price")])
    assert_tables_equal(
        table.read().select("asset_name", "price", "file_id"), [("Alpha", 25, 1)]
    )


def test_refresh_asset_prices_is_idempotent(spark, tmp_path):
    seed_dir = write_tables(tmp_path / "seed", assets=golden.ASSETS[:1])
    table = assets.asset_table(
        spark, str(tmp_path / "assets"), seed=f"{seed_dir}/assets.parquet"
    )
    bars_df = make_source_df(
        spark,
        "price_bars",
        [("ALP", at("2025-06-06 16:00"), 26.0), ("ALP", at("2025-06-09"), 0.0)],
    )
    assert [
        assets.refresh_asset_prices(bars_df, table).first().refreshed for _ in range(2)
    ] == [True, False]
    assert_tables_equal(table.read().select("price", "updated_at"), [(26, june(6))])
