"""End-to-end CLI tests, from raw input directories to published reports."""

import csv
import datetime
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from kronefolio.cli import main
from kronefolio.schemas import ASSETS, TRADES
from kronefolio.sources.folders import latest_trade_sheets
from kronefolio.streaming.alerts import alert_table
from kronefolio.streaming.prices import latest_price_table
from kronefolio.streaming.trade_totals import live_position_table, turnover_table
from kronefolio.warehouse import Warehouse
from tests import golden
from tests.compare import assert_tables_equal
from tests.tables import at, run_reference_sql
from tests.work import measure

FETCHED_AT = at("2025-06-11 08:00")


def write_sheet(path, header, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    formatted_rows = [
        [
            f"{cell:%Y/%m/%d}" if isinstance(cell, datetime.date) else cell
            for cell in row
        ]
        for row in rows
    ]
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(row[::-1] for row in [header, *formatted_rows])


@pytest.fixture
def raw(tmp_path):
    write_sheet(tmp_path / "sheets/2025-06-10/1.csv", TRADES.names, golden.TRADES[:5])
    write_sheet(tmp_path / "sheets/2025-06-10/2.csv", TRADES.names, golden.TRADES[5:])
    write_sheet(tmp_path / "assets/list.csv", ASSETS.names, golden.ASSETS)
    write_sheet(tmp_path / "strategies/list.csv", ["name"], golden.STRATEGIES)
    for feed in ("daily", "history"):
        path = tmp_path / "feed" / feed / "rates.xml"
        path.parent.mkdir(parents=True)
        path.write_text(golden.FEED)
        os.utime(path, (FETCHED_AT.replace(tzinfo=datetime.UTC).timestamp(),) * 2)
    return tmp_path


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def run(warehouse, *args):
    return main([*map(str, args), "--warehouse", warehouse.path])


def test_append_sync_and_backfill_rates(raw, warehouse, caplog):
    run(warehouse, "append-rates", raw / "feed", "--lookback-days", 5)
    run(warehouse, "sync-rates", raw / "feed")
    run(warehouse, "backfill-rates", raw / "feed", "--as-of", "2025-06-12")
    staged_counts = [
        line.split()[0] for line in caplog.messages if "rows staged" in line
    ]
    assert staged_counts == ["2", "1", "3"]
    assert_tables_equal(
        warehouse.rates.read().drop("doc_id"),
        [(*rate, "history", FETCHED_AT) for rate in golden.RATES],
    )


def test_streams_resume_and_ingest_new_files(raw, warehouse):
    run(warehouse, "stream", "rates", raw / "feed")
    assert_tables_equal(warehouse.portfolio().fx_rates, golden.RATES[-1:])
    run(warehouse, "stream", "transactions", raw / "sheets")
    corrected_trade = (*golden.TRADES[0][:-1], 2)
    write_sheet(raw / "sheets/2025-06-11/1.csv", TRADES.names, [corrected_trade])
    run(warehouse, "stream", "transactions", raw / "sheets")
    assert_tables_equal(warehouse.ledger.read(), [corrected_trade, *golden.TRADES[1:]])


def test_sync_updates_positions_with_new_trades_and_rates(raw, warehouse):
    def sync_and_get_position():
        run(warehouse, "sync-trades", raw / "sheets", "--positions")
        return (
            warehouse.positions.read()
            .filter("asset_name = 'Alpha' AND strategy_name = 'core'")
            .first()[-2:]
        )

    assert sync_and_get_position() == (5, None)
    run(warehouse, "backfill-rates", raw / "feed")
    assert sync_and_get_position() == (5, 800)
    write_sheet(
        raw / "sheets/2025-06-11/3.csv",
        TRADES.names,
        [golden.make_nok_trade("Alpha", 100.0, 2)],
    )
    assert sync_and_get_position() == (7, 1000)


@pytest.mark.parametrize(
    ("stream", "source", "table", "query"),
    [
        ("positions", "trades", live_position_table, "stream_positions"),
        ("turnover", "trades", turnover_table, "stream_weekly_turnover"),
        ("alerts", "trades", alert_table, "stream_trade_alerts"),
        ("prices", "price_bars", latest_price_table, "stream_latest_prices"),
    ],
)
def test_live_tables_match_reference_sql(
    spark, warehouse, awkward_dir, stream, source, table, query
):
    run(
        warehouse,
        "stream",
        stream,
        f"{awkward_dir}/{source}.parquet",
        "--seed-dir",
        awkward_dir,
    )
    expected = run_reference_sql(query, awkward_dir)
    assert_tables_equal(
        table(spark, f"{warehouse.path}/live/{stream}")
        .read()
        .select(*expected.column_names),
        expected,
    )


def test_invalid_export_date_directory_fails_sync_and_stream(raw, warehouse):
    write_sheet(raw / "sheets/yesterday/3.csv", TRADES.names, golden.TRADES)
    with pytest.raises(ValueError, match="cannot read an export day"):
        run(warehouse, "sync-trades", raw / "sheets")
    with pytest.raises(PySparkException, match="cannot read an export day"):
        run(warehouse, "stream", "transactions", raw / "sheets")


def test_superseded_exports_are_not_read_even_if_latest_is_empty(spark, raw, warehouse):
    write_sheet(raw / "sheets/2025-06-11/1.csv", TRADES.names, [])
    write_sheet(raw / "sheets/2025-6-9/2.csv", TRADES.names, golden.TRADES)
    with measure(spark) as metrics:
        latest_trade_sheets(spark, str(raw / "sheets"))
    assert metrics.read_rows == 2
    run(warehouse, "sync-trades", raw / "sheets")
    assert_tables_equal(warehouse.ledger.read(), golden.TRADES[5:])


def test_import_ledger_round_trips_json_and_fails_on_invalid_record(
    warehouse, tmp_path
):
    lines = [
        json.dumps(dict(zip(TRADES.names, trade)), default=str)
        for trade in golden.TRADES
    ]
    (tmp_path / "good.jsonl").write_text("\n\n".join(lines))
    (tmp_path / "bad.jsonl").write_text('{"date": "2025-06-05"}')
    run(warehouse, "import-ledger", tmp_path / "good.jsonl")
    with pytest.raises(PySparkException, match="bad.jsonl: missing price"):
        run(warehouse, "import-ledger", tmp_path / "bad.jsonl")
    assert_tables_equal(warehouse.ledger.read(), golden.TRADES)


def test_merge_records_and_refresh_prices_update_seeded_tables(warehouse, awkward_dir):
    run(
        warehouse,
        "merge-records",
        f"{awkward_dir}/trade_records.parquet",
        "--seed-dir",
        awkward_dir,
    )
    run(
        warehouse,
        "refresh-prices",
        f"{awkward_dir}/price_bars.parquet",
        "--seed-dir",
        awkward_dir,
    )
    assert_tables_equal(
        warehouse.portfolio().trades,
        run_reference_sql("upsert_versioned", awkward_dir).drop_columns("action"),
    )
    assert_tables_equal(
        warehouse.portfolio().assets,
        run_reference_sql("refresh_asset_prices", awkward_dir).drop_columns(
            "refreshed"
        ),
    )


def test_query_command_writes_parquet(spark, awkward_dir, tmp_path):
    main(["query", "rate_gaps", awkward_dir, "--out", str(tmp_path / "out")])
    assert_tables_equal(
        pq.read_table(tmp_path / "out"), run_reference_sql("rate_gaps", awkward_dir)
    )
