"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kronefolio import Portfolio
from kronefolio.ingest.rates import backfill_rates, sync_daily_rates
from kronefolio.sources.tables import stream_table
from kronefolio.streaming import alerts, loaders, prices, queries, trade_totals
from kronefolio.warehouse import Warehouse
from tests import brute_force
from tests.compare import assert_tables_equal
from tests.golden import FEED, make_nok_trade, portfolio
from tests.stops import stop_at_write
from tests.tables import (
    make_arrow_table,
    at,
    make_source_df,
    june,
    read_rows,
    run_reference_sql,
    write_tables,
)
from tests.work import measure


def inbox(spark, base_dir, table_name, batches):
    """Return a file stream that delivers each batch as a separate micro-batch, in order."""
    (base_dir / "inbox").mkdir()
    for batch_id, rows in enumerate(batches):
        path = base_dir / "inbox" / f"{batch_id}.parquet"
        pq.write_table(make_arrow_table(table_name, rows), path)
        os.utime(path, (1000 + batch_id, 1000 + batch_id))
    return stream_table(spark, table_name, str(base_dir / "inbox"), files_per_batch=1)


def make_shuffled_inbox(spark, base_dir, table_name, data_dir):
    rows = read_rows(data_dir, table_name)
    random.Random(2).shuffle(rows)
    return inbox(spark, base_dir, table_name, [rows[offset::3] for offset in range(3)])


def run_with_restarts(start_query, base_dir, table_name):
    """Fail the stream between a write and its checkpoint commit, then before a write, then run it to completion."""
    checkpoint_dir = str(base_dir / "checkpoint")
    for write_completed in (True, False):
        with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_write(
            table_name, write_completed
        ):
            start_query(checkpoint_dir).awaitTermination()
    start_query(checkpoint_dir).awaitTermination()


def test_exports_are_applied_in_date_order(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_tables_equal(
        queries.stream_transactions(spark, data_dir),
        brute_force.replay_daily_syncs(data_dir),
    )


def test_version_reverted_in_later_export_is_applied_as_update(spark, tmp_path):
    def make_export_row(export_day, name, details, version):
        return (
            1,
            june(export_day),
            ord(name),
            "2025/6/5",
            name,
            "",
            "1",
            "NOK",
            "1",
            "core",
            details,
            version,
        )

    sheet_rows = [
        make_export_row(10, "A", "raised", "2"),
        make_export_row(11, "A", "put back", ""),
    ]
    sheet_rows += [
        make_export_row(10, "B", "entered", ""),
        make_export_row(11, "B", "corrected", "1"),
        make_export_row(12, "B", "ignored", "1"),
    ]
    data_dir = write_tables(
        tmp_path, trades=[make_nok_trade("A", 1.0, 1)] * 2, trade_sheet=sheet_rows
    )
    ledger_df = queries.stream_transactions(spark, data_dir).select(
        "asset_name", "strategy_details", "version"
    )
    assert_tables_equal(
        ledger_df,
        [("A", "put back", None), ("A", "put back", None), ("B", "corrected", 1)],
    )


def test_first_batch_does_not_shuffle_seed_ledger(spark, no_broadcast, tmp_path):
    trades = [make_nok_trade("A", float(i), 1) for i in range(5000)]
    sheet_rows = [
        (1, june(10), ord(name), "2025/6/5", name, "", "1", "NOK", "1", "core", "", "2")
        for name in "AB"
    ]
    data_dir = write_tables(tmp_path, trades=trades, trade_sheet=sheet_rows)
    with measure(spark) as metrics:
        ledger_df = queries.stream_transactions(spark, data_dir)
    assert_tables_equal(
        ledger_df.groupBy("asset_name", "version").count(),
        [("A", None, 4999), ("A", 2, 1), ("B", 2, 1)],
    )
    assert metrics.shuffled_rows < len(trades) / 10


def test_daily_exports_are_applied_exactly_once(spark, awkward_dir, tmp_path):
    rows_by_day = brute_force.group_rows(
        read_rows(awkward_dir, "trade_sheet"), "exported_on"
    )
    daily_exports = [rows_by_day[day] for day in sorted(rows_by_day)]
    batches = [daily_exports[1] + daily_exports[0], daily_exports[2]]
    exports = inbox(spark, tmp_path, "trade_sheet", batches)
    warehouse = Warehouse(spark, str(tmp_path), seed_dir=awkward_dir)
    start_query = partial(
        loaders.stream_transactions, exports, warehouse.ledger, warehouse.refused_sheets
    )
    run_with_restarts(start_query, tmp_path, "trades")

    assert warehouse.ledger.version == len(batches)
    assert_tables_equal(
        warehouse.ledger.read(), brute_force.replay_daily_syncs(awkward_dir)
    )
    typed_rows = run_reference_sql("type_transactions", awkward_dir).to_pylist()
    invalid_exports = brute_force.group_rows(
        (row for row in typed_rows if not row["export_ok"]), "sheet_id", "exported_on"
    )
    assert_tables_equal(
        warehouse.refused_sheets.read()
        .filter("reason LIKE '%invalid%'")
        .drop("reason"),
        invalid_exports,
    )


def test_streamed_rates_include_source_doc_id(spark, data_dir):
    expected = brute_force.upsert_rates(
        read_rows(data_dir, "fx_rates"), brute_force.get_daily_rate_updates(data_dir)
    )
    assert_tables_equal(queries.stream_rates(spark, data_dir), expected)


def test_late_document_does_not_overwrite_newer_rates(spark, awkward_dir, tmp_path):
    documents = make_shuffled_inbox(spark, tmp_path, "rate_feed", awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path), seed_dir=awkward_dir)
    start_query = partial(
        loaders.stream_rates, documents, warehouse.rates, warehouse.rejected_documents
    )
    run_with_restarts(start_query, tmp_path, "fx_rates")

    updates = brute_force.get_daily_rate_updates(awkward_dir)
    expected = brute_force.upsert_rates(read_rows(awkward_dir, "fx_rates"), updates)
    assert_tables_equal(warehouse.rates.read().drop("feed", "fetched_at"), expected)
    daily_doc_ids = {
        row["doc_id"]
        for row in read_rows(awkward_dir, "rate_feed")
        if row["feed"] == "daily"
    }
    assert_tables_equal(
        warehouse.rejected_documents.read().select("doc_id"),
        zip(daily_doc_ids - {row["doc_id"] for row in updates}),
    )


def test_daily_document_overwrites_more_recently_fetched_backfill(spark, tmp_path):
    history_doc = (2, "history", at("2025-06-12"), FEED)
    daily_doc = (1, "daily", at("2025-06-11"), FEED)
    stream_warehouse, batch_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("streamed", "synced")
    )
    for warehouse in (stream_warehouse, batch_warehouse):
        backfill_rates(
            make_source_df(spark, "rate_feed", [history_doc]), warehouse.rates
        )
    documents = inbox(spark, tmp_path, "rate_feed", [[daily_doc]])
    loaders.stream_rates(
        documents,
        stream_warehouse.rates,
        stream_warehouse.rejected_documents,
        f"{tmp_path}/at",
    ).awaitTermination()
    sync_daily_rates(
        make_source_df(spark, "rate_feed", [daily_doc]), batch_warehouse.rates
    )
    assert_tables_equal(stream_warehouse.rates.read(), batch_warehouse.rates.read())


def test_positions_count_each_trade_exactly_once(spark, awkward_dir, tmp_path):
    trades = make_shuffled_inbox(spark, tmp_path, "trades", awkward_dir)
    fx_calendar = Portfolio.read(spark, awkward_dir).stg_fx
    table = trade_totals.live_position_table(spark, str(tmp_path / "live"))
    run_with_restarts(
        partial(trade_totals.stream_positions, trades, fx_calendar, table),
        tmp_path,
        "live",
    )
    assert_tables_equal(
        table.read().drop("is_lump"), run_reference_sql("stream_positions", awkward_dir)
    )


def test_running_quantity_equal_to_sentinel_is_not_treated_as_lump_sum(spark, tmp_path):
    trades = inbox(
        spark,
        tmp_path,
        "trades",
        [[make_nok_trade("A", 1.0, quantity)] for quantity in (999998, 1, 5)],
    )
    table = trade_totals.live_position_table(spark, str(tmp_path / "live"))
    query = trade_totals.stream_positions(
        trades, portfolio(spark).stg_fx, table, str(tmp_path / "at"), "0.1 seconds"
    )
    query.processAllAvailable()
    query.stop()
    assert_tables_equal(table.read().select("purchase_amounts"), [(1000004,)])


def test_table_rejects_stream_with_different_checkpoint(spark, tmp_path):
    trades = inbox(spark, tmp_path, "trades", [[make_nok_trade("A", 1.0, 1)]])
    table = trade_totals.live_position_table(spark, str(tmp_path / "live"))
    start_query = partial(
        trade_totals.stream_positions, trades, portfolio(spark).stg_fx, table
    )
    start_query(str(tmp_path / "first")).awaitTermination()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        start_query(str(tmp_path / "second")).awaitTermination()
    assert table.version == 1


def test_late_trades_update_weekly_turnover(spark, awkward_dir, tmp_path):
    trades = make_shuffled_inbox(spark, tmp_path, "trades", awkward_dir)
    fx_calendar = Portfolio.read(spark, awkward_dir).stg_fx
    table = trade_totals.turnover_table(spark, str(tmp_path / "live"))
    run_with_restarts(
        partial(trade_totals.stream_weekly_turnover, trades, fx_calendar, table),
        tmp_path,
        "live",
    )
    assert_tables_equal(
        table.read(), run_reference_sql("stream_weekly_turnover", awkward_dir)
    )


def test_latest_prices_handle_out_of_order_bars(spark, awkward_dir, tmp_path):
    bars = make_shuffled_inbox(spark, tmp_path, "price_bars", awkward_dir)
    table = prices.latest_price_table(spark, str(tmp_path / "live"))
    run_with_restarts(
        partial(prices.stream_latest_prices, bars, table), tmp_path, "live"
    )
    assert_tables_equal(
        table.read().drop("ts", "previous_ts"),
        run_reference_sql("stream_latest_prices", awkward_dir),
    )


@pytest.mark.parametrize("stopped_table", ["live", "keys"])
def test_duplicate_keys_are_detected_across_batches(
    spark, awkward_dir, tmp_path, stopped_table
):
    trades = make_shuffled_inbox(spark, tmp_path, "trades", awkward_dir)
    source = Portfolio.read(spark, awkward_dir)
    table = alerts.alert_table(spark, str(tmp_path / "live"))
    start_query = partial(
        alerts.stream_trade_alerts, trades, source.assets, source.strategies, table
    )
    run_with_restarts(start_query, tmp_path, stopped_table)
    assert_tables_equal(
        table.read(), run_reference_sql("stream_trade_alerts", awkward_dir)
    )


@pytest.mark.parametrize("stream", ["positions", "alerts"])
def test_write_and_shuffle_volume_scale_with_batch_size(
    spark, data_root, no_broadcast, tmp_path, stream
):
    source = Portfolio.read(spark, f"{data_root}/sf0.01")
    rows = read_rows(f"{data_root}/sf0.01", "trades")
    trades = inbox(spark, tmp_path, "trades", [rows])
    path = str(tmp_path / "live")
    if stream == "positions":
        table = trade_totals.live_position_table(spark, path)
        start_query = partial(
            trade_totals.stream_positions, trades, source.stg_fx, table
        )
    else:
        table = alerts.alert_table(spark, path)
        start_query = partial(
            alerts.stream_trade_alerts, trades, source.assets, source.strategies, table
        )
    start_query(str(tmp_path / "at")).awaitTermination()
    pq.write_table(
        make_arrow_table("trades", random.Random(3).sample(rows, 100)),
        tmp_path / "inbox" / "later.parquet",
    )
    with measure(spark) as metrics:
        start_query(str(tmp_path / "at")).awaitTermination()
    assert (
        table.version == 2
        and metrics.written_rows < 1000
        and metrics.shuffled_rows < len(rows) / 10
    )


def test_large_batch_shuffles_one_row_per_unique_key(spark, no_broadcast, tmp_path):
    rows = [make_nok_trade("Fund", float(i), 1) for i in range(5000)]
    source = portfolio(spark)
    trades = inbox(
        spark,
        tmp_path,
        "trades",
        [[*rows, rows[1], make_nok_trade("Unlisted", 1.0, 1)]],
    )
    table = alerts.alert_table(spark, str(tmp_path / "live"))
    with measure(spark) as metrics:
        alerts.stream_trade_alerts(
            trades, source.assets, source.strategies, table, f"{tmp_path}/at"
        ).awaitTermination()
    assert_tables_equal(
        table.read().select("alert", "offences"),
        [("repeated_key", 1), ("unknown_asset_name", 1)],
    )
    assert metrics.shuffled_rows < 1.1 * len(rows) and metrics.written_rows < 2.1 * len(
        rows
    )
