"""Tests for syncing trade sheets and merging records into the ledger."""

import json
from pathlib import Path

import pytest

from kronefolio import Portfolio, Warehouse
from kronefolio.ingest import position_refresh, queries, records
from kronefolio.ingest.ledger import ledger_table
from kronefolio.ingest.trade_sheets import type_cells
from kronefolio.ingest.trade_sync import plan_sync, sync_transactions
from kronefolio.schemas import TRADES
from kronefolio.sinks.table import StaleWriteError
from kronefolio.sources.tables import read_source
from tests.brute_force import group_rows
from tests.compare import assert_tables_equal
from tests.tables import day, make_source_df, june, run_reference_sql
from tests.work import measure

STORED_TRADE = dict(
    zip(TRADES.names, (june(5), "Alpha", "ALP", 20.0, "USD", 10, "core", None, 1))
)
SHEET_CELLS = dict(
    zip(
        TRADES.names,
        ("2025/06/05", "Alpha", "ALP", "20.00", "USD", "10", "core", "", "1"),
    )
)


def make_sheet(spark, *edits):
    """Build a trade sheet with one row per edit, each overriding the stored trade's cell values."""
    export_key = {"sheet_id": 1, "exported_on": june(30)}
    return make_source_df(
        spark,
        "trade_sheet",
        [
            {**export_key, "row_no": row_no, **SHEET_CELLS, **edit}
            for row_no, edit in enumerate(edits, 2)
        ],
    )


@pytest.fixture
def ledger(spark, tmp_path):
    table = ledger_table(spark, str(tmp_path / "ledger"))
    table.overwrite(make_source_df(spark, "trades", [STORED_TRADE]))
    return table


def test_cells_are_parsed_strictly(spark):
    # Synthetic corrupt cells.
    cases = [
        (
            {"date": "\xa02025/6/5\n", "amounts": "-10.9", "version": " "},
            (june(5), -10, None, None),
        ),
        ({"amounts": "9223372036854775807.5"}, (june(5), 2**63 - 1, 1, None)),
        ({"amounts": "9223372036854775808"}, (june(5), None, 1, "amounts")),
        ({"date": "2025/02/30", "price": ""}, (None, 10, 1, "date")),
        ({"date": "2025-06-05"}, (None, 10, 1, "date")),
        ({"price": "1e3"}, (june(5), 10, 1, "price")),
        ({"currency": None}, (june(5), 10, 1, "currency")),
        ({"strategy_name": "\t"}, (june(5), 10, 1, "strategy_name")),
        ({"version": "v2"}, (june(5), 10, None, "version")),
    ]
    typed_df = type_cells(make_sheet(spark, *(edit for edit, _ in cases)))
    expected = [(row_no, *values) for row_no, (_, values) in enumerate(cases, 2)]
    assert_tables_equal(
        typed_df.select("row_no", "date", "amounts", "version", "bad_column"), expected
    )


@pytest.mark.parametrize(
    ("edits", "changes"),
    [
        pytest.param(
            [{"asset_id": "", "version": "2"}],
            [{"asset_id": None, "version": 2}],
            id="null overwrites",
        ),
        pytest.param([{"version": "0"}], [{"version": 0}], id="lower version"),
        pytest.param([{"version": ""}], [{"version": None}], id="blank version"),
        pytest.param(
            [{"price": "20.001", "version": "2"}],
            [{}, {"price": 20.001, "version": 2}],
            id="sub-cent edit",
        ),
        pytest.param(
            [{"asset_name": "Alpha2", "price": "0"}],
            [{}, {"asset_name": "Alpha2", "price": 0}],
            id="run-on",
        ),
        pytest.param([{"asset_name": ""}], [{}, {"asset_name": None}], id="blank name"),
        pytest.param(
            [{"price": "21"}] * 2,
            [{}, {"price": 21}, {"price": 21}],
            id="new trade twice",
        ),
    ],
)
def test_changed_rows_are_merged_once(spark, ledger, edits, changes):
    assert [
        sync_transactions(make_sheet(spark, *edits), ledger).staged_rows
        for _ in range(2)
    ] == [len(edits), 0]
    assert_tables_equal(
        ledger.read(), [{**STORED_TRADE, **change} for change in changes]
    )
    assert ledger.version == 2


def test_sync_ignores_edits_with_unchanged_key_and_version(spark, ledger):
    sheet_df = make_sheet(
        spark,
        {"asset_name": "\tAlpha  "},
        {"strategy_name": "growth"},
        {"price": "20.001"},
    )
    assert sync_transactions(sheet_df, ledger).staged_rows == 0
    assert ledger.version == 1


def test_invalid_sheets_are_fully_rejected_without_blocking_valid_sheets(spark, ledger):
    sheets_df = make_sheet(
        spark,
        {"sheet_id": 1, "price": "31"},
        {"sheet_id": 1, "date": "05.06.2025"},
        {"sheet_id": 1, "price": "32", "exported_on": june(29)},
        {"sheet_id": 2, "price": "33"},
        {"sheet_id": 2, "version": "2"},
        {"sheet_id": 3, "version": "3"},
        {"sheet_id": 4, "price": "34"},
    )
    result = sync_transactions(sheets_df, ledger)
    expected_rejections = [
        (1, june(30), "row 3: invalid date"),
        (2, june(30), "row 6: another row changes the same stored trade"),
        (3, june(30), "row 7: another row changes the same stored trade"),
    ]
    assert_tables_equal(result.rejected, expected_rejections)
    assert_tables_equal(ledger.read(), [STORED_TRADE, {**STORED_TRADE, "price": 34}])


def test_sync_does_not_read_or_rewrite_unaffected_partitions(spark, ledger):
    june_folders = ledger.folders()
    Path(june_folders[0], "unreadable.parquet").write_text(
        "made up, to fail any job that reads this month"
    )
    sync_transactions(make_sheet(spark, {"date": "2024/1/31"}), ledger)
    assert ledger.folders(["2025-06-01"]) == june_folders
    assert_tables_equal(
        ledger.read(["2024-01-01"]), [{**STORED_TRADE, "date": day("2024-01-31")}]
    )


def test_new_trades_are_appended_without_rewriting_existing_rows(spark, ledger):
    [existing_folder] = ledger.folders()
    sync_transactions(make_sheet(spark, {}, {"price": "21"}), ledger)
    staged_df = make_source_df(
        spark, "trades", [STORED_TRADE, {**STORED_TRADE, "price": 22}]
    ).selectExpr("*", "1 AS record_id")
    records.merge_records(staged_df, ledger)
    assert ledger.folders()[0] == existing_folder
    assert_tables_equal(
        spark.read.parquet(*ledger.folders()[1:]).select("price"), [(21,), (22,)]
    )


def test_sync_plan_commit_fails_after_concurrent_write(spark, ledger):
    plan = plan_sync(make_sheet(spark, {"price": "21"}), ledger)
    sync_transactions(
        make_sheet(spark, {"price": "21"}), ledger_table(spark, ledger.path)
    )
    with pytest.raises(StaleWriteError):
        plan.commit(ledger)
    assert ledger.read().count() == 2


def test_sync_and_position_refresh_avoid_full_ledger_shuffle(
    spark, data_root, no_broadcast
):
    source = Portfolio.read(spark, f"{data_root}/sf0.1")
    warehouse = Warehouse.trial(spark)
    trade_count = warehouse.ledger.overwrite(source.trades).count()
    position_refresh.rebuild_positions(
        source.trades, source.stg_fx, warehouse.positions
    )
    with measure(spark) as sync_metrics:
        plan = plan_sync(
            read_source(spark, f"{data_root}/sf0.1", "trade_sheet"), warehouse.ledger
        )
        assert plan.commit(warehouse.ledger)
    with measure(spark) as refresh_metrics:
        position_refresh.refresh_changed_positions(
            plan, warehouse.ledger.read(), source.stg_fx, warehouse.positions
        )
    assert sync_metrics.shuffled_rows < trade_count
    assert (
        refresh_metrics.read_rows < 1.25 * trade_count
        and refresh_metrics.shuffled_rows < trade_count / 5
    )


def test_load_is_rejected_when_json_body_has_trailing_content(spark):
    # Synthetic corrupt records.
    valid_json = json.dumps({**STORED_TRADE, "date": "2025-06-05"})
    invalid_suffixes = [
        '],"x":[1',
        '],"end":true} junk',
        "]} junk",
        f'],"items":[{valid_json}',
        f'],"items":[{{}},{valid_json}',
        ",{}",
        ",",
    ]
    rows = [
        (i, i, valid_json + suffix)
        for i, suffix in enumerate([*invalid_suffixes, "", " \n"])
    ]
    assert_tables_equal(
        records.refused_loads(make_source_df(spark, "trade_records", rows)).select(
            "load_id"
        ),
        zip(range(len(invalid_suffixes))),
    )


def test_load_with_invalid_record_is_rejected_and_merge_is_idempotent(
    spark, ledger, tmp_path
):
    def make_body(**overrides):
        return json.dumps({**STORED_TRADE, "date": "2025-06-05", **overrides})

    rows = [
        (1, 1, make_body(version=3)),
        (2, 1, make_body(version=2)),
        (3, 2, make_body(version=9)),
        (4, 2, make_body(currency=None)),
    ]
    staging = records.staging_table(spark, str(tmp_path / "staging"))
    result = records.load_records(make_source_df(spark, "trade_records", rows), staging)
    assert result.staged_rows == 2
    assert_tables_equal(result.rejected, [(2, 1, 4, "missing currency")])
    for action in ("updated", "kept"):
        assert_tables_equal(
            records.merge_records(staging.read(), ledger),
            [{**STORED_TRADE, "version": 2, "action": action}],
        )
    assert_tables_equal(ledger.read(), [{**STORED_TRADE, "version": 2}])


def test_rejected_loads_match_reference(spark, data_dir):
    invalid_rows = [
        row
        for row in run_reference_sql("checked_records", data_dir).to_pylist()
        if not row["is_valid"]
    ]
    rows_by_load = group_rows(invalid_rows, "load_id")
    expected = [
        (*load_key, len(rows), min(row["record_id"] for row in rows))
        for load_key, rows in rows_by_load.items()
    ]
    assert_tables_equal(queries.refused_loads(spark, data_dir).drop("reason"), expected)


def test_incremental_position_refresh_matches_full_rebuild(
    spark, awkward_dir, tmp_path
):
    source = Portfolio.read(spark, awkward_dir)
    positions = position_refresh.PositionTable(spark, str(tmp_path / "positions"))
    position_refresh.rebuild_positions(source.trades, source.stg_fx, positions)
    ledger = ledger_table(
        spark, str(tmp_path / "ledger"), seed=f"{awkward_dir}/trades.parquet"
    )
    plan = plan_sync(read_source(spark, awkward_dir, "trade_sheet"), ledger)
    plan.commit(ledger)
    synced_trades = run_reference_sql("sync_transactions", awkward_dir).to_pylist()
    for _ in range(2):
        position_refresh.refresh_changed_positions(
            plan, ledger.read(), source.stg_fx, positions
        )
        assert_tables_equal(
            positions.read(),
            run_reference_sql(
                "position_totals", awkward_dir, trades=synced_trades
            ).to_pylist(),
        )
