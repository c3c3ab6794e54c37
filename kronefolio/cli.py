"""The command line: one command per job.

A SOURCE that ends in ``.parquet`` is read as a table, and any other as a folder of CSV, XML or JSON files.
"""

import argparse
import datetime
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kronefolio.ingest import assets, ledger, rates, records, trade_sync
from kronefolio.ingest.outcome import LoadOutcome
from kronefolio.ingest.position_refresh import sync_with_positions
from kronefolio.plans.build import build_models
from kronefolio.plans.refresh import refresh_portfolio
from kronefolio.quality.repair import repair_ledger
from kronefolio.quality.report import (
    all_checks_passed,
    quality_report,
    materialize_facts,
)
from kronefolio.registry import all_queries
from kronefolio.schemas import TRADES
from kronefolio.session import build_session
from kronefolio.sinks.table import StoredTable
from kronefolio.sources import folders
from kronefolio.sources.records import read_records
from kronefolio.sources.tables import read_table, stream_reader, stream_table
from kronefolio.streaming import alerts, loaders, prices, trade_totals
from kronefolio.warehouse import Warehouse

Arguments = argparse.Namespace

_FOLDER_READERS = {
    "trade_sheet": folders.trade_sheet_folder,
    "asset_sheet_files": folders.worksheet_folder,
    "rate_feed": folders.rate_feed_folder,
}

_STREAM_SOURCES = {
    "transactions": "trade_sheet",
    "rates": "rate_feed",
    "positions": "trades",
    "turnover": "trades",
    "alerts": "trades",
    "prices": "price_bars",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("kronefolio").setLevel(logging.INFO)
    spark = build_session(dict(arguments.conf))
    if arguments.command == "query":
        _query(spark, arguments)
        return 0
    warehouse = Warehouse(spark, arguments.warehouse, arguments.seed_dir)
    warehouse.update_catalog()
    return arguments.job(warehouse, arguments) or 0


def _import_ledger(warehouse: Warehouse, arguments: Arguments) -> None:
    """Replace the ledger with Parquet or JSON trades and show its control totals."""
    spark, path = warehouse.spark, arguments.source
    trades = (
        read_table(spark, "trades", path)
        if _is_table(path)
        else read_records(spark, path, TRADES)
    )
    _show(ledger.store_ledger_by_month(trades, warehouse.ledger).orderBy("month"))


def _sync_trades(warehouse: Warehouse, arguments: Arguments) -> None:
    """Merge the latest export of each trade sheet into the ledger."""
    sheets = _read_latest_sheets(warehouse.spark, arguments.source)
    if arguments.positions:
        outcome = sync_with_positions(
            sheets, warehouse.ledger, warehouse.rates, warehouse.positions
        )
    else:
        outcome = trade_sync.sync_transactions(sheets, warehouse.ledger)
    _report(outcome, warehouse.refused_sheets)


def _merge_records(warehouse: Warehouse, arguments: Arguments) -> None:
    """Stage a table of JSON trade records and merge them into the ledger by version."""
    outcome = records.load_records(
        _read(warehouse.spark, "trade_records", arguments.source),
        warehouse.staged_records,
    )
    records.merge_records(warehouse.staged_records.read(), warehouse.ledger)
    _report(outcome, warehouse.refused_loads)


def _sync_rates(warehouse: Warehouse, arguments: Arguments) -> None:
    """Upsert the daily rate documents into the rate table."""
    documents = _read(warehouse.spark, "rate_feed", arguments.source)
    _report(
        rates.sync_daily_rates(documents, warehouse.rates), warehouse.rejected_documents
    )


def _backfill_rates(warehouse: Warehouse, arguments: Arguments) -> None:
    """Upsert the recent days of the history documents into the rate table."""
    documents = _read(warehouse.spark, "rate_feed", arguments.source)
    outcome = rates.backfill_rates(
        documents, warehouse.rates, arguments.lookback_days, arguments.as_of
    )
    _report(outcome, warehouse.rejected_documents)


def _append_rates(warehouse: Warehouse, arguments: Arguments) -> None:
    """Append the newest history document to the rate table without a key check."""
    documents = _read(warehouse.spark, "rate_feed", arguments.source)
    outcome = rates.append_rate_history(
        documents, warehouse.rates, arguments.lookback_days
    )
    _report(outcome, warehouse.rejected_documents)


def _load_assets(warehouse: Warehouse, arguments: Arguments) -> None:
    """Replace the asset table from exported worksheets."""
    files = _read(warehouse.spark, "asset_sheet_files", arguments.source)
    _report(assets.load_asset_sheets(files, warehouse.assets), warehouse.invalid_assets)


def _load_strategies(warehouse: Warehouse, arguments: Arguments) -> None:
    """Replace the strategy table from the newest exported worksheet."""
    files = _read(warehouse.spark, "asset_sheet_files", arguments.source)
    print(
        f"{assets.load_strategy_sheets(files, warehouse.strategies)} strategies loaded"
    )


def _refresh_prices(warehouse: Warehouse, arguments: Arguments) -> None:
    """Bring the asset prices up to date from a table of price bars."""
    rows = assets.refresh_asset_prices(
        _read(warehouse.spark, "price_bars", arguments.source), warehouse.assets
    )
    print(f"{rows.filter('refreshed').count()} prices refreshed")


def _build(warehouse: Warehouse, arguments: Arguments) -> None:
    """Build all models and publish them in the catalog."""
    _show(build_models(warehouse, dict(arguments.namespace)).inventory())


def _check(warehouse: Warehouse, _: Arguments) -> int:
    """Run the sixteen data tests. The exit status is 1 if any fails."""
    report = warehouse.quality.overwrite(
        quality_report(materialize_facts(warehouse.portfolio()))
    )
    return 0 if _show_quality(report) else 1


def _repair(warehouse: Warehouse, _: Arguments) -> None:
    """Store a copy of the ledger that passes its data tests, with the trades that were set aside."""
    _show(
        repair_ledger(warehouse.portfolio(), warehouse.repaired_ledger)
        .groupBy("status", "mended")
        .count()
    )


def _refresh(warehouse: Warehouse, arguments: Arguments) -> None:
    """Load rates and sheets, build the models and run the data tests."""
    sheets = _read_latest_sheets(warehouse.spark, arguments.sheets)
    documents = _read(warehouse.spark, "rate_feed", arguments.feed)
    print(f"run id {arguments.run_id}")
    run = refresh_portfolio(
        sheets, documents, warehouse, arguments.run_id, dict(arguments.namespace)
    )
    print(
        f"{run.refused_sheets.count()} sheets refused, {run.rejected_documents.count()} documents rejected"
    )
    _show_quality(run.quality)


def _stream(warehouse: Warehouse, arguments: Arguments) -> None:
    """Keep a table current from arriving files."""
    rows = _read_stream(
        warehouse.spark,
        _STREAM_SOURCES[arguments.stream],
        arguments.source,
        arguments.files_per_batch,
    )
    _start_stream(
        warehouse, arguments.stream, rows, arguments.interval
    ).awaitTermination()


def _start_stream(
    warehouse: Warehouse, stream: str, rows: DataFrame, interval: str | None
) -> StreamingQuery:
    spark = warehouse.spark
    lists = warehouse.portfolio()
    path = f"{warehouse.path}/live/{stream}"
    run = {"checkpoint": f"{warehouse.path}/checkpoints/{stream}", "interval": interval}
    match stream:
        case "transactions":
            return loaders.stream_transactions(
                rows, warehouse.ledger, warehouse.refused_sheets, **run
            )
        case "rates":
            return loaders.stream_rates(
                rows, warehouse.rates, warehouse.rejected_documents, **run
            )
        case "positions":
            table = trade_totals.live_position_table(spark, path)
            return trade_totals.stream_positions(rows, lists.stg_fx, table, **run)
        case "turnover":
            table = trade_totals.turnover_table(spark, path)
            return trade_totals.stream_weekly_turnover(rows, lists.stg_fx, table, **run)
        case "alerts":
            table = alerts.alert_table(spark, path)
            return alerts.stream_trade_alerts(
                rows, lists.assets, lists.strategies, table, **run
            )
        case _:
            return prices.stream_latest_prices(
                rows, prices.latest_price_table(spark, path), **run
            )


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a query on a folder of Parquet tables, which it leaves unchanged."""
    result = all_queries()[arguments.name](spark, arguments.data_dir)
    if arguments.out:
        result.write.parquet(arguments.out)
    else:
        _show(result)


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read(spark: SparkSession, name: str, path: str) -> DataFrame:
    if name in _FOLDER_READERS and not _is_table(path):
        return _FOLDER_READERS[name](spark.read, path)
    return read_table(spark, name, path)


def _read_latest_sheets(spark: SparkSession, path: str) -> DataFrame:
    return (
        read_table(spark, "trade_sheet", path)
        if _is_table(path)
        else folders.latest_trade_sheets(spark, path)
    )


def _read_stream(
    spark: SparkSession, name: str, path: str, files_per_batch: int | None
) -> DataFrame:
    if name == "trade_sheet" and files_per_batch:
        raise SystemExit(
            "--files-per-batch could split a day's sheet exports, which must be synced together"
        )
    if name in _FOLDER_READERS and not _is_table(path):
        return _FOLDER_READERS[name](stream_reader(spark, files_per_batch), path)
    return stream_table(spark, name, path, files_per_batch)


def _report(outcome: LoadOutcome, table: StoredTable) -> None:
    outcome.report(table)
    _show(table.read())


def _show_quality(report: DataFrame) -> bool:
    _show(report.orderBy("check_name", "relation", "column_name"))
    verdict = all_checks_passed(report)
    print("PASS" if verdict else "FAIL")
    return verdict


def _show(rows: DataFrame) -> None:
    rows.show(50, truncate=60)


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kronefolio", description=__doc__)
    repeatable = {"type": _setting, "action": "append", "default": []}
    parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **repeatable
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        job: Callable[[Warehouse, Arguments], int | None], *sources: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.strip("_").replace("_", "-"), help=job.__doc__
        )
        command.set_defaults(job=job)
        for source in sources:
            command.add_argument(source, metavar=source.upper())
        command.add_argument(
            "--warehouse", required=True, help="the folder of the stored tables"
        )
        command.add_argument(
            "--seed-dir", help="Parquet tables that stand in for those not yet written"
        )
        return command

    for load in (
        _import_ledger,
        _merge_records,
        _sync_rates,
        _load_assets,
        _load_strategies,
        _refresh_prices,
    ):
        add(load, "source")
    add(_sync_trades, "source").add_argument(
        "--positions", action="store_true", help="keep a position table too"
    )
    add(_check)
    add(_repair)

    backfill = add(_backfill_rates, "source")
    backfill.add_argument(
        "--as-of",
        type=datetime.date.fromisoformat,
        help="count back from here, not from each fetch",
    )
    for command in (backfill, add(_append_rates, "source")):
        command.add_argument("--lookback-days", type=int, default=rates.LOOKBACK_DAYS)

    refresh = add(_refresh, "sheets", "feed")
    refresh.add_argument(
        "--run-id",
        default=uuid.uuid4().hex,
        help="give a stopped run's id to resume it",
    )
    for command in (refresh, add(_build)):
        command.add_argument(
            "--namespace",
            metavar="LAYER=NAME",
            help="publish a layer elsewhere",
            **repeatable,
        )

    stream = add(_stream)
    stream.add_argument("stream", choices=_STREAM_SOURCES)
    stream.add_argument("source", metavar="SOURCE")
    stream.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="commit a backlog in steps of this many files",
    )

    query = commands.add_parser("query", help=_query.__doc__)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("data_dir", metavar="DATA_DIR")
    query.add_argument(
        "--out",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser
