"""Row-by-row reference implementations of jobs that cannot be expressed in SQL, using standard library parsers."""

import csv
import datetime
import io
import re
from collections import defaultdict
from collections.abc import Iterable
from xml.etree import ElementTree

from kronefolio.schemas import ASSETS
from tests.tables import read_rows, run_reference_sql


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def parse_document_quotes(document: dict) -> list[dict]:
    """Parse the FX quotes in an XML feed document, raising an error if it is malformed."""
    quotes = []
    for day_pos, day in enumerate(
        ElementTree.fromstring(document["body"]).findall("{*}Cube/{*}Cube"), start=1
    ):
        if not day.get("time"):
            continue
        date = datetime.datetime.strptime(day.get("time"), "%Y-%m-%d").date()
        for quote_pos, quote in enumerate(day.findall("{*}Cube"), start=1):
            metadata = {"day_pos": day_pos, "quote_pos": quote_pos, "date": date}
            quotes.append(
                {
                    **document,
                    **metadata,
                    "currency": quote.attrib["currency"],
                    "rate": float(quote.get("rate")),
                }
            )
    return quotes


def read_feed_quotes(data_dir: str) -> list[dict]:
    quotes = []
    for document in read_rows(data_dir, "rate_feed"):
        try:
            quotes += parse_document_quotes(document)
        except (ElementTree.ParseError, KeyError, TypeError, ValueError):
            continue
    return quotes


def read_feed_days(data_dir: str) -> list[dict]:
    days = []
    for quotes in group_rows(read_feed_quotes(data_dir), "doc_id", "day_pos").values():
        rates = {quote["currency"]: quote["rate"] for quote in quotes}
        usd, nok, krw = (rates.get(currency) for currency in ("USD", "NOK", "KRW"))
        is_complete = all(rate is not None and rate > 0 for rate in (usd, nok, krw))
        cross_rates = {
            "usdnok": nok / usd if is_complete else None,
            "nokkrw": krw / nok if is_complete else None,
        }
        days.append(
            {
                **quotes[0],
                "usd": usd,
                "nok": nok,
                "krw": krw,
                "complete": is_complete,
                **cross_rates,
            }
        )
    return days


def get_daily_rate_updates(data_dir: str) -> list[dict]:
    days = [
        day
        for day in read_feed_days(data_dir)
        if day["complete"] and day["feed"] == "daily"
    ]
    return [document_days[0] for document_days in group_rows(days, "doc_id").values()]


def get_history_rate_updates(data_dir: str) -> list[dict]:
    return [
        day
        for day in read_feed_days(data_dir)
        if day["complete"]
        and day["feed"] == "history"
        and (day["fetched_at"].date() - day["date"]).days <= 730
    ]


def get_latest_rates_by_date(updates: list[dict]) -> dict[datetime.date, dict]:
    sorted_updates = sorted(
        updates,
        key=lambda update: (update["fetched_at"], update["doc_id"], -update["day_pos"]),
    )
    return {update["date"]: update for update in sorted_updates}


def upsert_rates(existing_rows: list[dict], updates: list[dict]) -> list[dict]:
    latest_by_date = get_latest_rates_by_date(updates)
    existing_dates = {row["date"] for row in existing_rows}
    merged_rows = [
        latest_by_date.get(row["date"], {"doc_id": None, **row})
        for row in existing_rows
    ]
    return merged_rows + [
        update for date, update in latest_by_date.items() if date not in existing_dates
    ]


def read_sheet_records(data_dir: str) -> list[dict]:
    records = []
    for file in read_rows(data_dir, "asset_sheet_files"):
        buffer = io.StringIO((file["body"] or "").removeprefix("\ufeff"), newline="")
        for row_no, cells in enumerate(csv.DictReader(buffer), start=1):
            records.append(
                {
                    **file,
                    "row_no": row_no,
                    **{name: cells.get(name) or None for name in ASSETS.names},
                }
            )
    return records


def read_valid_asset_records(data_dir: str) -> list[dict]:
    """Return the valid asset records in export order, oldest first."""
    valid_records = []
    for record in read_sheet_records(data_dir):
        cells = {name: (record[name] or "").strip() or None for name in ASSETS.names}
        try:
            price = float(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", cells["price"])[0])
            updated_at = datetime.datetime.strptime(
                cells["updated_at"], "%Y/%m/%d"
            ).date()
        except (TypeError, ValueError):
            continue
        if cells["asset_name"] and cells["main_group"] and cells["currency"]:
            valid_records.append(
                {**record, **cells, "price": price, "updated_at": updated_at}
            )
    return sorted(
        valid_records,
        key=lambda record: (record["exported_at"], record["file_id"], record["row_no"]),
    )


def replay_daily_syncs(data_dir: str) -> list[dict]:
    """Run one batch sync per export date, applying each to the ledger produced by the previous sync."""
    ledger = read_rows(data_dir, "trades")
    for _, exports in sorted(
        group_rows(read_rows(data_dir, "trade_sheet"), "exported_on").items()
    ):
        ledger = run_reference_sql(
            "sync_transactions", data_dir, trades=ledger, trade_sheet=exports
        ).to_pylist()
    return ledger


def edit_distance(a: str, b: str, max_distance: int = 2) -> int:
    """Return the Levenshtein distance, capped at ``max_distance + 1``, by trying every edit at the first mismatch."""
    if abs(len(a) - len(b)) > max_distance:
        return max_distance + 1
    prefix_length = next(
        (index for index, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    if not a or not b or max_distance == 0:
        return min(max(len(a), len(b)), max_distance + 1)
    return 1 + min(
        edit_distance(x, y, max_distance - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )
