"""Generate small edge-case tables, far dirtier than real data. All data, including corrupted text, is synthetic.

Values have low cardinality so that duplicate keys and ties are common.
"""

import csv
import datetime
import io
import json
import math
import random

from kronefolio.schemas import ASSETS, TRADES

START_DATE = datetime.date(2023, 10, 2)
NUM_DAYS = 460

ASSET_NAMES = [
    f"{prefix} {suffix}"
    for prefix in ("Ask", "Bjørk", "Eik", "Furu", "Gran", "솔")
    for suffix in "ABCDEFG"
]
EDGE_CASE_NAMES = [
    None,
    "",
    "Ask A ",
    "ask a",
    "Ask  B",
    "Åsk A",
    "Åsk A",
    "Fund 🙂",
    "S1",
    "Nobody",
    "\tEik C\xa0",
]
SYMBOLS = {name: f"S{index % 30}" for index, name in enumerate(ASSET_NAMES)}
STRATEGIES = ["core", "core", "core", "growth", "연금", "Core", "it's odd"]
CURRENCIES = ["NOK", "USD", "KRW"] * 6 + ["EUR", "usd", " SEK "]
PRICES = [10.0, 10.001, 10.002, 10.004, 12.5, 99.99, 0.0, -4.0, 333333.0]
AMOUNTS = [1, 1, 2, 3, 3, 7, 20, 50, -1, -2, -5, -30, 0]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    trades = _generate_trades(rng)
    assets = _generate_assets(rng)
    return {
        "trades": trades,
        "assets": assets,
        "strategies": [
            ("core",),
            ("core",),
            ("growth",),
            ("연금",),
            (None,),
            (None,),
            ("unused",),
        ],
        "fx_rates": _generate_fx_rates(rng),
        "trade_sheet": _generate_sheet_rows(rng, trades),
        "trade_records": _generate_trade_records(rng, trades),
        "asset_sheet_files": _generate_asset_files(rng, assets),
        "rate_feed": _generate_fx_feed(rng),
        "price_bars": _generate_price_bars(rng),
        "price_requests": _generate_price_requests(rng),
    }


def _date_at_offset(offset: int) -> datetime.date:
    return START_DATE + datetime.timedelta(days=offset)


def _timestamp_at_offset(offset: int, hour: int) -> datetime.datetime:
    return datetime.datetime.combine(_date_at_offset(offset), datetime.time(hour))


def _currency(name: str | None) -> str:
    return (
        CURRENCIES[ASSET_NAMES.index(name) % len(CURRENCIES)]
        if name in ASSET_NAMES
        else "NOK"
    )


def _generate_trades(rng: random.Random) -> list[tuple]:
    dates = [
        _date_at_offset(offset)
        for offset in [0, NUM_DAYS, *rng.sample(range(NUM_DAYS), 14)]
    ]
    rows = []
    for _ in range(1500):
        name = rng.choice(
            [
                ASSET_NAMES[0],
                rng.choice(ASSET_NAMES),
                rng.choice(ASSET_NAMES + EDGE_CASE_NAMES),
            ]
        )
        is_anomalous = rng.random() < 0.04
        rows.append(
            (
                rng.choice(dates),
                name,
                (
                    rng.choice([None, None, "S2", "0042"])
                    if is_anomalous
                    else SYMBOLS.get(name)
                ),
                rng.choice(PRICES if is_anomalous else PRICES[:6]),
                rng.choice(CURRENCIES) if is_anomalous else _currency(name),
                999999 if rng.random() < 0.01 else rng.choice(AMOUNTS),
                rng.choice(STRATEGIES),
                rng.choice([None, None, "", "note\nwith a break"]),
                rng.choice([None, None, 1, 2]),
            )
        )
    sentinel_sum_trades = [
        (dates[2], ASSET_NAMES[3], None, 1.0, "NOK", units, "lone", None, None)
        for units in (999998, 1)
    ]
    sentinel_value_trades = [
        (dates[2], "Marker", None, 1.0, "NOK", units, "lone", str(units), None)
        for units in (3, 1)
    ]
    return rows + rng.choices(rows, k=60) + sentinel_sum_trades + sentinel_value_trades


def _generate_assets(rng: random.Random) -> list[tuple]:
    rows = [
        (
            name,
            SYMBOLS.get(name) if rng.random() < 0.9 else None,
            rng.choice(["equity", "equity", "bond", "Bond"]),
            rng.choice([None, "single", "fund"]),
            rng.choice([None, "sea, food", "반도체"]),
            rng.choice([None, "Asia", "Nordics"]),
            rng.choice([None, 'the "north"']),
            rng.choice([10.0, 10.0, 14.25, 800.0, 0.5, 0.0]),
            _currency(name),
            _date_at_offset(
                rng.choice([NUM_DAYS, NUM_DAYS, NUM_DAYS - 30, NUM_DAYS - 31, 100])
            ),
        )
        for name in [
            *ASSET_NAMES[:-1],
            *rng.choices(ASSET_NAMES[1:9], k=5),
            None,
            None,
            "Åsk A",
            "Fund 🙃",
            "Never traded",
        ]
    ]
    return [
        *rows,
        rows[5],
        ("Marker", None, "bond", None, None, None, None, 333333.0, "NOK", START_DATE),
    ]


def _generate_fx_rates(rng: random.Random) -> list[tuple]:
    offsets = [
        offset
        for offset in range(5, NUM_DAYS - 20)
        if _date_at_offset(offset).weekday() < 5 and rng.random() < 0.8
    ]
    return [
        (
            _date_at_offset(offset),
            rng.choice([10.0, 10.5, 11.25]),
            rng.choice([0.0] + [120.0, 125.0, 128.0] * 8),
        )
        for offset in offsets + rng.choices(offsets, k=25) + offsets[-1:]
    ]


def _mutate_trade(rng: random.Random, trade: tuple, mutation_rate: float) -> dict:
    row = dict(zip(TRADES.names, trade))
    choices_by_column = {
        "version": [None, 0, 1, 2, 3],
        "price": PRICES,
        "amounts": AMOUNTS,
        "strategy_name": STRATEGIES,
    }
    for column, choices in choices_by_column.items():
        if rng.random() < mutation_rate:
            row[column] = rng.choice(choices)
    return row


def _format_cell(rng: random.Random, value: object) -> str | None:
    if value is None:
        return rng.choice(["", " ", None])
    if isinstance(value, datetime.date):
        value = rng.choice(
            [f"{value:%Y/%m/%d}", f"{value.year}/{value.month}/{value.day}"]
        )
    return rng.choice(["{}"] * 6 + [" {}\t", "\xa0{} \n", "{}\u3000"]).format(value)


def _generate_sheet_rows(rng: random.Random, trades: list[tuple]) -> list[dict]:
    invalid_values = [
        "",
        None,
        "NaN",
        "1e3",
        "1,5",
        "2025/02/30",
        "٣",
        "5.",
        "99999999999999999999",
    ]
    rows = []
    for sheet_id in range(1, 25):
        sheet_rows = [
            _mutate_trade(rng, trade, 0.15)
            for trade in rng.choices(trades, k=rng.randint(1, 14))
        ]
        for export_offset in sorted(rng.sample(range(3), rng.randint(1, 3))):
            sheet_rows = [
                _mutate_trade(rng, tuple(row.values()), 0.1) for row in sheet_rows
            ]
            exported_rows = [
                row for row in sheet_rows if rng.random() < 0.9
            ] + sheet_rows[: rng.random() < 0.4]
            for row_no, row in enumerate(exported_rows, start=2):
                cells = {
                    column: _format_cell(rng, value) for column, value in row.items()
                }
                if rng.random() < 0.1:
                    cells["amounts"] = f"{row['amounts']:+d}.75"
                if rng.random() < 0.03:
                    cells[rng.choice(["date", "currency", "amounts", "version"])] = (
                        rng.choice(invalid_values)
                    )
                rows.append(
                    {
                        "sheet_id": sheet_id,
                        "exported_on": _date_at_offset(NUM_DAYS + export_offset),
                        "row_no": row_no,
                        **cells,
                    }
                )
    return rows


def _generate_trade_records(rng: random.Random, trades: list[tuple]) -> list[tuple]:
    invalid_fields = [
        {"date": "2025-02-30"},
        {"date": "2025-6-5"},
        {"price": None},
        {"amounts": 2.5},
        {"version": "second"},
    ]
    rows = []
    for record_id, trade in enumerate(rng.choices(trades[:150], k=220)):
        record = {
            **_mutate_trade(rng, trade, 0.3),
            "date": trade[0].isoformat(),
            "extra": [1, {"a": None}],
        }
        if rng.random() < 0.04:
            record.update(rng.choice(invalid_fields))
        body = json.dumps(
            {
                key: value
                for key, value in record.items()
                if value is not None or rng.random() < 0.5
            }
        )
        if rng.random() < 0.04:
            body = rng.choice([None, "", body[:-9], f"[{body}]", body + body, "null"])
        rows.append((record_id, rng.randrange(50), body))
    return rows


def _generate_asset_files(rng: random.Random, assets: list[tuple]) -> list[tuple]:
    files = [
        (100, _timestamp_at_offset(1, 0), None),
        (101, _timestamp_at_offset(1, 0), ""),
        (102, _timestamp_at_offset(1, 0), "asset_name,price\n"),
    ]
    for file_id in range(30):
        header = rng.sample([*ASSETS.names, "note"], rng.choice([10, 11, 11, 11]))
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([0, 0, 1]),
        )
        writer.writerow(header)
        for asset in rng.choices(assets[:8] + assets[-7:], k=8):
            row = {**dict(zip(ASSETS.names, asset)), "note": 'two\r\nlines, "quoted"'}
            row["sector"] = rng.choice([row["sector"]] * 4 + [None, "new\nsector"])
            row["price"] = rng.choice([row["price"]] * 9 + ["#N/A"])
            cells = [_format_cell(rng, row[column]) for column in header]
            writer.writerows(
                rng.choice(
                    [[cells]] * 6
                    + [[cells[:4]], [[*cells, "x"]], [[], cells], [["", "", ""]]]
                )
            )
        body = rng.choice(["", "\ufeff"]) + rng.choice([str, str.rstrip])(
            buffer.getvalue()
        )
        files.append(
            (file_id, _timestamp_at_offset(rng.randrange(4), rng.randrange(3)), body)
        )
    return files


def _generate_fx_feed(rng: random.Random) -> list[tuple]:
    def generate_quotes_xml() -> str:
        rates = {
            "USD": ["1.0", "1.25"],
            "NOK": ["10", "10.5", "12.5"],
            "KRW": ["1200", "1250.0"],
            "SEK": ["11.5"],
        }
        currencies = [
            currency for currency in rates for _ in range(rng.choice([0, 2] + [1] * 12))
        ]
        quotes = [
            (currency, rng.choice(rates[currency] * 15 + ["0"]))
            for currency in currencies
        ]
        return "".join(
            f"<Cube currency='{currency}' rate=\"{rate}\"/>"
            for currency, rate in quotes
        )

    def generate_document_xml(offsets: list[int]) -> str:
        time_attrs = (
            rng.choice([f" time='{_date_at_offset(offset)}'"] * 20 + ["", ' time=""'])
            for offset in offsets
        )
        days_xml = "\n".join(
            f"<Cube{time_attr}>{generate_quotes_xml()}</Cube>"
            for time_attr in time_attrs
        )
        content = f"<Title>a &amp; b</Title><Cube>{days_xml}</Cube>"
        return (
            f'<?xml version="1.0"?>\n<Envelope xmlns="urn:test">{content}</Envelope>\n'
        )

    rows = []
    for doc_id in rng.sample(range(1000), 120):
        day_offset = rng.randrange(0, NUM_DAYS, 9)
        body = generate_document_xml(
            [day_offset, day_offset - 1][: rng.choice([0, 1, 1, 1, 2, 2])]
        )
        if rng.random() < 0.2:
            malformed_bodies = [
                None,
                "",
                body[:-30],
                body + "junk",
                body + body,
                body.replace("11.5", "N/A"),
            ]
            body = rng.choice(
                [
                    *malformed_bodies,
                    body.replace("time='20", "time='x"),
                    body.replace("currency='SEK'", ""),
                ]
            )
        rows.append(
            (
                doc_id,
                rng.choice(["daily"] * 9 + ["Daily"]),
                _timestamp_at_offset(day_offset, rng.randrange(2)),
                body,
            )
        )
    for doc_id, fetch_offset in enumerate([760, 900, 900], start=1000):
        rows.append(
            (
                doc_id,
                "history",
                _timestamp_at_offset(fetch_offset, 9),
                generate_document_xml(rng.choices(range(-5, NUM_DAYS + 5), k=200)),
            )
        )
    return [
        *rows,
        (1003, "history", _timestamp_at_offset(901, 9), "<Envelope><Cube/></Envelope>"),
    ]


def _generate_price_bars(rng: random.Random) -> list[tuple]:
    market_returns = [rng.gauss(0, 0.01) for _ in range(NUM_DAYS + 10)]
    rows = []
    for symbol_id in [*range(22), 77]:
        close, beta, noise_stddev = 10.0, rng.uniform(0, 2), rng.uniform(0.002, 0.03)
        start_offset = rng.choice([0, 0, 0, 40, 300, 420])
        for offset in range(
            start_offset,
            rng.choice([NUM_DAYS + 10, NUM_DAYS + 10, start_offset + 30, 350]),
        ):
            close *= math.exp(
                beta * market_returns[offset] + rng.gauss(0, noise_stddev)
            )
            if (
                _date_at_offset(offset).weekday() > 4
                or rng.random() < 0.03
                or (symbol_id == 1 and 100 < offset < 120)
            ):
                continue
            price = (
                5.0 if symbol_id == 4 or (symbol_id == 5 and offset > 280) else close
            )
            rows.append(
                (
                    f"S{symbol_id}",
                    _timestamp_at_offset(offset, 16),
                    price * (100 if rng.random() < 0.004 else 1),
                )
            )
            if rng.random() < 0.08:
                extra_close = rng.choice([None, math.nan, 0.0, -1.0, price, math.inf])
                rows.append(
                    (
                        f"S{symbol_id}",
                        _timestamp_at_offset(offset, rng.choice([0, 16, 23])),
                        extra_close,
                    )
                )
    cloned_rows = [
        (new_symbol, ts, close)
        for symbol, ts, close in rows
        if symbol == "S2"
        for new_symbol in ("S22", "S23", "S24")
    ]
    return rng.sample(rows + cloned_rows, len(rows + cloned_rows))


def _generate_price_requests(rng: random.Random) -> list[tuple]:
    def generate_date_string() -> str | None:
        date = _date_at_offset(rng.randrange(40))
        formatted_dates = [f"{date}"] * 8 + [
            f"{date.year}-{date.month}-{date.day}",
            f" {date}",
            f"{date}\n",
            f"{date:%Y/%m/%d}",
        ]
        return rng.choice(
            [*formatted_dates, None, "", "2025-02-30", "2024", "0000-01-01"]
        )

    return [
        (
            request_id,
            rng.choice(["S0", "S0", "S1", "S2", "s0", "S0 ", None]),
            generate_date_string(),
        )
        for request_id in range(400)
    ]
