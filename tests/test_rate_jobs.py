"""Tests for parsing FX rate documents and loading them into the rate table."""

import datetime

import pytest

from kronefolio.ingest import queries, rates
from kronefolio.market.queries import trades_in_any_currency
from kronefolio.quality.queries import stored_rate_drift
from kronefolio.schemas import FX_RATES
from kronefolio.sources.rate_feed import parse_feed, read_rate_feed
from tests import brute_force
from tests.compare import assert_tables_equal
from tests.golden import FEED, RATES
from tests.tables import at, day, make_source_df, june, read_rows, run_reference_sql

DAY_XML = '<Cube time="2025-06-05"><Cube currency="USD" rate="1.25"/></Cube>'


def documents(spark, feed, *bodies):
    return make_source_df(
        spark,
        "rate_feed",
        [(doc_id, feed, at("2025-06-11"), body) for doc_id, body in enumerate(bodies)],
    )


def read_stored_rates(table):
    return table.read().select(*FX_RATES.names)


def test_quotes_match_reference_xml_parser(spark, data_dir):
    assert_tables_equal(
        queries.read_rate_feed(spark, data_dir), brute_force.read_feed_quotes(data_dir)
    )


def test_cross_rates_match_reference(spark, data_dir):
    assert_tables_equal(
        queries.feed_cross_rates(spark, data_dir), brute_force.read_feed_days(data_dir)
    )


def test_documents_without_a_complete_day_are_rejected(spark, data_dir):
    valid_doc_ids = {
        row["doc_id"] for row in brute_force.read_feed_days(data_dir) if row["complete"]
    }
    expected = [
        row
        for row in read_rows(data_dir, "rate_feed")
        if row["doc_id"] not in valid_doc_ids
    ]
    assert_tables_equal(
        queries.rejected_rate_documents(spark, data_dir).drop("reason"), expected
    )


def test_daily_sync_matches_reference(spark, data_dir):
    expected = brute_force.upsert_rates(
        read_rows(data_dir, "fx_rates"), brute_force.get_daily_rate_updates(data_dir)
    )
    assert_tables_equal(queries.sync_daily_rates(spark, data_dir), expected)


def test_backfill_matches_reference(spark, data_dir):
    expected = brute_force.upsert_rates(
        read_rows(data_dir, "fx_rates"), brute_force.get_history_rate_updates(data_dir)
    )
    assert_tables_equal(queries.backfill_rates(spark, data_dir), expected)


def test_append_matches_reference(spark, data_dir):
    updates_by_doc = brute_force.group_rows(
        brute_force.get_history_rate_updates(data_dir), "fetched_at", "doc_id"
    )
    assert_tables_equal(
        queries.append_rate_history(spark, data_dir),
        read_rows(data_dir, "fx_rates") + updates_by_doc[max(updates_by_doc)],
    )


def test_rate_drift_matches_reference(spark, data_dir):
    latest_by_date = brute_force.get_latest_rates_by_date(
        [row for row in brute_force.read_feed_days(data_dir) if row["complete"]]
    )
    trades = brute_force.group_rows(read_rows(data_dir, "trades"), "date", "currency")
    expected = []
    for stored in run_reference_sql("stg_fx", data_dir).to_pylist():
        latest = latest_by_date.get(stored["date"])
        if not latest or all(
            abs(latest[pair] - stored[pair]) <= 1e-9 * latest[pair]
            for pair in ("usdnok", "nokkrw")
        ):
            continue
        usd_values, krw_values = (
            [
                row["price"] * (1 if row["amounts"] == 999999 else row["amounts"])
                for row in trades[stored["date"], currency]
            ]
            for currency in ("USD", "KRW")
        )
        delta_nok = sum(
            value * latest["usdnok"] - value * stored["usdnok"] for value in usd_values
        )
        delta_nok += sum(
            value / latest["nokkrw"] - value / stored["nokkrw"]
            for value in krw_values
            if stored["nokkrw"]
        )
        expected.append(
            (
                *stored.values(),
                latest["usdnok"],
                latest["nokkrw"],
                len(usd_values + krw_values),
                delta_nok,
            )
        )
    assert_tables_equal(stored_rate_drift(spark, data_dir), expected)


def test_trades_in_any_currency_match_reference(spark, data_dir):
    quotes = sorted(
        brute_force.read_feed_quotes(data_dir),
        key=lambda q: (q["fetched_at"], q["doc_id"], q["day_pos"], q["quote_pos"]),
    )
    eur_rates = {
        (quote["date"], quote["currency"]): quote["rate"]
        for quote in quotes
        if quote["rate"] > 0
    }
    eur_rates |= {(date, "EUR"): 1.0 for date, _ in eur_rates}
    expected = []
    for trade in read_rows(data_dir, "trades"):
        currency = trade["currency"].strip(" ").upper()
        lookback_dates = (
            trade["date"] - datetime.timedelta(days=offset) for offset in range(8)
        )
        rate_date = next(
            (
                date
                for date in lookback_dates
                if currency != "NOK"
                and (date, currency) in eur_rates
                and (date, "NOK") in eur_rates
            ),
            None,
        )
        price_nok = (
            trade["price"]
            if currency == "NOK"
            else rate_date
            and trade["price"]
            / eur_rates[rate_date, currency]
            * eur_rates[rate_date, "NOK"]
        )
        expected.append(
            {
                **trade,
                "currency": currency,
                "rate_date": rate_date,
                "price_nok": price_nok,
            }
        )
    assert_tables_equal(trades_in_any_currency(spark, data_dir), expected)


def test_parse_feed_reports_reason_for_each_invalid_document(spark):
    # Synthetic corrupt documents.
    cases = {
        None: "no body",
        "": "not well-formed",
        f"<E><Cube>{DAY_XML}</Cube>": "not well-formed",
        f"<E><Cube>{DAY_XML}</Cube></E> and more": "not well-formed",
        f"<E><Cube>{DAY_XML}</Cube></E><E><Cube/></E>": "not well-formed",
        f"<E><Cube>{DAY_XML}</Cube></E><!-- a -- b -->": "not well-formed",
        "<html><body><hr>Busy</body></html>": "not well-formed",
        f'<E><Cube>{DAY_XML}<Cube time="2025-02-30"/></Cube></E>': "unreadable day",
        f"<E><Cube>{DAY_XML.replace('currency', 'code')}</Cube></E>": "quote without currency",
        f"<E><Cube>{DAY_XML.replace('1.25', 'NaN')}</Cube></E>": "unreadable rate",
        f'<E><Cube><Cube><Cube rate="x"/></Cube>{DAY_XML}</Cube></E >\n<!-- the end -->\n': None,
        "<E><Cube/></E>": None,
        "<E/>": None,
    }
    errors_df = parse_feed(documents(spark, "daily", *cases)).select(
        "doc_id", "problem"
    )
    assert_tables_equal(errors_df, enumerate(cases.values()))


def test_namespace_prefixes_are_ignored_and_day_pos_counts_skipped_days(spark):
    body = f'<g:E xmlns:g="urn:g"><g:Cube><Cube/><Cube time=""/><Note/>{DAY_XML}</g:Cube></g:E>'
    quotes_df = read_rate_feed(documents(spark, "daily", body)).select(
        "day_pos", "quote_pos", "date", "currency", "rate"
    )
    assert_tables_equal(quotes_df, [(3, 1, june(5), "USD", 1.25)])


def test_daily_sync_loads_first_complete_day_and_is_idempotent(spark, tmp_path):
    table = rates.rate_table(spark, str(tmp_path))
    for _ in range(2):
        result = rates.sync_daily_rates(documents(spark, "daily", FEED, "<E/>"), table)
        assert result.staged_rows == 1
        assert_tables_equal(
            result.rejected.select("doc_id", "reason"), [(1, "no complete day")]
        )
        assert_tables_equal(read_stored_rates(table), [(june(9), 12.0, 100.0)])


def test_daily_sync_writes_nothing_without_updates(spark, tmp_path):
    table = rates.rate_table(spark, str(tmp_path))
    assert (
        rates.sync_daily_rates(documents(spark, "history", FEED), table).staged_rows
        == 0
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, RATES),
        ({"as_of": june(10)}, [*RATES, (day("2023-06-11"), 10.0, 100.0)]),
        ({"lookback_days": 5}, RATES[1:]),
    ],
)
def test_backfill_includes_cutoff_date(spark, tmp_path, options, expected):
    table = rates.rate_table(spark, str(tmp_path))
    rates.backfill_rates(documents(spark, "history", FEED), table, **options)
    assert_tables_equal(read_stored_rates(table), expected)


def test_append_duplicates_dates_but_backfill_does_not(spark, tmp_path):
    table = rates.rate_table(spark, str(tmp_path))
    history_df = documents(spark, "history", FEED)
    assert [
        rates.append_rate_history(history_df, table).staged_rows for _ in range(2)
    ] == [3, 3]
    rates.backfill_rates(history_df, table)
    assert_tables_equal(read_stored_rates(table), RATES * 2)
