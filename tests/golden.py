"""A synthetic portfolio small enough to calculate the expected results by hand."""

from pyspark.sql import SparkSession

from kronefolio import Portfolio
from tests.tables import Rows, make_source_df, june

RATES = [(june(5), 10.0, 125.0), (june(6), 8.0, 128.0), (june(9), 12.0, 100.0)]

STRATEGIES = [("core",), ("growth",), ("pension",)]

ASSETS = [
    ("Alpha", "ALP", "stock", "single", "tech", "America", "US", 25.0, "USD", june(5)),
    (
        "Beta",
        "001234",
        "stock",
        "etf",
        "반도체",
        "Asia",
        "Korea",
        20000.0,
        "KRW",
        june(5),
    ),
    ("Fund", None, "bond", None, None, "Europe", "Norway", 1500.0, "NOK", june(5)),
    ("Gone", "GON", "commodity", None, None, None, None, 70.0, "NOK", june(5)),
]

TRADES = [
    (june(5), "Alpha", "ALP", 20.0, "USD", 10, "core", None, 1),
    (june(7), "Alpha", "ALP", 30.0, "USD", -5, "core", None, None),
    (june(9), "Alpha", "ALP", 20.0, "USD", 5, "growth", "monthly", None),
    (june(6), "Beta", "001234", 12800.0, "KRW", 15, "core", None, None),
    (june(5), "Fund", None, 600.0, "NOK", 999999, "pension", None, None),
    (june(6), "Fund", None, 400.0, "NOK", 999999, "pension", None, None),
    (june(5), "Gone", "GON", 50.0, "NOK", 4, "growth", None, None),
    (june(9), "Gone", "GON", 60.0, "NOK", -4, "growth", None, None),
]

TABLES = {
    "trades": TRADES,
    "assets": ASSETS,
    "strategies": STRATEGIES,
    "fx_rates": RATES,
}

# Ingesting this feed produces RATES. The first day is missing KRW, and the last is 731 days before 2025-06-11.
FEED = """<Envelope xmlns="urn:test"><Cube>
<Cube time="2025-06-10"><Cube currency="USD" rate="1.0"/><Cube currency="NOK" rate="11.0"/></Cube>
<Cube time="2025-06-09">
  <Cube currency="USD" rate="1.0"/><Cube currency="NOK" rate="12.0"/><Cube currency="KRW" rate="1200"/></Cube>
<Cube time="2025-06-06">
  <Cube currency="USD" rate="1.0"/><Cube currency="NOK" rate="8.0"/><Cube currency="KRW" rate="1024"/></Cube>
<Cube time="2025-06-05">
  <Cube currency="USD" rate="1.25"/><Cube currency="NOK" rate="12.5"/><Cube currency="KRW" rate="1562.5"/></Cube>
<Cube time="2023-06-11">
  <Cube currency="USD" rate="1.0"/><Cube currency="NOK" rate="10.0"/><Cube currency="KRW" rate="1000"/></Cube>
</Cube></Envelope>"""


def portfolio(spark: SparkSession, **overrides: Rows) -> Portfolio:
    """Build the test portfolio, replacing any source tables given in ``overrides``."""
    return Portfolio.of(
        **{
            name: make_source_df(spark, name, rows)
            for name, rows in {**TABLES, **overrides}.items()
        }
    )


def make_nok_asset(name: str, price: float) -> tuple:
    return (name, None, "other", None, None, None, None, price, "NOK", june(5))


def make_nok_trade(
    name: str, price: float, amounts: int, strategy: str = "core", date=june(5)
) -> tuple:
    return (date, name, None, price, "NOK", amounts, strategy, None, None)
