"""Parse euro exchange rate XML: an outer ``Cube`` holds one ``Cube`` per day, each with one ``Cube`` per quote."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kronefolio.functions.text import parse_date, parse_decimal
from kronefolio.operators.columns import evaluate_once
from kronefolio.operators.sizing import ensure_parallelism

DOCUMENT_COLUMNS = ("doc_id", "feed", "fetched_at")

_SCHEMA = """
    Cube ARRAY<STRUCT<
        Cube: ARRAY<STRUCT<
            _time: STRING,
            Cube: ARRAY<STRUCT<_currency: STRING, _rate: STRING>>>>>>,
    _corrupt_record STRING
"""
_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"}
_XML_DECIMAL = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *"

# Spark's parser stops at the end of the root element, so it would miss trailing text or a second document.
_XML_COMMENT_OR_PI = r"<!--(?:[^-]++|-(?!-))*+-->|<\?.*?\?>"
_CONTENT_AFTER_ROOT = (
    rf"(?s)\A(?:[^<]++|{_XML_COMMENT_OR_PI}|<![^>]*+>)*+<(?<root>[^\s/>]++)"
    rf"(?:[^<]++|{_XML_COMMENT_OR_PI}|<!\[CDATA\[.*?]]>|<(?!/?\k<root>[\s/>]))*+</\k<root>\s*+>"
    rf"(?:\s++|{_XML_COMMENT_OR_PI})*+."
)


def parse_feed(documents_df: DataFrame) -> DataFrame:
    """Parse each document into ``days``. An invalid document gets null ``days`` and the reason in ``problem``.

    A day without a ``time`` attribute is skipped, but still counts in the ``day_pos`` numbering.
    """
    parsed_df = evaluate_once(
        ensure_parallelism(documents_df, "doc_id"),
        "_xml",
        F.from_xml("body", _SCHEMA, _OPTIONS),
    )
    raw_days = F.flatten(F.array_compact("_xml.Cube.Cube"))
    typed_df = evaluate_once(
        parsed_df, "days", F.array_compact(F.transform(raw_days, _parse_day))
    )
    quotes = F.flatten(F.array_compact("days.quotes"))
    error_reason = (
        F.when(F.col("body").isNull(), "no body")
        .when(
            F.col("_xml._corrupt_record").isNotNull()
            | F.col("body").rlike(_CONTENT_AFTER_ROOT),
            "not well-formed",
        )
        .when(F.exists("days", lambda day: day["date"].isNull()), "unreadable day")
        .when(
            F.exists(quotes, lambda quote: quote["currency"].isNull()),
            "quote without currency",
        )
        .when(F.exists(quotes, lambda quote: quote["rate"].isNull()), "unreadable rate")
    )
    return evaluate_once(typed_df, "problem", error_reason).selectExpr(
        *DOCUMENT_COLUMNS, "problem", "IF(problem IS NULL, days, NULL) AS days"
    )


def read_rate_feed(documents_df: DataFrame) -> DataFrame:
    """Return one row per quote in the valid documents, in units per euro, with its position in the document."""
    return explode_quotes(parse_feed(documents_df))


def select_invalid_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed documents that failed validation, with the ``reason``."""
    return parsed_df.filter("problem IS NOT NULL").selectExpr(
        *DOCUMENT_COLUMNS, "problem AS reason"
    )


def explode_quotes(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed documents into one row per quote."""
    days_df = parsed_df.select(*DOCUMENT_COLUMNS, F.inline("days"))
    return days_df.select(
        *DOCUMENT_COLUMNS, "day_pos", "date", F.posexplode("quotes")
    ).selectExpr(
        *DOCUMENT_COLUMNS,
        "day_pos",
        "pos + 1 AS quote_pos",
        "date",
        "col.currency",
        "col.rate",
    )


def _parse_day(day: Column, index: Column) -> Column:
    parsed_day = F.struct(
        (index + 1).alias("day_pos"),
        parse_date(day["_time"], "-").alias("date"),
        F.transform(day["Cube"], _parse_quote).alias("quotes"),
    )
    return F.when(day["_time"] != "", parsed_day)


def _parse_quote(quote: Column) -> Column:
    currency = quote["_currency"]
    return F.struct(
        F.when(currency != "", currency).alias("currency"),
        parse_decimal(quote["_rate"], _XML_DECIMAL).alias("rate"),
    )
