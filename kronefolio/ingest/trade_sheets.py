"""Clean, parse and validate exported trade sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.functions.text import parse_date, parse_decimal, parse_integer
from kronefolio.operators.columns import normalize_text_columns, parse_columns
from kronefolio.operators.joins import sparse_join
from kronefolio.operators.sizing import ensure_parallelism
from kronefolio.operators.timeseries import latest_rows
from kronefolio.schemas import EXPORT_KEY, TRADES, required_columns
from kronefolio.sinks.scratch import materialize, materialize_unless_small


def latest_exports(sheets: DataFrame) -> DataFrame:
    """Return the rows of each sheet's latest export."""
    return latest_rows(sheets, by=["sheet_id"], date="exported_on")


def type_cells(sheets: DataFrame) -> DataFrame:
    """Parse string columns into the ledger's types. ``bad_column`` names the first invalid column in each row."""
    parsers = {
        "date": parse_date(F.col("date"), "/"),
        "price": parse_decimal(F.col("price")),
        "amounts": parse_integer(F.col("amounts")),
        "version": parse_integer(F.col("version")),
    }
    cleaned = normalize_text_columns(
        ensure_parallelism(sheets, "sheet_id", "row_no"), TRADES.names
    )
    return parse_columns(cleaned, TRADES.names, parsers, required_columns(TRADES))


def materialize_parsed_cells(sheets: DataFrame) -> DataFrame:
    """Materialize the output of :func:`type_cells` so that downstream steps do not repeat the parsing."""
    return materialize(type_cells(sheets), "typed-sheets")


def invalid_exports(parsed: DataFrame) -> DataFrame:
    """Return the exports that contain an invalid row, with a ``reason`` identifying the first invalid cell."""
    first_errors = (
        _invalid_rows(parsed)
        .groupBy(*EXPORT_KEY)
        .agg(F.expr("min(struct(row_no, bad_column)) AS cell"))
    )
    return first_errors.selectExpr(
        *EXPORT_KEY,
        "concat('row ', cell.row_no, ': invalid ', cell.bad_column) AS reason"
    )


def valid_exports(parsed: DataFrame) -> DataFrame:
    """Return the rows of the exports in which every row is valid."""
    return sparse_join(parsed, _invalid_keys(parsed), EXPORT_KEY, "anti").drop(
        "bad_column"
    )


def type_transactions(sheets: DataFrame) -> DataFrame:
    """Parse all rows, adding ``bad_column`` and an ``export_ok`` flag for whether the row's export can be loaded."""
    parsed = materialize_parsed_cells(sheets)
    invalid = _invalid_keys(parsed).withColumn("export_ok", F.lit(False))
    return sparse_join(parsed, invalid, EXPORT_KEY).fillna({"export_ok": True})


def _invalid_keys(parsed: DataFrame) -> DataFrame:
    return materialize_unless_small(
        _invalid_rows(parsed).select(*EXPORT_KEY).distinct(), "invalid-exports"
    )


def _invalid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("bad_column IS NOT NULL")
