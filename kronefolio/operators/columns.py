"""Row-level operators for normalizing, parsing and validating multiple columns."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kronefolio.functions.text import clean_cell
from kronefolio.schemas import required_columns


def normalize_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim the given string columns and convert blanks to null. Non-string columns are unchanged."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {name: clean_cell(F.col(name)) for name in columns if dtypes[name] == "string"}
    )


def parse_columns(
    df: DataFrame,
    columns: Sequence[str],
    parsers: Mapping[str, Column],
    required: Collection[str],
) -> DataFrame:
    """Replace string columns with their parsed values and add ``bad_column``.

    ``bad_column`` names the first of ``columns`` that has a non-null value that fails to parse, or is required but null.
    """
    error_checks = []
    for name in columns:
        is_null = F.isnull(f"_parsed.{name}" if name in parsers else name)
        if name in required:
            error_checks.append(F.when(is_null, name))
        elif name in parsers:
            error_checks.append(F.when(is_null & F.isnotnull(name), name))
    parsed = evaluate_once(
        df,
        "_parsed",
        F.struct(*(parser.alias(name) for name, parser in parsers.items())),
    )
    select_exprs = (
        f"_parsed.{name}" if name in parsers else name for name in df.columns
    )
    return parsed.withColumn("bad_column", F.coalesce(*error_checks)).selectExpr(
        *select_exprs, "bad_column"
    )


def require_not_null(df: DataFrame, schema: StructType) -> DataFrame:
    """Enforce the not-null constraints of ``schema``. Violations raise an error when the result is evaluated."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"null in required column {name}"))
            for name in required_columns(schema)
        }
    )


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Predicate pushdown inlines a regular column's expression into every filter on it, repeating expensive work
    such as document parsing. Wrapping the expression in a generator acts as an optimization barrier.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
