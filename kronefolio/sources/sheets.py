"""Parse CSV worksheets, resolving columns by header name.

Spark's CSV reader assumes the same column order for every file, but each worksheet has its own. Each file is therefore
split into records and cells with regular expressions, and its own header maps the cells to columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kronefolio.operators.columns import evaluate_once

# Possessive quantifiers keep matching linear and avoid stack overflows for cells of any length.
_CELL = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?:\A\ufeff)?+(?:\r?\n)*+({_CELL}(?:,{_CELL})*+)"


def read_sheet(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each ``body`` into rows of strings with a 1-based ``row_no``, keeping the file's metadata columns.

    Empty lines are skipped and unknown headers are ignored. Missing columns, cells missing from a short record
    and empty cells all become null. Other cells are unquoted and otherwise left unchanged.
    """
    metadata_cols = [name for name in files_df.columns if name != "body"]
    lines = F.array_remove(F.regexp_extract_all("body", F.lit(_RECORD), 1), "")
    lines_df = evaluate_once(files_df, "_lines", lines)
    with_header_df = evaluate_once(
        lines_df, "_header", F.transform(_cells(F.get("_lines", 0)), _unquote)
    )
    column_indices = F.array(
        *(F.array_position("_header", name).cast("int") - 1 for name in columns)
    )
    records_df = (
        with_header_df.select(*metadata_cols, column_indices.alias("_places"), "_lines")
        .select(
            *metadata_cols, "_places", F.posexplode("_lines").alias("row_no", "_line")
        )
        .filter("row_no > 0")
    )
    return evaluate_once(records_df, "_cells", _cells(F.col("_line"))).select(
        *metadata_cols,
        F.col("row_no").cast("bigint"),
        *(
            _unquote(F.expr(f"get(_cells, _places[{index}])")).alias(name)
            for index, name in enumerate(columns)
        ),
    )


def _cells(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1)


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(cell, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )
