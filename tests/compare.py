"""Compare results as multisets of rows, with a tolerance for floating-point error in sums."""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-6


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | Iterable[Mapping | tuple],
) -> None:
    """Assert that column names, order and types match, then compare the rows, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = _to_arrow_table(expected, actual.schema)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        mismatch_indices = np.flatnonzero(
            ~_compare_columns(actual[name], expected[name])
        )
        sample_indices = mismatch_indices[:3].tolist()
        assert not sample_indices, (
            f"{name} differs in {len(mismatch_indices)} rows:\n"
            f"{actual.take(sample_indices).to_pylist()}\nexpected\n{expected.take(sample_indices).to_pylist()}"
        )


def _to_arrow_table(
    rows: DataFrame | pa.Table | Iterable[Mapping | tuple], schema: pa.Schema
) -> pa.Table:
    if isinstance(rows, DataFrame):
        return rows.toArrow()
    if isinstance(rows, pa.Table):
        return rows
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.table(
        {
            field.name: pa.array([row[field.name] for row in records], field.type)
            for field in schema
        }
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace("large_", "")) for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by exact columns, then rounded doubles, then full doubles, so floating-point error cannot reorder rows."""
    double_columns = [column for column in table.columns if column.type == pa.float64()]
    exact_columns = [column for column in table.columns if column.type != pa.float64()]
    rounded_columns = [
        pa.array(np.float32(column.to_numpy() + np.pi)) for column in double_columns
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(
                [*exact_columns, *rounded_columns, *double_columns]
            )
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _compare_columns(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    both_null = left.is_null().to_numpy() & right.is_null().to_numpy()
    if left.type == pa.float64():
        return both_null | np.isclose(
            left.to_numpy(), right.to_numpy(), RELATIVE_TOLERANCE, ABSOLUTE_TOLERANCE
        )
    return both_null | pc.equal(left, right).fill_null(False).to_numpy()
