"""Grouped sums and percent-of-total calculations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kronefolio.functions.money import percentage


def sum_measures(
    df: DataFrame, keys: Sequence[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Sum ``columns`` by ``keys``, preserving column names. Nulls are ignored per column."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in columns))


def share_of_total(
    summary: DataFrame, column: str, counted: Column | None = None
) -> DataFrame:
    """Add ``<column>_percentage``, each row's share of the total. ``counted`` optionally filters the denominator.

    The window moves all rows to a single partition, so use this on per-category summaries, never on fact tables.
    """
    included_value = (
        F.col(column) if counted is None else F.when(counted, F.col(column))
    )
    return summary.withColumn(
        f"{column}_percentage",
        percentage(column, F.sum(included_value).over(Window.partitionBy())),
    )
