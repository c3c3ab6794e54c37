"""Generic data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kronefolio.functions.money import MIN_AMOUNT
from kronefolio.operators.joins import skewed_join
from kronefolio.operators.merge import union_all
from kronefolio.operators.totals import sum_measures


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.filter(F.isnull(column))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of ``columns`` with their row count (``copies``). Nulls compare as equal."""
    return df.groupBy(*columns).agg(F.count("*").alias("copies")).filter("copies > 1")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values of ``column``."""
    return check_unique_combination(df.dropna(subset=column), [column])


def check_relationship(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null ``foreign_key`` has no matching ``parent_key`` in the parent table."""
    return skewed_join(
        child.dropna(subset=foreign_key),
        parent_keys(parent, parent_key, foreign_key),
        [foreign_key],
        "anti",
    )


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Return rows where ``predicate`` is false. Rows where it evaluates to null pass the check."""
    return df.filter(~predicate)


def parent_keys(parent: DataFrame, parent_key: str, foreign_key: str) -> DataFrame:
    """Return the distinct values of ``parent_key``, aliased to the child's ``foreign_key`` column name."""
    return parent.select(F.col(parent_key).alias(foreign_key)).distinct()


def repeated_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their total row count (``copies``) and distinct row count (``variants``)."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    key_counts = row_counts.groupBy(*key_columns).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("variants")
    )
    return key_counts.filter("copies > 1")


def reconcile_balances(
    by_asset: DataFrame,
    by_group: DataFrame,
    by_strategy: DataFrame,
    tolerance: float = MIN_AMOUNT,
) -> DataFrame:
    """Return one row with the three reports' totals if they do not reconcile. A null total matches any other."""
    reports = {
        "sum_assets": by_asset,
        "sum_groups": by_group,
        "sum_strategies": by_strategy,
    }
    balances = union_all(
        report.selectExpr(f"balance AS {name}") for name, report in reports.items()
    )
    max_difference = F.expr(
        "greatest(abs(sum_assets - sum_groups), abs(sum_assets - sum_strategies))"
    )
    return (
        sum_measures(balances, [], list(reports))
        .filter(max_difference >= tolerance)
        .selectExpr("'Sum mismatch between balance views' AS error_message", *reports)
    )
