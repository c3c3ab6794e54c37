"""Time series operators.

A series is identified by the ``by`` columns and has at most one row per date. Windows are partitioned by series, so
their size is bounded by the date range regardless of table size. Aggregate raw rows to that grain first.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kronefolio.operators.joins import sparse_join
from kronefolio.sinks.scratch import materialize_unless_small

DAY = "INTERVAL '1' DAY"
MONTH = "INTERVAL '1' MONTH"


def cumulative_window(by: Sequence[str], *order: Column | str) -> WindowSpec:
    """Return a window from the first row of a series through the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def date_bounds(df: DataFrame, by: Sequence[str] = (), date: str = "date") -> DataFrame:
    """Return the earliest (``lo``) and latest (``hi``) date of each series."""
    return df.groupBy(*by).agg(F.min(date).alias("lo"), F.max(date).alias("hi"))


def date_spine(
    df: DataFrame, by: Sequence[str] = (), date: str = "date", step: str = DAY
) -> DataFrame:
    """Generate one row per day or month from the first through the last date of each series."""
    return date_bounds(df, by, date).select(
        *by, F.explode(F.sequence("lo", "hi", F.expr(step))).alias(date)
    )


def align_to_calendar(spine: DataFrame, series: DataFrame) -> DataFrame:
    """Left join a series onto a date spine, leaving nulls for missing dates."""
    return spine.join(series, spine.columns, "left")


def forward_fill(
    df: DataFrame, columns: Sequence[str], order: str = "date", by: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill each column independently with its last non-null value. Leading nulls are preserved."""
    window = cumulative_window(by, order)
    return df.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in columns}
    )


def carry_forward(
    df: DataFrame,
    by: Sequence[str] = (),
    date: str = "date",
    step: str = DAY,
    until: Column | None = None,
) -> DataFrame:
    """Repeat each row for every day or month until the next row in its series. ``as_of`` holds the original date.

    No row is carried past ``until``; if omitted, each series ends at its last row. An equi-join with the result
    on date acts as a backward as-of join without sorting the other side.
    """
    row_date, interval = F.col(date), F.expr(step)
    period_end = F.lead(row_date).over(Window.partitionBy(*by).orderBy(date)) - interval
    last_date = (
        F.coalesce(period_end, row_date)
        if until is None
        else F.least(period_end, until)
    )
    dates = F.when(row_date <= F.col("_last"), F.sequence(row_date, "_last", interval))
    return (
        df.withColumns({"as_of": row_date, "_last": last_date})
        .withColumn(date, F.explode(dates))
        .drop("_last")
    )


def latest_rows(df: DataFrame, by: Sequence[str] = (), date: str = "date") -> DataFrame:
    """Return the rows with the latest date in each group, including all ties."""
    latest_dates = materialize_unless_small(
        df.groupBy(*by).agg(F.max(date).alias(date)), "latest-dates"
    )
    return sparse_join(df, latest_dates, [*by, date], "semi", null_safe=True)


def within_lookback(
    df: DataFrame, days: int, as_of: Column | datetime.date | None = None
) -> DataFrame:
    """Keep rows dated at most ``days`` before ``as_of`` (default: today in UTC). Later rows are also kept."""
    if as_of is None:
        as_of = datetime.datetime.now(datetime.UTC).date()
    return df.filter(F.col("date") >= F.date_sub(F.lit(as_of), days))


def sort_by_date(df: DataFrame) -> DataFrame:
    """Sort rows by ascending date for output."""
    return df.orderBy("date")
