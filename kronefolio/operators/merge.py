"""Upserts as pure DataFrame transformations. Keys use null-safe equality, and rows are never deleted."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kronefolio.operators.joins import skewed_join, sparse_join
from kronefolio.sinks.scratch import materialize_unless_small

# Update predicate: takes the matched source row as a struct and returns whether to update the target row.
Condition = Callable[[Column], Column]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``. The other columns break ties, with nulls lowest.

    Uses an aggregation, so hot keys are reduced map-side before the shuffle.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *tiebreakers)).alias("_newest")
    )
    return latest.select(*keys, "_newest.*").select(*df.columns)


def replace_matches(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    only_if: Condition | None = None,
) -> DataFrame:
    """Update each target row with the values, including nulls, of the single source row matching its key.

    Duplicate target rows are evaluated independently. Adds an ``action`` column of ``updated`` or ``kept``.
    """
    value_columns = [name for name in target.columns if name not in keys]
    joined = sparse_join(
        target,
        source.select(*keys, F.struct(*value_columns).alias("_new")),
        keys,
        null_safe=True,
    )
    source_row = F.col("_new")
    should_update = (
        source_row.isNotNull()
        if only_if is None
        else source_row.isNotNull() & only_if(source_row)
    )
    updates = {
        name: F.when(should_update, source_row[name]).otherwise(F.col(name))
        for name in value_columns
    }
    return joined.withColumns(
        {**updates, "action": F.when(should_update, "updated").otherwise("kept")}
    ).drop("_new")


def matching_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct target rows whose key exists in ``source``, without shuffling the rest of the target."""
    return materialize_unless_small(
        sparse_join(target, source, keys, "semi", null_safe=True).distinct(),
        "matching-rows",
    )


def new_rows(matches: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the source rows whose key is not in the :func:`matching_rows` output, with ``action`` set to ``inserted``."""
    return skewed_join(source, matches, keys, "anti", null_safe=True).withColumn(
        "action", F.lit("inserted")
    )


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    only_if: Condition | None = None,
) -> DataFrame:
    """Update matched target rows and insert unmatched source rows. Keys must be unique in ``source``."""
    inserted = new_rows(
        matching_rows(target.select(*keys), source, keys),
        source.select(*target.columns),
        keys,
    )
    return replace_matches(target, source, keys, only_if).unionByName(inserted)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    only_if: Condition | None = None,
) -> DataFrame:
    """Run :func:`merge` and drop the ``action`` column."""
    return merge(target, source, keys, only_if).drop("action")


def differs_in(column: str) -> Condition:
    """Build a null-safe condition that source and target differ in ``column``. A lower value also counts as a change."""
    return lambda source_row: ~source_row[column].eqNullSafe(F.col(column))


def upsert_versioned(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version_column: str = "version",
) -> DataFrame:
    """Merge ``source`` into ``target``, updating a matched row only if its version differs."""
    return merge(target, source, keys, differs_in(version_column))
