"""Equi-joins that handle skewed join keys.

If the right side is within Spark's broadcast threshold, it is broadcast and the left side is not shuffled. Otherwise
only the hot keys are salted: each key's left rows are spread over a number of tasks based on its frequency, and its
right rows are replicated to each task. Salting also adds a new shuffle on both sides, which adaptive query execution
(AQE) needs in order to split any partition that is still too large.

The salt is derived from the input partition ID. Unlike a random salt it is deterministic across task retries, and
unlike a row hash it also spreads out exact duplicates.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kronefolio.operators.screen import key_hash, split_by_bloom_filter
from kronefolio.operators.sizing import fits_broadcast, shuffle_partitions
from kronefolio.sinks.scratch import materialize

# Maximum number of keys to salt. Any other key accounts for less than 0.1% of the rows.
HOT_KEYS = 1000
MIN_ROWS_PER_SALT = 32

_LEFT_DRIVEN_JOIN_TYPES = ("inner", "left", "semi", "anti")


def skewed_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``table`` with few rows per key.

    The result has the columns of ``rows`` followed by the non-key columns of ``table``. ``how`` is ``inner``,
    ``left``, ``semi`` or ``anti``. With ``null_safe``, null keys match each other.

    Detecting hot keys takes an extra scan of the key columns, so ``rows`` should be cheap to recompute. If it is not,
    pass an upstream DataFrame with the same keys as ``keys_from``.
    """
    table, can_broadcast = _prepare_right_side(table, on, how)
    if can_broadcast:
        return _join(rows, F.broadcast(table), on, how, null_safe)
    num_salts = _salt_count(
        rows if keys_from is None else keys_from, key_hash(on, rows.schema)
    )
    salted_left = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_right = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join(salted_left, replicated_right, [*on, "_salt"], how, null_safe).drop(
        "_salt"
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like :func:`skewed_join`, but materialize expensive ``rows`` when they would otherwise be computed twice."""
    return skewed_join(
        rows if _prepare_right_side(table, on, how)[1] else materialize(rows, "lookup"),
        table,
        on,
        how,
    )


def sparse_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Like :func:`skewed_join`, for low match rates. Rows ruled out by a Bloom filter are not shuffled.

    If ``table`` is too large to broadcast it is scanned twice, as is ``rows`` for a ``left`` or ``anti`` join.
    """
    if _prepare_right_side(table, on, how)[1]:
        return skewed_join(rows, table, on, how, null_safe)
    candidates, unmatched = split_by_bloom_filter(rows, table, on)
    joined = skewed_join(
        materialize(candidates, "candidates"), table, on, how, null_safe
    )
    return (
        joined
        if how in ("inner", "semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def null_safe_semi_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key exists in ``table``, using null-safe equality. Either side may be skewed."""
    return skewed_join(rows, table, on, "semi", null_safe=True)


def _prepare_right_side(
    table: DataFrame, on: Sequence[str], how: str
) -> tuple[DataFrame, bool]:
    """Return the right side, pruned to its keys for semi and anti joins, and whether it can be broadcast."""
    if how not in _LEFT_DRIVEN_JOIN_TYPES:
        raise ValueError(f"how must be one of {_LEFT_DRIVEN_JOIN_TYPES}, not {how!r}")
    if how in ("inner", "left"):
        return table, fits_broadcast(table)
    keys = table.select(*on)
    return (keys, True) if fits_broadcast(keys) else (keys.distinct(), False)


def _salt_count(rows: DataFrame, hashed_key: Column) -> Column:
    """Return each key's salt count: a power of four that limits each salt bucket to half an average partition."""
    top_k_expr = f"approx_top_k(key, {HOT_KEYS}, {8 * HOT_KEYS})"
    total_rows, top_keys = (
        rows.select(hashed_key.alias("key")).selectExpr("count(*)", top_k_expr).first()
    )
    rows_per_salt = max(total_rows / shuffle_partitions(rows) / 2, MIN_ROWS_PER_SALT)
    keys_by_salt_count = defaultdict(list)
    for key, count in top_keys:
        if count > rows_per_salt:
            keys_by_salt_count[
                4 ** math.ceil(math.log(count / rows_per_salt, 4))
            ].append(key)
    salt_count_expr = F.lit(1)
    for salt_count, keys in keys_by_salt_count.items():
        salt_count_expr = F.when(hashed_key.isin(keys), salt_count).otherwise(
            salt_count_expr
        )
    return salt_count_expr


def _join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in on}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{left}` {equality_op} `{right}`" for left, right in key_aliases.items()
    )
    return rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())
