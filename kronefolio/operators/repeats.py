"""Find rare duplicate keys in a large table by shuffling only a 64-bit hash of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kronefolio.operators.screen import key_hash, split_by_bloom_filter
from kronefolio.sinks.scratch import materialize


def split_duplicate_candidates(
    df: DataFrame, key_columns: Sequence[str], among: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into duplicate candidates and rows with unique keys, treating nulls as equal.

    Rows with the same key are returned in the same DataFrame. The candidates may include false positives, so their
    keys must still be compared. If ``among`` is provided, keys are counted there instead, and it must include every
    key occurrence in ``df``.
    """
    hash_expr = key_hash(key_columns, df.schema)
    hash_counts_df = (
        (df if among is None else among).groupBy(hash_expr.alias("_hash")).count()
    )
    duplicate_hashes_df = materialize(
        hash_counts_df.filter("count > 1").select("_hash"), "repeated-hashes"
    )
    candidates_df, unique_df = split_by_bloom_filter(
        df.withColumn("_hash", hash_expr), duplicate_hashes_df, ["_hash"]
    )
    return candidates_df.drop("_hash"), unique_df.drop("_hash")
