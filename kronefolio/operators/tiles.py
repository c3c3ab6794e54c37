"""Tiling of pairwise comparisons within a group into tasks of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.operators.joins import skewed_join
from kronefolio.sinks.scratch import materialize_unless_small

TILE_KEY = ("low_block", "high_block")


def assign_tiles(
    df: DataFrame, group_keys: Sequence[str], member_column: str, block_size: int
) -> DataFrame:
    """Hash each group's rows into blocks of about ``block_size`` and replicate them to every tile of their block.

    A tile is a pair of blocks within a group, identified by ``TILE_KEY``; ``block`` is the row's own block. Rows from
    different blocks share exactly one tile. Rows from the same block should be compared on its diagonal tile.
    A group of at most ``block_size`` rows forms a single tile and is not replicated.
    """
    large_groups = (
        df.groupBy(*group_keys)
        .agg(F.ceil(F.count("*") / block_size).alias("_blocks"))
        .filter("_blocks > 1")
    )
    return (
        skewed_join(
            df, materialize_unless_small(large_groups, "large-groups"), group_keys
        )
        .fillna({"_blocks": 1})
        .withColumn("block", F.pmod(F.xxhash64(member_column), "_blocks"))
        .withColumn("_other", F.expr("explode(sequence(0, _blocks - 1))"))
        .withColumns(
            {
                "low_block": F.least("block", "_other"),
                "high_block": F.greatest("block", "_other"),
            }
        )
        .drop("_blocks", "_other")
    )
