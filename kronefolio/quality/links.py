"""Referential integrity checks from trades to the asset and strategy tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.operators.joins import lookup, skewed_join, sparse_join
from kronefolio.operators.merge import union_all
from kronefolio.operators.screen import split_by_bloom_filter
from kronefolio.operators.sizing import fits_broadcast, coalesce_to_cores
from kronefolio.quality.checks import parent_keys
from kronefolio.sinks.scratch import materialize

FOREIGN_KEY_COLUMNS = ("asset_name", "asset_id", "strategy_name")

# Maps each violation name to its foreign key column.
FOREIGN_KEY_VIOLATIONS = {
    "unknown_asset_name": "asset_name",
    "unknown_asset_id": "asset_id",
    "unknown_strategy": "strategy_name",
}


class ForeignKey(NamedTuple):
    """A constraint that a trade's ``column`` is null or matches ``field`` in the ``parent`` table."""

    column: str
    parent: DataFrame
    field: str


def links(assets: DataFrame, strategies: DataFrame) -> list[ForeignKey]:
    """Return the foreign keys. Each is checked independently, so name and symbol may refer to different assets."""
    return [
        ForeignKey("asset_name", assets, "asset_name"),
        ForeignKey("asset_id", assets, "asset_id"),
        ForeignKey("strategy_name", strategies, "name"),
    ]


def link_values(trades: DataFrame) -> DataFrame:
    """Unpivot each trade's non-null foreign keys into (``link``, ``value``) rows, retaining the key columns.

    The input is coalesced to reduce shuffle volume in downstream aggregations.
    """
    combinations = coalesce_to_cores(trades.select(*FOREIGN_KEY_COLUMNS))
    return combinations.unpivot(
        FOREIGN_KEY_COLUMNS, FOREIGN_KEY_COLUMNS, "link", "value"
    ).filter("value IS NOT NULL")


def with_failed_links(
    trades: DataFrame, assets: DataFrame, strategies: DataFrame
) -> DataFrame:
    """Add ``failed_links``: the foreign key columns with no matching parent row, or null if all are valid.

    If the reference tables are too large to broadcast, three joins would shuffle the ledger three times. In that
    case, only the result of :func:`broken_links` is joined back.
    """
    if fits_broadcast(assets) and fits_broadcast(strategies):
        return _check_foreign_keys(trades, assets, strategies)
    return sparse_join(
        trades,
        broken_links(trades, assets, strategies),
        FOREIGN_KEY_COLUMNS,
        null_safe=True,
    )


def broken_links(
    trades: DataFrame, assets: DataFrame, strategies: DataFrame
) -> DataFrame:
    """Return the distinct foreign key combinations with at least one violation, each with its ``failed_links``.

    A ledger has far fewer distinct values than combinations, so each value is looked up individually. A Bloom filter
    then limits the shuffle to combinations that may contain an unknown value.
    """
    child_values = link_values(trades)
    keys = ["link", "value"]
    parent_values = union_all(
        parent.select(F.lit(name), field).toDF(*keys)
        for name, parent, field in links(assets, strategies)
    )
    all_values = union_all(
        [child_values.select(*keys), parent_values.withColumn("parent", F.lit(True))]
    )
    parent_counts = all_values.groupBy(*keys).agg(F.count("parent").alias("parents"))
    unknown_values = materialize(
        parent_counts.filter("parents = 0").select(*keys), "unknown-values"
    )

    candidates = materialize(
        split_by_bloom_filter(child_values, unknown_values, keys)[0].distinct(),
        "suspect-links",
    )
    violations = skewed_join(candidates, unknown_values, keys, "inner")
    failed_columns = F.array_intersect(
        F.lit(list(FOREIGN_KEY_COLUMNS)), F.collect_list("link")
    )
    return materialize(
        violations.groupBy(*FOREIGN_KEY_COLUMNS).agg(
            failed_columns.alias("failed_links")
        ),
        "broken-links",
    )


def orphan_trades(
    trades: DataFrame, assets: DataFrame, strategies: DataFrame
) -> DataFrame:
    """Return one row per trade and violated foreign key (``failed_link``)."""
    checked = with_failed_links(trades, assets, strategies)
    return checked.selectExpr("explode(failed_links) AS failed_link", *trades.columns)


def _check_foreign_keys(
    df: DataFrame, assets: DataFrame, strategies: DataFrame
) -> DataFrame:
    checked = df
    for column, parent, field in links(assets, strategies):
        parent_values = parent_keys(parent, field, column).withColumn(
            f"has_{column}", F.lit(True)
        )
        checked = lookup(checked, parent_values, [column])
    violations_sql = ", ".join(
        f"IF({name} IS NOT NULL AND has_{name} IS NULL, '{name}', '')"
        for name in FOREIGN_KEY_COLUMNS
    )
    return checked.selectExpr(
        *df.columns,
        f"nullif(array_remove(array({violations_sql}), ''), array()) AS failed_links",
    )
