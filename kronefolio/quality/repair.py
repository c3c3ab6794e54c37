"""Build a copy of the ledger that passes its checks, with an audit trail of repaired and quarantined trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kronefolio.models.portfolio import Portfolio
from kronefolio.operators.joins import lookup, skewed_join
from kronefolio.operators.merge import union_all
from kronefolio.operators.repeats import split_duplicate_candidates
from kronefolio.operators.screen import split_by_bloom_filter
from kronefolio.quality.asset_names import suggest_asset_names
from kronefolio.quality.checks import check_unique_combination
from kronefolio.quality.links import (
    FOREIGN_KEY_COLUMNS,
    FOREIGN_KEY_VIOLATIONS,
    broken_links,
    orphan_trades,
)
from kronefolio.schemas import TRADE_KEY, TRADES
from kronefolio.sinks.scratch import materialize
from kronefolio.sinks.table import StoredTable

ACCEPTED = "accepted"

_REPAIRABLE_COLUMNS = ("asset_name", "asset_id")

# The ``old_`` columns hold the original values from the source ledger.
REPAIRED_TRADES = (
    StructType([*TRADES])
    .add("mended", "boolean")
    .add("status", "string")
    .add("old_asset_name", "string")
    .add("old_asset_id", "string")
)

# Parquet's default dictionary page fills up at about 45,000 names, after which it falls back to plain encoding.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": str(8 << 20)}


class _RepairedTable(StoredTable):
    """Stores the ``old_`` values only for repaired trades. For other trades they equal the current values."""

    def _packed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                f"old_{name}": F.expr(f"IF(mended, old_{name}, NULL)")
                for name in _REPAIRABLE_COLUMNS
            }
        )

    def _unpacked(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                f"old_{name}": F.expr(f"IF(mended, old_{name}, {name})")
                for name in _REPAIRABLE_COLUMNS
            }
        )


def repaired_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the output table for :func:`repair_ledger`.

    The ``accepted`` partition is a valid ledger. The other partitions hold the quarantined trades.
    """
    return _RepairedTable(
        spark,
        path,
        REPAIRED_TRADES,
        split_by=F.col("status"),
        write_options=_WRITE_OPTIONS,
    )


def repair_ledger(portfolio: Portfolio, target: StoredTable) -> DataFrame:
    """Overwrite ``target`` with every trade, repaired where possible, and its ``status``.

    An unknown asset name is replaced by the known name within an edit distance of two, and an unknown symbol by the
    named asset's symbol. Trades that still violate a foreign key are quarantined. Among the rest, the highest version
    of each trade key is accepted and its duplicates are marked ``repeated_key``. The overwrite is committed only if
    the accepted rows pass the ledger's checks. The source ledger is not modified.
    """

    def validate_accepted(written: DataFrame) -> None:
        accepted = written.filter(F.col("status") == ACCEPTED)
        orphans = orphan_trades(accepted, portfolio.assets, portfolio.strategies)
        duplicates = check_unique_combination(
            split_duplicate_candidates(accepted, TRADE_KEY)[0], TRADE_KEY
        )
        if not (orphans.isEmpty() and duplicates.isEmpty()):
            raise ValueError("the accepted trades fail the ledger's tests")

    fixes = materialize(_build_fixes(portfolio), "fixes")
    fix_candidates, valid_trades = split_by_bloom_filter(
        portfolio.trades, fixes, FOREIGN_KEY_COLUMNS
    )
    with_fixes = skewed_join(
        materialize(fix_candidates, "suspect-trades"),
        fixes,
        FOREIGN_KEY_COLUMNS,
        null_safe=True,
    )
    repaired_trades = union_all(
        [materialize(with_fixes, "fixed-trades"), valid_trades]
    ).withColumns(
        {f"old_{name}": F.col(name) for name in _REPAIRABLE_COLUMNS}
        | {
            name: F.expr(f"IF(fix IS NULL, {name}, fix.{name})")
            for name in _REPAIRABLE_COLUMNS
        }
        | {"mended": F.expr("fix.mended <=> true"), "fault": F.col("fix.fault")}
    )
    duplicate_candidates, unique_trades = split_duplicate_candidates(
        repaired_trades.drop("fix"), TRADE_KEY
    )
    status = F.coalesce(
        "fault", F.when(F.col("is_outranked"), "repeated_key"), F.lit(ACCEPTED)
    )
    with_status = union_all(
        [_flag_duplicates(duplicate_candidates), unique_trades]
    ).withColumn("status", status)
    return target.overwrite(
        with_status.select(*REPAIRED_TRADES.names), verify=validate_accepted
    )


def _flag_duplicates(trades: DataFrame) -> DataFrame:
    """Add ``is_outranked``: whether another valid row with the same trade key takes precedence."""
    numbered = materialize(
        trades.withColumn("row_no", F.monotonically_increasing_id()), "competing-trades"
    )
    precedence = F.expr(
        "struct(version, strategy_name, strategy_details, asset_id, currency, NOT mended, row_no)"
    )
    best_id = F.max(precedence)["row_no"]
    keys = materialize(
        numbered.filter("fault IS NULL").groupBy(*TRADE_KEY).agg(best_id.alias("best")),
        "repeated-keys",
    )
    return skewed_join(numbered, keys, TRADE_KEY, null_safe=True).withColumn(
        "is_outranked", F.expr("row_no <> best")
    )


def _build_fixes(portfolio: Portfolio) -> DataFrame:
    """Return each invalid foreign key combination with a ``fix`` struct of its repairs and any remaining violation."""
    suggestions = suggest_asset_names(portfolio.trades, portfolio.assets).select(
        "asset_name", "suggested_name"
    )
    asset_lookup = portfolio.current_assets.select(
        "asset_name", F.struct("asset_id").alias("listed")
    )

    invalid_keys = broken_links(
        portfolio.trades, portfolio.assets, portfolio.strategies
    )
    renamed = skewed_join(
        invalid_keys, materialize(suggestions, "suggestions"), ["asset_name"]
    )
    renamed = renamed.withColumns(
        {
            "old": F.struct(*FOREIGN_KEY_COLUMNS),
            "asset_name": F.nvl("suggested_name", "asset_name"),
        }
    )

    # Replacements come from the asset table, so a foreign key fails only if it failed before and was not replaced.
    failed = {
        column: F.array_contains("failed_links", column)
        for column in FOREIGN_KEY_COLUMNS
    }
    unmatched = {
        "asset_name": F.isnull("suggested_name"),
        "asset_id": F.isnull("listed"),
        "strategy_name": F.lit(True),
    }
    violations = (
        F.when(failed[column] & unmatched[column], reason)
        for reason, column in FOREIGN_KEY_VIOLATIONS.items()
    )
    has_new_symbol = failed["asset_id"] & ~unmatched["asset_id"]
    fix = F.struct(
        "asset_name",
        F.when(has_new_symbol, F.col("listed.asset_id"))
        .otherwise(F.col("asset_id"))
        .alias("asset_id"),
        (has_new_symbol | ~unmatched["asset_name"]).alias("mended"),
        F.coalesce(*violations).alias("fault"),
    )
    return lookup(renamed, asset_lookup, ["asset_name"]).select(
        "old.*", fix.alias("fix")
    )
