"""Sync manually edited trade sheets into the ledger.

The sync uses two keys. The *change key* detects new or changed sheet rows; it trims stored names and rounds prices
to the cent. The exact *trade key* is the merge key that determines which stored rows a staged row replaces.

The ledger is much larger than the sheets, so a sync first selects the matching rows from the month partitions that
the sheets cover and plans its changes against those. It then appends the new trades and rewrites only the partitions
that contain an updated trade. No other ledger rows are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kronefolio.functions.text import strip
from kronefolio.ingest.outcome import LoadOutcome
from kronefolio.ingest.trade_sheets import (
    invalid_exports,
    latest_exports,
    materialize_parsed_cells,
    valid_exports,
)
from kronefolio.operators.joins import null_safe_semi_join, skewed_join, sparse_join
from kronefolio.operators.merge import latest_per_key, replace_matches, union_all
from kronefolio.operators.screen import split_by_bloom_filter
from kronefolio.schemas import EXPORT_KEY, POSITION_KEY, TRADE_KEY, TRADE_SHEET, TRADES
from kronefolio.sinks.scratch import materialize
from kronefolio.sinks.table import Marks, StoredTable

CHANGE_KEY = ("date", "trimmed_name", "cents", "amounts")

REJECTED_EXPORTS_SCHEMA = StructType([TRADE_SHEET[name] for name in EXPORT_KEY]).add(
    "reason", "string"
)


@dataclass(frozen=True)
class Changes:
    """Staged inserts and updates, plus the rejected exports. Each update replaces all stored rows with its key."""

    inserts: DataFrame
    updates: DataFrame
    refused: DataFrame

    @property
    def staged(self) -> DataFrame:
        """The union of the inserts and updates."""
        return self.inserts.unionByName(self.updates)


@dataclass(frozen=True)
class SyncPlan(Changes):
    """Changes planned against ``ledger_version``. ``matches`` holds the keys and positions of candidate ledger rows."""

    matches: DataFrame
    ledger_version: int

    def touched_positions(self) -> DataFrame:
        """Return the keys of the positions in which a trade is added, removed or updated."""
        replaced = null_safe_semi_join(self.matches, self.updates, TRADE_KEY)
        return (
            replaced.select(*POSITION_KEY)
            .unionByName(self.staged.select(*POSITION_KEY))
            .distinct()
        )

    def commit(self, ledger: StoredTable, marks: Marks | None = None) -> int:
        """Atomically merge the staged rows into the ledger and return their count. Skip the write if there are none.

        Fails if another job has modified the ledger since the plan was built.
        """
        staged_count = self.staged.count()
        if staged_count:
            # Rebalance by date to avoid writing many small files to each month partition.
            inserts = self.inserts.hint("rebalance", "date")
            ledger.merge(
                self.updates,
                partial(_apply_updates, self.updates),
                inserts,
                self.ledger_version,
                marks,
            )
        return staged_count


def sync_transactions(sheets: DataFrame, ledger: StoredTable) -> LoadOutcome:
    """Merge the latest export of each sheet into the ledger. Reruns do not insert duplicates."""
    plan = plan_sync(sheets, ledger)
    return LoadOutcome(plan.commit(ledger), plan.refused)


def plan_sync(sheets: DataFrame, ledger: StoredTable) -> SyncPlan:
    """Plan the merge of each sheet's latest export without writing to the ledger.

    An export is rejected in full if it has an invalid row, or if one of its staged rows targets the same stored
    trade as another staged row. There is no fallback to an earlier export.
    """
    return _build_plan(parse_latest_exports(sheets), ledger, _stage_batch)


def plan_sync_by_day(sheets: DataFrame, ledger: StoredTable) -> SyncPlan:
    """Build a single plan by replaying all exports in date order, each day against the result of the previous days.

    Only keys and versions are carried between days, so catching up on many days takes one write to the ledger.
    """
    return _build_plan(materialize_parsed_cells(sheets), ledger, _stage_by_day)


def parse_latest_exports(sheets: DataFrame) -> DataFrame:
    """Parse each sheet's latest export and materialize it for reuse by downstream steps."""
    return materialize_parsed_cells(latest_exports(sheets))


def with_change_key(trades: DataFrame) -> DataFrame:
    """Add the derived ``CHANGE_KEY`` columns. They stay separate because concatenated keys could collide."""
    return trades.withColumns(
        {
            "trimmed_name": strip(F.col("asset_name")),
            "cents": F.expr("rint(price * 100)"),
        }
    )


def detect_changes(incoming: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the parsed rows that are not in the ledger (``change_kind`` is ``new``) or match no stored version."""
    stored = _stored_versions(trades, incoming)
    stored_keys = (
        with_change_key(stored)
        .selectExpr(*CHANGE_KEY, "'version' AS change_kind")
        .distinct()
    )
    changes = skewed_join(
        _new_or_changed_rows(incoming, stored), stored_keys, CHANGE_KEY, null_safe=True
    )
    return changes.selectExpr(
        *incoming.columns, "coalesce(change_kind, 'new') AS change_kind"
    )


def _build_plan(
    parsed: DataFrame,
    ledger: StoredTable,
    stage: Callable[[DataFrame, DataFrame], Changes],
) -> SyncPlan:
    version = ledger.version
    matches = _stored_versions(
        ledger.read_around(parsed), parsed, "strategy_name", "strategy_details"
    )
    changes = stage(valid_exports(parsed), matches)
    rejected = invalid_exports(parsed).unionByName(changes.refused)
    return SyncPlan(changes.inserts, changes.updates, rejected, matches, version)


def _apply_updates(updates: DataFrame, trades: DataFrame) -> DataFrame:
    return replace_matches(trades, updates, TRADE_KEY).drop("action")


def _stage_batch(incoming: DataFrame, stored: DataFrame) -> Changes:
    """Stage inserts and updates by comparing the rows of valid exports with the stored keys and versions."""
    stored_keys = stored.selectExpr(*TRADE_KEY, "true AS is_stored").distinct()
    flagged = skewed_join(
        _new_or_changed_rows(incoming, stored), stored_keys, TRADE_KEY, null_safe=True
    )
    changed = materialize(
        flagged.selectExpr(*TRADE_SHEET.names, "is_stored IS NOT NULL AS is_stored"),
        "changed-rows",
    )
    conflicts = materialize(_conflicting_exports(changed), "contested-exports")
    staged = skewed_join(changed, conflicts, EXPORT_KEY, "anti")
    inserts, updates = (
        staged.filter(cond).selectExpr(*TRADES.names)
        for cond in ("NOT is_stored", "is_stored")
    )
    return Changes(inserts, updates, conflicts)


def _stage_by_day(incoming: DataFrame, stored: DataFrame) -> Changes:
    """Stage changes one export date at a time. Most rows match the ledger in every export, so skip unchanged keys."""
    changed_keys = materialize(
        _new_or_changed_rows(incoming, stored).select(*CHANGE_KEY), "changing-keys"
    )
    affected = materialize(
        sparse_join(
            with_change_key(incoming), changed_keys, CHANGE_KEY, "semi", null_safe=True
        ),
        "changing-rows",
    )
    days = [
        day for (day,) in sorted(affected.select("exported_on").distinct().collect())
    ]
    if len(days) < 2:
        return _stage_batch(affected, stored)
    plans = []
    for day in days:
        stored = (
            _versions_after(plans[-1], stored)
            if plans
            else _stored_versions(stored, affected)
        )
        plans.append(_stage_batch(affected.filter(F.col("exported_on") == day), stored))
    updates = union_all(
        plan.updates.withColumn("day", F.lit(day)) for day, plan in zip(days, plans)
    )
    updates = materialize(
        latest_per_key(updates, TRADE_KEY, ["day"]).drop("day"), "last-updates"
    )
    # A trade may be inserted on one day and updated on a later one.
    inserts = _apply_updates(updates, union_all(plan.inserts for plan in plans))
    return Changes(inserts, updates, union_all(plan.refused for plan in plans))


def _stored_versions(
    trades: DataFrame, incoming: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the distinct keys and versions of the trades that share a change key with an incoming row.

    The result may include Bloom filter false positives.
    """
    candidates, _ = split_by_bloom_filter(
        with_change_key(trades), with_change_key(incoming), CHANGE_KEY
    )
    return materialize(
        candidates.select(*TRADE_KEY, "version", *extra_columns).distinct(),
        "stored-versions",
    )


def _versions_after(plan: Changes, stored: DataFrame) -> DataFrame:
    unchanged = skewed_join(stored, plan.updates, TRADE_KEY, "anti", null_safe=True)
    return materialize(
        unchanged.unionByName(plan.staged.selectExpr(*stored.columns)),
        "stored-versions",
    )


def _new_or_changed_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    return skewed_join(
        with_change_key(incoming),
        with_change_key(stored),
        [*CHANGE_KEY, "version"],
        "anti",
        null_safe=True,
    )


def _conflicting_exports(changed: DataFrame) -> DataFrame:
    """The exports with a row that would replace the same stored trade as some other row."""
    updates = changed.filter("is_stored")
    duplicate_keys = updates.groupBy(*TRADE_KEY).count().filter("count > 1")
    return (
        null_safe_semi_join(updates, duplicate_keys, TRADE_KEY)
        .groupBy(*EXPORT_KEY)
        .agg(
            F.expr(
                "concat('row ', min(row_no), ': another row changes the same stored trade') AS reason"
            )
        )
    )
