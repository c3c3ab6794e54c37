"""Incrementally refresh the position table to keep it in sync with the ledger."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kronefolio.ingest.outcome import LoadOutcome
from kronefolio.ingest.trade_sync import SyncPlan, plan_sync
from kronefolio.models.positions import FCT_STATUS, net_positions
from kronefolio.models.staging import stg_fx, stg_transactions
from kronefolio.operators.joins import sparse_join
from kronefolio.operators.merge import latest_per_key, union_all
from kronefolio.operators.screen import split_by_bloom_filter
from kronefolio.operators.totals import sum_measures
from kronefolio.schemas import POSITION_KEY
from kronefolio.sinks.scratch import materialize
from kronefolio.sinks.table import AccumulatingTable, Marks, StoredTable

_MEASURE_COLUMNS = ("purchase_amounts", "purchase_sum")

POSITIONS_SCHEMA = StructType(
    [FCT_STATUS[name] for name in (*POSITION_KEY, *_MEASURE_COLUMNS)]
)


class PositionTable(AccumulatingTable):
    """Net quantity and cost per position. Reads use the latest revision, and a null quantity is a tombstone."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            POSITIONS_SCHEMA.toNullable().add("revision", "integer"),
            _latest_entries,
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the latest revision of each position, excluding deleted positions."""
        return _active_positions(self.entries(partitions))

    def find(self, keys: DataFrame) -> DataFrame:
        """Look up the active positions matching ``keys`` without shuffling the other positions."""
        return _active_positions(
            sparse_join(self.entries(), keys, POSITION_KEY, "semi", null_safe=True)
        )

    def upsert(self, positions: DataFrame, marks: Marks | None = None) -> None:
        """Upsert the given positions by appending them as a new revision."""
        version = self.version
        self.add(
            positions.withColumn("revision", F.lit(version + 1)),
            marks,
            based_on=version,
        )


def sync_with_positions(
    sheets: DataFrame, ledger: StoredTable, rates: StoredTable, positions: PositionTable
) -> LoadOutcome:
    """Sync the sheets into the ledger and refresh the position table.

    The table records the ledger and rate versions it was computed from. If it is already stale, because another
    job changed those tables or a run was interrupted between its two writes, it is fully rebuilt.
    """
    rate_version = rates.version
    fx_calendar = stg_fx(rates.read())
    plan = plan_sync(sheets, ledger)
    staged_rows = plan.commit(ledger)
    marks = {"reflects": [plan.ledger_version + bool(staged_rows), rate_version]}
    if positions.mark("reflects") != [plan.ledger_version, rate_version]:
        rebuild_positions(ledger.read(), fx_calendar, positions, marks)
    elif staged_rows:
        refresh_changed_positions(plan, ledger.read(), fx_calendar, positions, marks)
    return LoadOutcome(staged_rows, plan.refused)


def rebuild_positions(
    trades: DataFrame,
    fx_calendar: DataFrame,
    positions: PositionTable,
    marks: Marks | None = None,
) -> None:
    """Overwrite the position table with positions recomputed from the full ledger."""
    positions.overwrite(
        _compute_positions(trades, fx_calendar).withColumn("revision", F.lit(0)),
        marks=marks,
    )


def refresh_changed_positions(
    plan: SyncPlan,
    trades: DataFrame,
    fx_calendar: DataFrame,
    positions: PositionTable,
    marks: Marks | None = None,
) -> DataFrame:
    """Recompute the positions affected by a sync from the post-sync ``trades`` and return a before/after diff.

    Recomputing rather than applying deltas avoids accumulated rounding error, can clear a lump-sum sentinel,
    and makes the update idempotent. Positions with no remaining trades are deleted.
    The ledger is scanned once, and only the totals of the affected positions are shuffled and written.
    """
    affected_keys = materialize(
        plan.touched_positions().withColumn("touches", F.lit(1)), "touched-positions"
    )
    candidate_trades, _ = split_by_bloom_filter(trades, affected_keys, POSITION_KEY)
    totals = sum_measures(
        union_all([_compute_positions(candidate_trades, fx_calendar), affected_keys]),
        POSITION_KEY,
        [*_MEASURE_COLUMNS, "touches"],
    )
    before = positions.find(affected_keys)
    after = materialize(totals.filter("touches > 0").drop("touches"), "new-positions")
    positions.upsert(after, marks)
    return _diff_positions(before, after)


def _latest_entries(entries: DataFrame) -> DataFrame:
    return latest_per_key(entries, POSITION_KEY, ["revision"])


def _active_positions(entries: DataFrame) -> DataFrame:
    return _latest_entries(entries).dropna(subset="purchase_amounts").drop("revision")


def _compute_positions(trades: DataFrame, fx_calendar: DataFrame) -> DataFrame:
    return net_positions(stg_transactions(trades, fx_calendar)).selectExpr(
        *POSITIONS_SCHEMA.names
    )


def _diff_positions(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.selectExpr(
        *POSITION_KEY, "purchase_amounts AS old_amounts", "purchase_sum AS old_sum"
    )
    new = after.selectExpr(
        *POSITION_KEY, "purchase_amounts AS new_amounts", "purchase_sum AS new_sum"
    )
    diff = sum_measures(
        union_all([old, new]),
        POSITION_KEY,
        ["old_amounts", "old_sum", "new_amounts", "new_sum"],
    )
    change_kind = (
        F.when(F.isnull("old_amounts"), "added")
        .when(F.isnull("new_amounts"), "removed")
        .otherwise("updated")
    )
    return diff.withColumn("change_kind", change_kind)
