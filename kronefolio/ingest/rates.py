"""Load daily and historical rate documents into the rate table."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kronefolio.ingest.cross_rates import (
    filter_complete_days,
    parse_document_rates,
    first_complete_day,
    latest_rates_per_date,
)
from kronefolio.ingest.outcome import LoadOutcome
from kronefolio.operators.merge import Condition, upsert
from kronefolio.operators.timeseries import within_lookback
from kronefolio.schemas import FX_RATES, RATE_FEED
from kronefolio.sinks.scratch import materialize
from kronefolio.sinks.table import Marks, StoredTable
from kronefolio.sources.rate_feed import DOCUMENT_COLUMNS

LOOKBACK_DAYS = 730

# Lineage columns identify the source document of each stored rate, if it has one.
STORED_RATES_SCHEMA = (
    StructType([*FX_RATES])
    .add("feed", "string")
    .add("fetched_at", "timestamp_ntz")
    .add("doc_id", "long")
)

REJECTED_DOCUMENTS_SCHEMA = StructType(
    [RATE_FEED[name] for name in DOCUMENT_COLUMNS]
).add("reason", "string")


@dataclass(frozen=True)
class RatePlan:
    """The rates to upsert (``offers``), deduplicated by date, and the ``rejected`` documents with their reasons."""

    offers: DataFrame
    rejected: DataFrame

    def commit(
        self,
        rates: StoredTable,
        marks: Marks | None = None,
        only_if: Condition | None = None,
    ) -> int:
        """Atomically upsert ``offers`` by date and return their row count. Skip the write if there are none."""
        row_count = self.offers.count()
        version = rates.version
        if row_count:
            rates.overwrite(
                upsert(rates.read(), self.offers, ["date"], only_if),
                marks=marks,
                based_on=version,
            )
        return row_count


def rate_table(spark: SparkSession, path: str, seed: str | None = None) -> StoredTable:
    """Return the rate table at ``path``, optionally seeded from the Parquet rates at ``seed``."""
    return StoredTable(spark, path, STORED_RATES_SCHEMA, seed=seed)


def sync_daily_rates(documents: DataFrame, rates: StoredTable) -> LoadOutcome:
    """Upsert the first complete day of each daily document. The load is idempotent."""
    plan = plan_daily_rates(documents)
    return LoadOutcome(plan.commit(rates), plan.rejected)


def backfill_rates(
    documents: DataFrame,
    rates: StoredTable,
    lookback_days: int = LOOKBACK_DAYS,
    as_of: datetime.date | None = None,
) -> LoadOutcome:
    """Upsert the history documents' complete days within the lookback window. The load is idempotent.

    The window is relative to ``as_of``, which defaults to each document's fetch date.
    """
    plan = plan_backfill(documents, lookback_days, as_of)
    return LoadOutcome(plan.commit(rates), plan.rejected)


def append_rate_history(
    documents: DataFrame, rates: StoredTable, lookback_days: int = LOOKBACK_DAYS
) -> LoadOutcome:
    """Append recent rates from the latest usable history document without checking for existing dates.

    Intended for the initial load of an empty table. On a populated table it can create duplicate dates; use
    :func:`backfill_rates` instead.
    """
    parsed = _parse_feed(documents, "history")
    recent_rates = _filter_recent_days(parsed, lookback_days, None)
    recency_key = F.struct("fetched_at", "doc_id")
    latest = recent_rates.filter(
        recency_key == recent_rates.select(F.max(recency_key)).scalar()
    )
    return LoadOutcome(
        rates.append(latest.selectExpr(*STORED_RATES_SCHEMA.names)).count(),
        rejected_documents(parsed),
    )


def plan_daily_rates(documents: DataFrame) -> RatePlan:
    """Build an upsert plan from the first complete day of each daily document."""
    parsed = _parse_feed(documents, "daily")
    return _build_plan(first_complete_day(parsed), parsed)


def plan_backfill(
    documents: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    as_of: datetime.date | None = None,
) -> RatePlan:
    """Build an upsert plan from the history documents' complete days within the lookback window."""
    parsed = _parse_feed(documents, "history")
    return _build_plan(_filter_recent_days(parsed, lookback_days, as_of), parsed)


def plan_all_rates(documents: DataFrame) -> RatePlan:
    """Combine a backfill and a daily sync into one plan. The daily feed takes precedence on overlapping dates."""
    history = plan_backfill(documents)
    daily = plan_daily_rates(documents)
    combined_rates = history.offers.join(daily.offers, "date", "anti").unionByName(
        daily.offers
    )
    return RatePlan(combined_rates, history.rejected.unionByName(daily.rejected))


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """The documents that are bad or have no complete day, from the rows of :func:`document_days`."""
    statuses = parsed.groupBy(*DOCUMENT_COLUMNS, "problem").agg(
        F.bool_or("complete").alias("usable")
    )
    return statuses.filter("NOT usable").selectExpr(
        *DOCUMENT_COLUMNS, "coalesce(problem, 'no complete day') AS reason"
    )


def _build_plan(candidates: DataFrame, parsed: DataFrame) -> RatePlan:
    return RatePlan(
        materialize(latest_rates_per_date(candidates), "rate-offers"),
        rejected_documents(parsed),
    )


def _parse_feed(documents: DataFrame, feed: str) -> DataFrame:
    """Parse and materialize one feed's documents, so that loading rates and reporting rejections share one parse."""
    return materialize(
        parse_document_rates(documents.filter(F.col("feed") == feed)), f"{feed}-days"
    )


def _filter_recent_days(
    parsed: DataFrame, lookback_days: int, as_of: datetime.date | None
) -> DataFrame:
    return within_lookback(
        filter_complete_days(parsed),
        lookback_days,
        as_of or F.col("fetched_at").cast("date"),
    )
